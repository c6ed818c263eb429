"""Compact a day-key job's many small batch outputs into one partition per completed day."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, unix_date

from sightcount.functions.keys import DAY_KEY
from sightcount.functions.numbers import sum_columns
from sightcount.functions.times import DAY
from sightcount.sinks.files import read_table, rewrite_in_place
from sightcount.workspace import Folder, OwnedFolder, run_together

_PARTS_SCHEMA = (
    "entity_id string, device_id string, month_day string, compacted boolean, batches bigint,"
    " num bigint, arrival_date date, part_start bigint"
)


def compact_batch_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each completed day of per-batch counts into one partition, and return the table.

    The table holds day-key counts in one ``arrival_date=<date>/part_start=<epoch seconds>`` partition
    per batch. The latest date is still being written and is skipped. A compacted partition starts at
    midnight, is flagged ``compacted``, and records how many ``batches`` contributed to each key's count.
    """

    def overwrite_partition(compacted_df: DataFrame, day: date) -> None:
        day_df = compacted_df.filter(col("arrival_date") == day).drop("arrival_date")
        OwnedFolder(
            spark,
            f"{data_dir}/arrival_date={day}",
            day_df.write.partitionBy("part_start"),
        )

    def overwrite_partitions(compacted_df: DataFrame) -> None:
        run_together(
            spark,
            [
                partial(overwrite_partition, compacted_df, day)
                for day in _dates(compacted_df)
            ],
        )

    rewrite_in_place(
        Folder(spark, f"{data_dir.rstrip('/')}-pending"),
        _PARTS_SCHEMA,
        "arrival_date",
        lambda: _compact_parts(_parts(spark, data_dir)),
        overwrite_partitions,
    )
    columns = ["part_start", *DAY_KEY.columns, "compacted", "batches", "num"]
    return _parts(spark, data_dir).select(*columns)


def _parts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, _PARTS_SCHEMA).fillna(
        {"compacted": False, "batches": 1}
    )


def _dates(counts_df: DataFrame) -> list[date]:
    return counts_df.agg(collect_set("arrival_date")).first()[0]


def _compact_parts(counts_df: DataFrame) -> DataFrame:
    dates_to_compact = set(_dates(counts_df.filter("NOT compacted"))) - {
        max(_dates(counts_df), default=None)
    }
    midnight = unix_date("arrival_date").cast("bigint") * DAY
    return (
        counts_df.filter(col("arrival_date").isin(dates_to_compact))
        .groupBy("arrival_date", *DAY_KEY.columns)
        .agg(*sum_columns("batches", "num"))
        .withColumns({"part_start": midnight, "compacted": lit(True)})
    )
