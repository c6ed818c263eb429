"""Windowed counts by capture time. Tables are partitioned by the ``day`` of the window start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from sightcount.functions.faces import sighting_count
from sightcount.functions.numbers import floor_to, sum_columns
from sightcount.functions.times import HOUR, arrival_seconds, epoch_to_date
from sightcount.operators.decode import filter_valid_dates
from sightcount.operators.registry import with_owner
from sightcount.sinks.files import replace_table
from sightcount.sinks.keyed_table import KeyedTable
from sightcount.sources.feed import BACKLOG, Feed
from sightcount.sources.tables import POSITION_COLUMNS, REGISTRY
from sightcount.streaming.runner import run_foreach_batch
from sightcount.workspace import cached, resolve_output_folder

_QUARTER_HOUR = HOUR // 4


def stream_on_time_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = BACKLOG,
    allowance_seconds: int = 600,
) -> DataFrame:
    """Count messages and sightings per device and hour, with separate on-time and late totals.

    A message is late if it arrives ``allowance_seconds`` or more after its hour ends. Lateness is
    based on the message's arrival time instead of a watermark, so replays are deterministic. Late
    messages are also written to ``late_messages``.
    """
    output_path = resolve_output_folder(spark, out_dir, "hourly-counts")
    keys = ["day", "device_id", "hour_start"]
    table = KeyedTable(
        spark,
        f"{output_path}/hourly_counts",
        "device_id string, hour_start bigint, messages bigint, sightings bigint,"
        " late_messages bigint, late_sightings bigint, day date",
        keys,
        date_column="day",
    )
    is_late = col("late")
    num_sightings = col("sightings")
    messages_df = (
        filter_valid_dates(feed.decoded(spark, data_dir))
        .withColumnRenamed("capture_date", "day")
        .withColumn("hour_start", floor_to(col("capture_time"), HOUR))
        .withColumn(
            "late", arrival_seconds() >= col("hour_start") + HOUR + allowance_seconds
        )
        .withColumns(
            {"sightings": sighting_count(), "payload": when(is_late, col("payload"))}
        )
        .select(*POSITION_COLUMNS, *keys, is_late, num_sightings, "payload")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            counts_df = batch_df.groupBy(*keys).agg(
                count_if(~is_late).alias("messages"),
                F.sum(when(is_late, 0).otherwise(num_sightings)).alias("sightings"),
                count_if(is_late).alias("late_messages"),
                F.sum(when(is_late, num_sightings).otherwise(0)).alias(
                    "late_sightings"
                ),
            )
            table.add(counts_df, batch_id)
            late_df = batch_df.filter(is_late).drop("late")
            replace_table(late_df, f"{output_path}/late_messages/batch_id={batch_id}")

    run_foreach_batch(messages_df, write_batch, output_path, feed)
    return table.read().drop("day")


def stream_sliding_org_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = BACKLOG
) -> DataFrame:
    """Count messages and sightings per device owner in one-hour windows that slide every 15 minutes.

    Each batch is pre-aggregated by device and 15-minute bucket. Only these totals are joined to
    the registry, as of processing time, and expanded into their four overlapping windows.
    """
    output_path = resolve_output_folder(spark, out_dir, "owner-load")
    keys = ["day", "org_id", "window_start"]
    schema = "org_id string, window_start bigint, messages bigint, sightings bigint, day date"
    table = KeyedTable(spark, f"{output_path}/windows", schema, keys, date_column="day")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucket_counts_df = batch_df.groupBy("device_id", "quarter").agg(
            count("*").alias("messages"), *sum_columns("sightings")
        )
        with cached(bucket_counts_df):
            windowed_df = (
                with_owner(bucket_counts_df, REGISTRY.read(spark, data_dir))
                .withColumn(
                    "window", window("quarter", "1 hour", f"{_QUARTER_HOUR} seconds")
                )
                .withColumn("window_start", unix_seconds("window.start"))
                .withColumn("day", epoch_to_date(col("window_start")))
            )
            table.add(
                windowed_df.groupBy(*keys).agg(*sum_columns("messages", "sightings")),
                batch_id,
            )

    captures_df = filter_valid_dates(feed.decoded(spark, data_dir)).select(
        "device_id",
        timestamp_seconds(floor_to(col("capture_time"), _QUARTER_HOUR)).alias(
            "quarter"
        ),
        sighting_count().alias("sightings"),
    )
    run_foreach_batch(captures_df, write_batch, output_path, feed)
    return table.read().drop("day")
