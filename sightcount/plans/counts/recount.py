"""Batch jobs that recompute counts from all retained messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from sightcount.functions.faces import sighting_count
from sightcount.functions.keys import DAY_KEY, ORG_DAY_KEY, RAW_KEY
from sightcount.functions.times import arrival_date
from sightcount.operators import counting
from sightcount.operators.decode import filter_valid_dates
from sightcount.sinks.files import replace_table
from sightcount.sources.captures import read_decoded
from sightcount.workspace import cached, resolve_output_folder


def day_key_counts(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Count sightings by day key in one pass, to validate or replace the streaming output."""
    sightings = counting.get_keyed_sightings(
        read_decoded(spark, data_dir), DAY_KEY, time_zone
    )
    return sightings.groupBy(DAY_KEY.text().alias("k")).agg(count("*").alias("num"))


def raw_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings by raw key in one pass, to validate or replace the streaming output."""
    sightings = counting.get_keyed_sightings(
        read_decoded(spark, data_dir, with_orgs=True), RAW_KEY
    )
    return sightings.groupBy(RAW_KEY.text().alias("k")).agg(count("*").alias("num"))


def org_day_key_count_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_zone: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """Recompute the ``counts`` table by entity, device, organisations and month-day.

    Rejected messages are written to ``quarantine``. If ``strict`` is true, they instead fail the
    job before anything is written.
    """
    output_path = resolve_output_folder(spark, out_dir, "recount")
    messages = read_decoded(spark, data_dir, with_orgs=True)
    with cached(counting.select_cache_columns(messages, ORG_DAY_KEY)) as decoded:
        if strict:
            counting.fail_on_poison(decoded, ORG_DAY_KEY)
        replace_table(
            counting.get_rejected_messages(decoded, ORG_DAY_KEY),
            f"{output_path}/quarantine",
        )
        counts = counting.count_sightings(decoded, ORG_DAY_KEY, time_zone=time_zone)
        return replace_table(counts, f"{output_path}/counts")


def late_data_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute corrections to published end-of-day device totals from late-arriving messages."""
    group_keys = ["device_id", "capture_date"]
    arrival_window = Window.partitionBy(*group_keys).orderBy("arrival_date")
    corrections = (
        filter_valid_dates(read_decoded(spark, data_dir))
        .groupBy(*group_keys, arrival_date().alias("arrival_date"))
        .agg(F.sum(sighting_count()).alias("added"))
        .withColumn("new_total", F.sum("added").over(arrival_window))
        .filter((col("arrival_date") > col("capture_date")) & (col("added") > 0))
        .select(
            *group_keys,
            "arrival_date",
            row_number().over(arrival_window).alias("revision"),
            (col("new_total") - col("added")).alias("old_total"),
            "added",
            "new_total",
        )
    )
    return replace_table(
        corrections,
        f"{resolve_output_folder(spark, out_dir, 'restatement')}/corrections",
    )
