"""Daily counts accumulated across batches, so that late messages update their capture date's totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, when

from sightcount.functions.faces import sighting_count
from sightcount.functions.numbers import sum_columns
from sightcount.operators.counting import (
    DAILY_KEY,
    count_daily_sightings,
    invalid_time_reason,
)
from sightcount.operators.decode import (
    filter_valid_dates,
    payload_digest,
    with_capture_date,
)
from sightcount.sinks.files import replace_table
from sightcount.sinks.keyed_table import KeyedTable
from sightcount.sources.captures import read_dated_archive
from sightcount.sources.feed import BACKLOG, Feed
from sightcount.sources.tables import POSITION_COLUMNS
from sightcount.streaming.runner import run_foreach_batch, run_upserts
from sightcount.workspace import cached, resolve_output_folder


def daily_counts_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = BACKLOG
) -> DataFrame:
    """Load the archive's daily counts into a table, and merge every micro-batch into it.

    ``outcome`` indicates whether the stream left a key unchanged (``kept``), incremented it
    (``updated``) or created it (``inserted``). Messages without a capture date go to ``quarantine``.
    """
    output_path = resolve_output_folder(spark, out_dir, "daily-counts")
    table = KeyedTable(
        spark,
        f"{output_path}/daily_counts",
        "capture_date date, device_id string, entity_id string, num bigint, archived bigint",
        DAILY_KEY,
        date_column="capture_date",
    )
    archive_counts_df = count_daily_sightings(read_dated_archive(spark, data_dir))
    table.replace(archive_counts_df.withColumn("archived", col("num")), version=0)

    has_capture_date = col("capture_date").isNotNull()
    messages_df = with_capture_date(feed.decoded(spark, data_dir)).select(
        *POSITION_COLUMNS,
        "capture_date",
        "device_id",
        "faces",
        invalid_time_reason().alias("reason"),
        when(~has_capture_date, col("payload")).alias("payload"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            counts_df = count_daily_sightings(
                batch_df.filter(has_capture_date)
            ).withColumn("archived", lit(0))
            table.add(counts_df, batch_id + 1)
            invalid_df = batch_df.dropna(subset="reason").select(
                *POSITION_COLUMNS, "reason", "payload"
            )
            replace_table(invalid_df, f"{output_path}/quarantine/batch_id={batch_id}")

    run_foreach_batch(messages_df, merge_batch, output_path, feed)
    outcome = (
        when(col("archived") == col("num"), "kept")
        .when(col("archived") == 0, "inserted")
        .otherwise("updated")
    )
    return table.read().select(*DAILY_KEY, "num", outcome.alias("outcome"))


def stream_running_daily_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = BACKLOG
) -> DataFrame:
    """Maintain running totals per entity, device and date, upserting those that each batch changes."""
    output_path = resolve_output_folder(spark, out_dir, "running-totals")
    schema = "entity_id string, device_id string, capture_date date, num bigint"
    table = KeyedTable(spark, f"{output_path}/totals", schema, DAILY_KEY)
    return run_upserts(
        count_daily_sightings(filter_valid_dates(feed.decoded(spark, data_dir))),
        table,
        output_path,
        feed,
    )


def stream_deduplicated_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = BACKLOG
) -> DataFrame:
    """Count captures and sightings per device and date, deduplicated by payload.

    A digest of every payload is kept in state indefinitely. Deduplication uses an aggregation,
    which combines duplicates before the shuffle; ``dropDuplicates`` would cause skew by sending
    every copy of a heavily repeated payload to a single task.
    """
    output_path = resolve_output_folder(spark, out_dir, "deduplicated")
    keys = ["device_id", "capture_date"]
    schema = "device_id string, capture_date date, captures bigint, sightings bigint"
    table = KeyedTable(
        spark, f"{output_path}/counts", schema, keys, date_column="capture_date"
    )
    # In a streaming query, current_timestamp() is fixed per batch and stays the same on replay.
    payloads_df = (
        filter_valid_dates(feed.decoded(spark, data_dir))
        .withColumns({"sightings": sighting_count(), "batch_time": current_timestamp()})
        .groupBy(*keys, "sightings", payload_digest())
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def add_new_counts(batch_df: DataFrame, batch_id: int) -> None:
        by_day = batch_df.filter("is_new").groupBy(*keys)
        table.add(
            by_day.agg(count("*").alias("captures"), *sum_columns("sightings")),
            batch_id,
        )

    return run_upserts(payloads_df, table, output_path, feed, add_new_counts)
