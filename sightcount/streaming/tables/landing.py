"""Ingest the raw stream into a typed landing table, so that downstream jobs need not parse JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, transform, unix_micros, when

from sightcount.functions.faces import entity_id, face_count, all_face_ids
from sightcount.functions.times import arrival_date
from sightcount.operators.counting import invalid_time_reason
from sightcount.operators.decode import with_capture_date
from sightcount.sinks.dated_log import (
    BatchIndex,
    DatePartitionedLog,
    BatchPartition,
    get_hourly_time_ranges,
)
from sightcount.sources.feed import BACKLOG, Feed
from sightcount.sources.tables import POSITION_COLUMNS
from sightcount.streaming.runner import run_foreach_batch
from sightcount.workspace import cached, resolve_output_folder

_ENVELOPE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, arrived_micros bigint"
)
_CAPTURES_SCHEMA = (
    f"{_ENVELOPE_SCHEMA}, device_id string, org_text string, capture_time bigint, faces int,"
    " entity_ids array<string>, capture_date date"
)
_QUARANTINE_SCHEMA = (
    f"{_ENVELOPE_SCHEMA}, reason string, payload string, arrival_date date"
)
_CAPTURE_COLUMNS = [
    "device_id",
    "org_text",
    "capture_time",
    "capture_date",
    "faces",
    "entity_ids",
]


def land_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = BACKLOG
) -> DataFrame:
    """Write each message with a valid capture time to ``captures`` exactly once, however late it is.

    The table is partitioned by capture date. All other non-blank messages are written to
    ``quarantine``, also exactly once, with a rejection reason.
    """
    output_path = resolve_output_folder(spark, out_dir, "landing")
    capture_log = DatePartitionedLog(
        spark, f"{output_path}/captures", _CAPTURES_SCHEMA, "capture_date"
    )
    quarantine_log = DatePartitionedLog(
        spark, f"{output_path}/quarantine", _QUARANTINE_SCHEMA, "arrival_date"
    )
    arrival_index = BatchIndex(spark, f"{output_path}/arrivals")
    envelope_columns = [*POSITION_COLUMNS, "arrived_micros"]
    quarantine_columns = ["reason", "payload", "arrival_date"]

    typed_df = with_capture_date(
        feed.decoded(spark, data_dir, with_orgs=True)
    ).withColumns(
        {
            "arrived_micros": unix_micros("arrived_at"),
            "arrival_date": arrival_date(),
            "faces": face_count(),
            "entity_ids": transform(all_face_ids(), entity_id),
            "reason": invalid_time_reason(),
            "payload": when(col("capture_time").isNull(), col("payload")),
        }
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            time_ranges = get_hourly_time_ranges(batch_df, col("arrived_micros"))
            prior_batch_ids = {
                part.batch_id for part in arrival_index.overlapping(time_ranges)
            } - {batch_id}
            valid_df = batch_df.filter(col("capture_time").isNotNull()).select(
                *envelope_columns, *_CAPTURE_COLUMNS
            )
            capture_log.append(
                _deduplicate_by_position(valid_df, capture_log, prior_batch_ids),
                batch_id,
            )
            invalid_df = batch_df.filter(col("reason").isNotNull()).select(
                *envelope_columns, *quarantine_columns
            )
            quarantine_log.append(
                _deduplicate_by_position(invalid_df, quarantine_log, prior_batch_ids),
                batch_id,
            )
            arrival_index.record(time_ranges, batch_id)

    run_foreach_batch(
        typed_df.select(*envelope_columns, *_CAPTURE_COLUMNS, *quarantine_columns),
        write_batch,
        output_path,
        feed,
    )
    return capture_log.read().select(*POSITION_COLUMNS, *_CAPTURE_COLUMNS)


def _deduplicate_by_position(
    df: DataFrame, table: DatePartitionedLog, prior_batch_ids: set[int]
) -> DataFrame:
    """Return one row per position, excluding positions already written by a prior batch.

    A redelivered row has the same date and arrival time as the original, so only batches with
    overlapping arrival times (``prior_batch_ids``) are scanned. This avoids unbounded state.
    """
    if not prior_batch_ids:
        return df.distinct()
    dates = df.agg(collect_set(table.date_column)).first()[0]
    existing_df = table.read_parts(
        BatchPartition(day, batch_id) for day in dates for batch_id in prior_batch_ids
    )
    return df.distinct().join(
        existing_df.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_anti"
    )
