"""Streaming monitors for rejected messages, by sender and by partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from sightcount.functions.numbers import floor_div, floor_to, sum_columns
from sightcount.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    arrival_seconds,
    epoch_to_date,
)
from sightcount.operators.decode import BAD_ARRAY, MALFORMED, NULL_HEADER, is_readable
from sightcount.operators.joins import join_lookup
from sightcount.sinks.dated_log import (
    BatchIndex,
    DatePartitionedLog,
    TimeRange,
    get_hourly_time_ranges,
)
from sightcount.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from sightcount.sources.feed import BACKLOG, Feed
from sightcount.sources.tables import PARTITION_COLUMNS, POSITION_COLUMNS
from sightcount.streaming.runner import run_foreach_batch, run_upserts
from sightcount.workspace import cached, resolve_output_folder

# Sort key for a sender's messages, independent of the order in which they are read.
_POSITION_TYPE = (
    "struct<arrived: bigint, topic: string, partition_id: bigint, msg_offset: bigint>"
)
_SENDER_STATUS_SCHEMA = (
    f"msg_key string, last struct<place: {_POSITION_TYPE}, status: string>,"
    f" last_good struct<place: {_POSITION_TYPE}, event_time: string>, messages bigint, bad_since bigint"
)
_STREAKS_SCHEMA = f"msg_key string, place {_POSITION_TYPE}, messages bigint, day date"


def stream_device_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = BACKLOG
) -> DataFrame:
    """Track each sender's latest message and its count of invalid messages since the last valid one.

    An out-of-order valid message can split a streak of invalid ones, so the positions of invalid
    messages with no later valid one are logged. The log is read only in that case, and only for
    batches with arrivals from that message onward. An in-order stream never reads it.
    """
    output_path = resolve_output_folder(spark, out_dir, "device-status")
    status_table = KeyedTable(
        spark, f"{output_path}/board", _SENDER_STATUS_SCHEMA, ["msg_key"]
    )
    streak_log = DatePartitionedLog(
        spark, f"{output_path}/streaks", _STREAKS_SCHEMA, "day"
    )
    streak_index = BatchIndex(spark, f"{output_path}/streaks_index")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= status_table.version:
            return
        with cached(batch_df), cached(
            _compute_sender_status(status_table, batch_df)
        ) as senders_df:
            out_of_order_df = senders_df.filter(
                "recovered AND last_good.place < last_before"
            )
            bounds = out_of_order_df.agg(
                F.min("last_good.place.arrived"), F.max("last_before.arrived")
            ).first()
            partitions = streak_index.overlapping(
                [] if bounds[0] is None else [TimeRange(*bounds)]
            )
            logged_df = streak_log.read_parts(
                part for part in partitions if part.batch_id < batch_id
            )

            invalid_groups = batch_df.filter(~is_readable()).groupBy("msg_key", "place")
            with cached(
                _filter_after_last_valid(
                    invalid_groups.agg(count("*").alias("messages")), senders_df
                )
            ) as new_df:
                arrived_micros = col("place.arrived")
                day = epoch_to_date(floor_div(arrived_micros, MICROS_PER_SECOND))
                streak_log.append(new_df.withColumn("day", day), batch_id)
                streak_index.record(
                    get_hourly_time_ranges(new_df, arrived_micros), batch_id
                )

                by_sender = new_df.unionByName(
                    _filter_after_last_valid(logged_df, out_of_order_df)
                ).groupBy("msg_key")
                updates_df = senders_df.join(
                    by_sender.agg(F.sum("messages").alias("bad")), "msg_key", "left"
                )
                prior_count = when(col("recovered"), 0).otherwise(
                    zeroifnull("bad_since")
                )
                status_table.upsert(
                    updates_df.withColumn("bad_since", prior_count + zeroifnull("bad")),
                    batch_id,
                )

    position = struct(unix_micros("arrived_at").alias("arrived"), *POSITION_COLUMNS)
    messages_df = feed.decoded(spark, data_dir).filter(col("msg_key").isNotNull())
    run_foreach_batch(
        messages_df.select("msg_key", position.alias("place"), "status", "event_time"),
        upsert_batch,
        output_path,
        feed,
    )
    return status_table.read().select(
        "msg_key",
        floor_div(col("last.place.arrived"), MICROS_PER_SECOND).alias("last_arrival"),
        col("last.status").alias("last_status"),
        floor_div(col("last_good.place.arrived"), MICROS_PER_SECOND).alias(
            "last_good_arrival"
        ),
        col("last_good.event_time").alias("last_event_time"),
        "bad_since",
        "messages",
    )


def _compute_sender_status(status_table: KeyedTable, batch_df: DataFrame) -> DataFrame:
    """Return the latest message, latest valid message and running counts per sender in the batch.

    ``recovered`` is true if the latest valid message is new. ``last_before`` is the sender's
    latest position before this batch.
    """
    new_df = batch_df.select(
        "msg_key",
        struct("place", "status").alias("last"),
        when(is_readable(), struct("place", "event_time")).alias("last_good"),
        lit(1).alias("messages"),
    )
    latest_aggs = [
        F.max(name).alias(name) for name in ("last", "last_good", "last_before")
    ]
    is_recovered = ~F.max("last_good.place").eqNullSafe(F.max("good_before"))
    return (
        status_table.matching(batch_df.select("msg_key").distinct())
        .withColumns(
            {"last_before": col("last.place"), "good_before": col("last_good.place")}
        )
        .unionByName(new_df, allowMissingColumns=True)
        .groupBy("msg_key")
        .agg(
            *latest_aggs,
            is_recovered.alias("recovered"),
            *sum_columns("messages", "bad_since"),
        )
    )


def _filter_after_last_valid(invalid_df: DataFrame, senders_df: DataFrame) -> DataFrame:
    """Return the given senders' invalid messages that have no later valid message."""
    cutoffs_df = senders_df.select("msg_key", col("last_good.place").alias("cut"))
    after_cutoff_df = join_lookup(invalid_df, cutoffs_df, ["msg_key"]).filter(
        "cut IS NULL OR place > cut"
    )
    return after_cutoff_df.select("msg_key", "place", "messages")


def stream_reject_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = BACKLOG,
    at_least: int = 2,
    one_in: int = 20,
) -> DataFrame:
    """Maintain an alert for each partition and hour with a high reject rate.

    An alert requires ``at_least`` rejected messages and a reject rate of ``1 / one_in`` or more.
    It is deleted if later messages in the same hour bring the rate below that threshold.
    """
    output_path = resolve_output_folder(spark, out_dir, "reject-alerts")
    table = KeyedTable(
        spark,
        f"{output_path}/alerts",
        "topic string, partition_id bigint, hour_start bigint, messages bigint, rejected bigint,"
        " top_reason string",
        [*PARTITION_COLUMNS, "hour_start"],
    )
    reasons = [BAD_ARRAY, MALFORMED, NULL_HEADER]
    reason_ranks = [
        struct((-col(name)).alias("rank"), lit(name).alias("name")) for name in reasons
    ]
    alerts_df = (
        feed.decoded(spark, data_dir)
        .groupBy(
            *PARTITION_COLUMNS, floor_to(arrival_seconds(), HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("messages"),
            *(count_if(col("status") == reason).alias(reason) for reason in reasons),
        )
        .withColumn("rejected", sum(col(reason) for reason in reasons))
        .filter(col("rejected") >= at_least)
        .withColumn("top_reason", least(*reason_ranks)["name"])
        .withColumn(DELETED_COLUMN, col("rejected") * one_in < col("messages"))
    )
    return run_upserts(alerts_df, table, output_path, feed)
