"""Monitor the latency between message arrival and offset commit for each consumer group."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    unix_micros,
    unix_seconds,
)

from sightcount.functions.times import HOUR, epoch_to_date
from sightcount.operators.confirmation import (
    ARRIVAL_HOUR_KEY,
    DELAYS_SCHEMA,
    compute_confirmation_delays,
    with_arrival_hour,
    with_confirmable_hours,
)
from sightcount.operators.joins import join_lookup
from sightcount.operators.offsets import GROUP_PARTITION_KEY, filter_valid_commits
from sightcount.sinks.dated_log import (
    BatchIndex,
    DatePartitionedLog,
    TimeRange,
    get_hourly_time_ranges,
)
from sightcount.sinks.keyed_table import KeyedTable
from sightcount.sources.feed import BACKLOG, Feed
from sightcount.sources.tables import COMMITS, PARTITION_COLUMNS
from sightcount.streaming.runner import run_foreach_batch
from sightcount.workspace import cached, resolve_output_folder, run_together

_EVENTS_SCHEMA = "group_id string, topic string, partition_id bigint, offset bigint, micros bigint, day date"


def stream_commit_delay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = BACKLOG
) -> DataFrame:
    """Report the count and latency of messages each group commits within an hour, by arrival date.

    Either stream may lag the other by any amount, so both are logged, without payloads. Each batch
    recomputes only the partitions and hours it can affect, and reads only the logged batches that
    overlap those hours.
    """
    out = resolve_output_folder(spark, out_dir, "commit-delay")
    delays = KeyedTable(
        spark, f"{out}/delays", DELAYS_SCHEMA, ["group_id", *ARRIVAL_HOUR_KEY]
    )
    arrival_date = epoch_to_date(col("hour") * HOUR)

    def append_and_read_log(
        name: str, df: DataFrame, batch_id: int, ranges: list[TimeRange]
    ) -> DataFrame:
        """Append ``df`` to the named log, then read the events covering the given time ranges."""
        log = DatePartitionedLog(spark, f"{out}/{name}", _EVENTS_SCHEMA, "day")
        index = BatchIndex(spark, f"{out}/{name}_index")
        log.append(df, batch_id)
        index.record(get_hourly_time_ranges(df, col("micros")), batch_id)
        in_bounds = col("micros").between(min(ranges).first, max(ranges).last)
        return log.read_parts(index.overlapping(ranges)).filter(in_bounds)

    def upsert_delays(batch: DataFrame, batch_id: int) -> None:
        new_arrivals = batch.filter(col("group_id").isNull())
        new_commits = batch.filter(col("group_id").isNotNull())
        affected = with_arrival_hour(new_arrivals).unionByName(
            with_confirmable_hours(new_commits)
        )
        with cached(batch), cached(
            affected.select(*ARRIVAL_HOUR_KEY).distinct()
        ) as arrival_keys:
            if not (hours := arrival_keys.agg(collect_set("hour")).first()[0]):
                return
            arrival_ranges, commit_ranges = (
                [TimeRange.of_hours(hour, count) for hour in hours] for count in (1, 2)
            )
            log_args = [("arrivals", new_arrivals, batch_id, arrival_ranges)]
            log_args.append(("commits", new_commits, batch_id, commit_ranges))
            arrivals, commits = run_together(
                spark, [partial(append_and_read_log, *args) for args in log_args]
            )

            commit_keys = arrival_keys.withColumn(
                "hour", explode(array("hour", col("hour") + 1))
            )
            affected_arrivals = join_lookup(
                with_arrival_hour(arrivals), arrival_keys, ARRIVAL_HOUR_KEY, "left_semi"
            )
            commits = join_lookup(
                with_arrival_hour(commits), commit_keys, ARRIVAL_HOUR_KEY, "left_semi"
            )
            delays.upsert(
                compute_confirmation_delays(affected_arrivals, commits), batch_id
            )

    message_stream = feed.messages(spark, data_dir).withColumnRenamed(
        "msg_offset", "offset"
    )
    commit_stream = filter_valid_commits(feed.table(spark, data_dir, COMMITS))
    events = _select_events(
        message_stream, lit(None).cast("string"), "arrived_at"
    ).unionByName(_select_events(commit_stream, col("group_id"), "committed_at"))
    run_foreach_batch(events, upsert_delays, out, feed)
    return (
        delays.read()
        .groupBy(*GROUP_PARTITION_KEY, arrival_date.alias("arrival_date"))
        .agg(
            F.sum("confirmed").alias("confirmed"),
            (F.sum("total_delay") / F.sum("confirmed")).alias("mean_delay"),
            F.max("max_delay").alias("max_delay"),
        )
    )


def _select_events(
    stream: DataFrame, group_id: Column, timestamp_col: str
) -> DataFrame:
    return stream.select(
        group_id.alias("group_id"),
        *PARTITION_COLUMNS,
        "offset",
        unix_micros(timestamp_col).alias("micros"),
        epoch_to_date(unix_seconds(timestamp_col)).alias("day"),
    )
