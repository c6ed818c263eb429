"""Retained offset ranges, consumer group commits, start offsets and batch boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, max_by, when

from sightcount.functions.numbers import floor_div, parse_long
from sightcount.operators.joins import join_lookup
from sightcount.sources.tables import PARTITION_COLUMNS

GROUP_PARTITION_KEY = ["group_id", *PARTITION_COLUMNS]

# Status of a committed offset relative to its partition's retained offset range.
FIRST_RUN = "first_run"
NEW_PARTITION = "new_partition"
INVALID = "invalid"
EXPIRED = "expired"
AHEAD = "ahead"
RESUME = "resume"


def get_offset_ranges(messages_df: DataFrame) -> DataFrame:
    """Return each partition's offset range, ``log_start`` (inclusive) to ``log_end`` (exclusive)."""
    return messages_df.groupBy(*PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("log_start"),
        (F.max("msg_offset") + 1).alias("log_end"),
    )


def get_max_range_size(ranges_df: DataFrame) -> int:
    """Return the size of the largest offset range, or 0 if there are no ranges."""
    return ranges_df.agg(F.max(col("log_end") - col("log_start"))).first()[0] or 0


def filter_valid_commits(commits_df: DataFrame) -> DataFrame:
    """Parse ``offset_text`` into a numeric ``offset``, dropping commits that fail to parse."""
    parsed_df = commits_df.withColumn("offset", parse_long(col("offset_text"))).drop(
        "offset_text"
    )
    return parsed_df.filter(col("offset").isNotNull())


def get_latest_commits(commits_df: DataFrame) -> DataFrame:
    """Return the latest commit and the commit counts for each consumer group and partition.

    ``saved_offset`` is null if the latest commit is invalid; it never falls back to an earlier one.
    """
    offset = parse_long(col("offset_text"))
    return commits_df.groupBy(*GROUP_PARTITION_KEY).agg(
        F.max("commit_id").alias("commit_id"),
        max_by(offset, "commit_id").alias("saved_offset"),
        count("*").alias("commits"),
        count_if(offset.isNull()).alias("invalid_commits"),
    )


def plan_starts(
    ranges_df: DataFrame, commits_df: DataFrame, validate: bool = True
) -> DataFrame:
    """Resolve a ``status`` and ``start_offset`` for each group and partition in ``ranges_df``.

    With ``validate``, reset to the earliest offset unless the committed offset is still in range.
    Without it, reset only on the group's first run on a topic. Later runs use the committed offset
    as is, and a partition without one gets a null start offset and is skipped.
    """
    match_flag = lit(True)
    topics_df = (
        commits_df.select("group_id", "topic")
        .distinct()
        .withColumn("_knows_topic", match_flag)
    )
    offsets_df = commits_df.select(
        *GROUP_PARTITION_KEY, "saved_offset", match_flag.alias("_has_entry")
    )
    saved_offset = col("saved_offset")
    status = (
        when(col("_knows_topic").isNull(), FIRST_RUN)
        .when(col("_has_entry").isNull(), NEW_PARTITION)
        .when(saved_offset.isNull(), INVALID)
        .when(saved_offset < col("log_start"), EXPIRED)
        .when(saved_offset > col("log_end"), AHEAD)
        .otherwise(RESUME)
    )
    reset_to_earliest = (
        col("status") != RESUME if validate else col("status") == FIRST_RUN
    )
    return (
        ranges_df.join(topics_df, ["group_id", "topic"], "left")
        .join(offsets_df, GROUP_PARTITION_KEY, "left")
        .select(
            *GROUP_PARTITION_KEY,
            "log_start",
            "log_end",
            "saved_offset",
            status.alias("status"),
        )
        .withColumn(
            "start_offset",
            when(reset_to_earliest, col("log_start")).otherwise(saved_offset),
        )
    )


def filter_from_start_offsets(
    messages_df: DataFrame, starts_df: DataFrame
) -> DataFrame:
    """Return the messages that one consumer group reads, given its start offsets in ``starts_df``.

    Partitions that were reset to the earliest offset, or added after planning, have no lower bound.
    In other partitions, messages below ``read_from`` are also unconsumed, so they are included.
    """
    bounded_df = starts_df.filter(col("start_offset").eqNullSafe(col("saved_offset")))
    bounds_df = bounded_df.select(
        *PARTITION_COLUMNS, "start_offset", "read_from", lit(True).alias("_limited")
    )
    predicate = (
        "_limited IS NULL OR msg_offset >= start_offset OR msg_offset < read_from"
    )
    return (
        join_lookup(messages_df, bounds_df, PARTITION_COLUMNS, "left")
        .filter(predicate)
        .select(*messages_df.columns)
    )


def batch_no(batch_size: int) -> Column:
    """Return a message's batch number in its offset range. Offset gaps count toward ``batch_size``."""
    return floor_div(col("msg_offset") - col("log_start"), batch_size)


def with_batch_no(
    messages_df: DataFrame, ranges_df: DataFrame, batch_size: int
) -> DataFrame:
    """Add the partition's offset range and ``batch_no``."""
    return join_lookup(messages_df, ranges_df, PARTITION_COLUMNS).withColumn(
        "batch_no", batch_no(batch_size)
    )


def offset_after_batches(batch_count: Column, batch_size: int) -> Column:
    """Return the consumer's offset after ``batch_count`` batches, capped at ``log_end``."""
    return least(
        col("log_start") + batch_count.cast("bigint") * batch_size, col("log_end")
    )
