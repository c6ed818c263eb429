"""Commit history analysis to detect double-counted or skipped messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    shiftright,
    stack,
    when,
)

from sightcount.functions.faces import sighting_count
from sightcount.functions.numbers import clamped_difference, sum_columns
from sightcount.operators.decode import decode, is_readable
from sightcount.operators.joins import fits_broadcast
from sightcount.operators.offsets import GROUP_PARTITION_KEY, filter_valid_commits
from sightcount.operators.ordered import (
    get_block_id,
    with_range_sums,
    with_previous_row,
    with_running_sums,
)
from sightcount.settings import RATE_LIMITED_COUNTERS
from sightcount.sources.captures import repartition_for_parsing
from sightcount.sources.tables import (
    COMMITS,
    MESSAGES,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from sightcount.workspace import materialize

_OFFSET_BUCKET_BITS = 8


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound an offset, with the messages and sightings at risk of double counting."""
    commits = filter_valid_commits(COMMITS.read(spark, data_dir))
    rewinds = materialize(
        _with_previous_commit(commits, GROUP_PARTITION_KEY)
        .filter(col("offset") < col("previous.offset"))
        .select(
            "commit_id",
            *GROUP_PARTITION_KEY,
            col("offset").alias("from_offset"),
            col("previous.offset").alias("until_offset"),
        ),
        "rewinds",
    )
    metrics = {
        "replayed_messages": lit(1),
        "replayed_sightings": when(is_readable(), sighting_count()).otherwise(0),
    }
    candidates = repartition_for_parsing(
        _filter_to_rewound_buckets(MESSAGES.read(spark, data_dir), rewinds)
    )
    message_metrics = (
        decode(candidates)
        .withColumns(metrics)
        .select(*POSITION_COLUMNS, *metrics)
        .distinct()
    )
    messages = materialize(message_metrics, "message-weights")
    bounds = ("from_offset", "until_offset")
    return with_range_sums(
        rewinds, messages, PARTITION_COLUMNS, "msg_offset", bounds, list(metrics)
    )


def _filter_to_rewound_buckets(messages: DataFrame, rewinds: DataFrame) -> DataFrame:
    """Prune offset buckets that overlap no rewind, to avoid parsing their messages.

    Skip pruning if the bucket list is too large to broadcast: parsing everything is cheaper than a shuffle.
    """
    keys = [*PARTITION_COLUMNS, "stretch"]
    bucketed = messages.withColumn(
        "stretch", shiftright("msg_offset", _OFFSET_BUCKET_BITS)
    )
    first_bucket, last_bucket = (
        shiftright(bound, _OFFSET_BUCKET_BITS)
        for bound in ("from_offset", "until_offset")
    )
    boundary_deltas = stack(lit(2), first_bucket, lit(1), last_bucket + 1, lit(-1))
    deltas = (
        bucketed.select(*keys, lit(0).alias("rewinds"))
        .union(rewinds.select(*PARTITION_COLUMNS, boundary_deltas))
        .groupBy(*keys)
        .agg(*sum_columns("rewinds"))
    )
    running_sums = with_running_sums(
        deltas, PARTITION_COLUMNS, "stretch", get_block_id("stretch"), ["rewinds"]
    )
    rewound_buckets = materialize(
        running_sums.filter(col("running_rewinds") > 0).select(*keys), "stretches"
    )
    if not fits_broadcast(rewound_buckets):
        return messages
    return bucketed.join(broadcast(rewound_buckets), keys, "left_semi")


def shared_offset_conflicts(
    spark: SparkSession,
    data_dir: str,
    groups: tuple[str, ...] = tuple(RATE_LIMITED_COUNTERS),
) -> DataFrame:
    """Report how far each job would skip or replay if the groups committed to a shared offset entry."""
    commits = filter_valid_commits(COMMITS.read(spark, data_dir)).filter(
        col("group_id").isin(*groups)
    )
    offset = col("offset")
    previous_offset = col("previous.offset")
    return (
        _with_previous_commit(commits, PARTITION_COLUMNS)
        .filter(col("group_id") != col("previous.group_id"))
        .groupBy(*PARTITION_COLUMNS, col("previous.group_id").alias("victim_group"))
        .agg(
            count("*").alias("overwrites"),
            count_if(offset > previous_offset).alias("skips"),
            count_if(offset < previous_offset).alias("replays"),
            F.max(clamped_difference(offset, previous_offset)).alias("max_skip"),
            F.max(clamped_difference(previous_offset, offset)).alias("max_replay"),
        )
    )


def _with_previous_commit(commits: DataFrame, keys: list[str]) -> DataFrame:
    """Add a ``previous`` struct with the group and offset of the prior commit for the same ``keys``."""
    order_column = "commit_id"
    return with_previous_row(
        commits,
        keys,
        [order_column],
        get_block_id(order_column),
        ["group_id", "offset"],
    )
