"""Current and historical consumer group lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    max_by,
    unix_micros,
    zeroifnull,
)

from sightcount.functions.numbers import clamped_difference, floor_div
from sightcount.functions.offset_bits import offset_mask, word_index
from sightcount.functions.times import HOUR, MICROS_PER_SECOND
from sightcount.operators.joins import join_lookup
from sightcount.operators.offsets import GROUP_PARTITION_KEY, filter_valid_commits
from sightcount.operators.ordered import with_running_max
from sightcount.plans.offsets.positions import load_valid_offsets
from sightcount.sources.captures import read_arrivals
from sightcount.sources.tables import COMMITS, PARTITION_COLUMNS
from sightcount.workspace import materialize

# Short blocks spread even a burst of arrivals over many tasks.
_BLOCK_MICROS = 10 * MICROS_PER_SECOND


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag and the age of the oldest unread message per consumer group and partition."""
    offset = col("msg_offset")
    arrivals = read_arrivals(spark, data_dir)
    committed_offsets = load_valid_offsets(spark, data_dir)
    log_ends = materialize(
        arrivals.groupBy(*PARTITION_COLUMNS).agg(
            (F.max(offset) + 1).alias("log_end"), F.max("micros").alias("newest")
        ),
        "log-ends",
    )
    backlog = (
        join_lookup(arrivals, committed_offsets, PARTITION_COLUMNS)
        .filter(offset >= col("saved_offset"))
        .groupBy(*GROUP_PARTITION_KEY, word_index(offset))
        .agg(
            bit_count(offset_mask(offset)).alias("unread"),
            F.min("micros").alias("oldest"),
        )
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(F.sum("unread").alias("unread"), F.min("oldest").alias("oldest"))
    )
    latest_arrival = log_ends.agg(F.max("newest")).scalar()
    return (
        committed_offsets.join(log_ends, PARTITION_COLUMNS, "left")
        .join(backlog, GROUP_PARTITION_KEY, "left")
        .select(
            *GROUP_PARTITION_KEY,
            "saved_offset",
            "log_end",
            clamped_difference(col("log_end"), col("saved_offset")).alias("offset_lag"),
            zeroifnull("unread").alias("unread_messages"),
            floor_div(latest_arrival - col("oldest"), MICROS_PER_SECOND).alias(
                "oldest_unread_age"
            ),
        )
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each group's hourly lag by comparing commits with the log end offset at commit time.

    Arrivals and commits are unioned into one timeline, where the log end offset is a running maximum.
    """
    log_ends = (
        read_arrivals(spark, data_dir)
        .groupBy(*PARTITION_COLUMNS, "micros")
        .agg((F.max("msg_offset") + 1).alias("log_end"))
    )
    commits = filter_valid_commits(COMMITS.read(spark, data_dir)).select(
        *GROUP_PARTITION_KEY,
        "commit_id",
        "offset",
        unix_micros("committed_at").alias("micros"),
    )
    events = log_ends.unionByName(commits, allowMissingColumns=True)
    micros = col("micros")
    return (
        with_running_max(
            events,
            PARTITION_COLUMNS,
            "micros",
            floor_div(micros, _BLOCK_MICROS),
            "log_end",
        )
        .withColumn("lag", clamped_difference(col("running_log_end"), col("offset")))
        .filter(col("lag").isNotNull())
        .groupBy(
            *GROUP_PARTITION_KEY,
            (floor_div(micros, HOUR * MICROS_PER_SECOND) * HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("commits"),
            F.max("lag").alias("max_lag"),
            avg("lag").alias("mean_lag"),
            max_by("lag", "commit_id").alias("last_lag"),
        )
    )
