"""Committed offsets, starting offsets and next batches for each consumer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    try_add,
    when,
)

from sightcount.functions.numbers import clamped_difference
from sightcount.operators.joins import join_lookup
from sightcount.operators.offsets import (
    GROUP_PARTITION_KEY,
    get_latest_commits,
    get_offset_ranges,
    plan_starts,
)
from sightcount.settings import RATE_LIMITED_RAW_COUNTER
from sightcount.sinks.offset_store import OffsetStore
from sightcount.sources.tables import (
    COMMITS,
    MESSAGES,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from sightcount.workspace import materialize, resolve_output_folder

_GROUP_SALT_BUCKETS = 16


def saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's committed offset per partition, or null if its latest commit is invalid."""
    return get_latest_commits(COMMITS.read(spark, data_dir))


def load_valid_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the valid committed offsets for use as a lookup table."""
    offsets = saved_offsets(spark, data_dir).select(
        *GROUP_PARTITION_KEY, "saved_offset"
    )
    return materialize(offsets.filter(col("saved_offset").isNotNull()), "saved-offsets")


def start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each group's starting offset per partition, with a reason if it isn't the committed one."""
    committed_offsets = materialize(saved_offsets(spark, data_dir), "saved-offsets")
    # Cross join groups with partitions, using a salt key to distribute the groups.
    group_salt = pmod(F.hash("group_id"), lit(_GROUP_SALT_BUCKETS))
    all_salts = explode(sequence(lit(0), lit(_GROUP_SALT_BUCKETS - 1)))
    groups = (
        committed_offsets.select("group_id").distinct().withColumn("lane", group_salt)
    )
    offset_ranges = get_offset_ranges(MESSAGES.read(spark, data_dir)).withColumn(
        "lane", all_salts
    )
    return plan_starts(offset_ranges.join(groups, "lane"), committed_offsets)


def next_batch_messages(
    spark: SparkSession,
    data_dir: str,
    intake_cap: int = RATE_LIMITED_RAW_COUNTER.intake_cap,
) -> DataFrame:
    """Return the messages in each group's next rate-limited batch.

    A batch spans at most two adjacent buckets of ``intake_cap`` offsets. Including the bucket in
    the join key prevents messages in other buckets from matching.
    """
    offset = col("msg_offset")
    saved_offset = col("saved_offset")
    bucket, start_bucket = (
        call_function("div", column, lit(intake_cap))
        for column in (offset, saved_offset)
    )
    messages = MESSAGES.read(spark, data_dir).withColumn("stretch", bucket)
    batch_buckets = load_valid_offsets(spark, data_dir).withColumn(
        "stretch", explode(array(start_bucket, try_add(start_bucket, lit(1))))
    )
    return (
        join_lookup(messages, batch_buckets, [*PARTITION_COLUMNS, "stretch"])
        .filter(
            (offset >= saved_offset)
            & (clamped_difference(offset, saved_offset) < intake_cap)
        )
        .select("group_id", *POSITION_COLUMNS, "payload")
        .distinct()
    )


def offset_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group_id: str = RATE_LIMITED_RAW_COUNTER.group_id,
) -> DataFrame:
    """Upsert the log end offsets for a group into the offset store and report each entry's change."""
    store = OffsetStore(
        spark, f"{resolve_output_folder(spark, out_dir, 'offset-store')}/offsets"
    )
    snapshot = store.import_commits(COMMITS.read(spark, data_dir))
    log_ends = get_offset_ranges(MESSAGES.read(spark, data_dir)).withColumnRenamed(
        "log_end", "saved_offset"
    )
    store.save(group_id, log_ends)

    existed = lit(True)
    old_offsets = snapshot.select(
        *GROUP_PARTITION_KEY,
        col("saved_offset").alias("old_offset"),
        existed.alias("existed"),
    )
    new_offsets = store.saved_by(group_id).withColumnRenamed("saved_offset", "written")
    outcome = (
        when(col("written").isNull(), "kept")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    return old_offsets.join(new_offsets, GROUP_PARTITION_KEY, "full").select(
        *GROUP_PARTITION_KEY,
        "old_offset",
        coalesce("written", "old_offset").alias("new_offset"),
        outcome.alias("outcome"),
    )
