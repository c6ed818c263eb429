"""Topic health checks for message loss, duplicate deliveries and partition skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from sightcount.functions.offset_bits import offset_mask, word_index
from sightcount.functions.times import arrival_date, arrival_seconds
from sightcount.operators.decode import payload_digest
from sightcount.operators.ordered import get_block_id, with_previous_row
from sightcount.sources.captures import read_messages
from sightcount.sources.tables import MESSAGES, PARTITION_COLUMNS, POSITION_COLUMNS


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps in each partition, with the arrival times before and after each gap."""
    arrivals = MESSAGES.read(spark, data_dir).select(
        *POSITION_COLUMNS, arrival_seconds().alias("time")
    )
    gap_start = col("previous.msg_offset") + 1
    gap_end = col("msg_offset")
    block_id = get_block_id("msg_offset")
    return (
        with_previous_row(
            arrivals.distinct(),
            PARTITION_COLUMNS,
            ["msg_offset"],
            block_id,
            ["msg_offset", "time"],
        )
        .filter(gap_end > gap_start)
        .select(
            *PARTITION_COLUMNS,
            gap_start.alias("from_offset"),
            gap_end.alias("until_offset"),
            (gap_end - gap_start).alias("missing"),
            col("previous.time").alias("before_time"),
            col("time").alias("after_time"),
        )
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count original messages, redeliveries and producer resends per partition and arrival date."""
    keys = [*PARTITION_COLUMNS, "arrival_date"]
    offset = col("msg_offset")
    delivery_counts = (
        MESSAGES.read(spark, data_dir)
        .withColumn("arrival_date", arrival_date())
        .groupBy(*keys, word_index(offset))
        .agg(count("*").alias("rows"), bit_count(offset_mask(offset)).alias("offsets"))
        .groupBy(*keys)
        .agg(F.sum("rows").alias("deliveries"), F.sum("offsets").alias("offsets"))
    )
    # Null payloads are not duplicates of each other, so key them by partition and offset instead.
    dedup_key = coalesce(
        payload_digest(), concat_ws(" ", "partition_id", offset).cast("binary")
    )
    original_counts = (
        read_messages(spark, data_dir)
        .groupBy("topic", dedup_key)
        .agg(F.min(struct("arrived_at", "partition_id")).alias("first"))
        .select("topic", "first.*")
        .groupBy(*PARTITION_COLUMNS, arrival_date().alias("arrival_date"))
        .agg(count("*").alias("originals"))
    )
    num_originals = zeroifnull("originals")
    return delivery_counts.join(original_counts, keys, "left").select(
        *keys,
        "deliveries",
        (col("deliveries") - col("offsets")).alias("redelivered"),
        (col("offsets") - num_originals).alias("resent"),
        num_originals.alias("originals"),
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew within each topic and the top producer in each partition."""
    key = col("msg_key")
    ranked_producer = when(
        key.isNotNull(), struct((-col("messages")).alias("rank"), key)
    )
    mean_load = avg("messages").over(Window.partitionBy("topic"))
    return (
        MESSAGES.read(spark, data_dir)
        .groupBy(*PARTITION_COLUMNS, key)
        .agg(count("*").alias("messages"), F.sum(octet_length("payload")).alias("size"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("messages").alias("messages"),
            zeroifnull(F.sum("size")).alias("payload_bytes"),
            count(key).alias("senders"),
            F.min(ranked_producer).alias("top"),
        )
        .select(
            *PARTITION_COLUMNS,
            "messages",
            "payload_bytes",
            (col("messages") / mean_load).alias("load_ratio"),
            "senders",
            col("top.msg_key").alias("top_key"),
            zeroifnull(-col("top.rank")).alias("top_key_messages"),
        )
    )
