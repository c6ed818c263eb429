"""Offset ranges for rate-limited batches and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, desc, octet_length, zeroifnull

from sightcount.functions.numbers import floor_to
from sightcount.functions.offset_bits import count_offsets_from, offset_mask, word_index
from sightcount.functions.times import HOUR, arrival_seconds
from sightcount.operators.decode import with_capture_date
from sightcount.operators.joins import join_lookup
from sightcount.operators.offsets import (
    get_offset_ranges,
    offset_after_batches,
    with_batch_no,
)
from sightcount.operators.ordered import with_range_sums, explode_signed_bounds
from sightcount.settings import RATE_LIMITED_RAW_COUNTER
from sightcount.sources.captures import read_decoded
from sightcount.sources.tables import MESSAGES, PARTITION_COLUMNS, POSITION_COLUMNS
from sightcount.workspace import materialize


def batch_offset_ranges(
    spark: SparkSession,
    data_dir: str,
    intake_cap: int = RATE_LIMITED_RAW_COUNTER.intake_cap,
) -> DataFrame:
    """Split each partition into rate-limited batches and return their offset ranges and sizes."""
    messages = MESSAGES.read(spark, data_dir)
    offset_ranges = materialize(get_offset_ranges(messages), "held")
    sizes = messages.select(
        *POSITION_COLUMNS, octet_length("payload").alias("size")
    ).distinct()
    batch_no = col("batch_no")
    return (
        with_batch_no(sizes, offset_ranges, intake_cap)
        .groupBy(
            *PARTITION_COLUMNS,
            batch_no,
            offset_after_batches(batch_no, intake_cap).alias("from_offset"),
            offset_after_batches(batch_no + 1, intake_cap).alias("until_offset"),
        )
        .agg(
            count("*").alias("messages"),
            F.sum(zeroifnull("size")).alias("payload_bytes"),
        )
    )


def rewind_offsets_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset, per partition and hour, that replays all arrivals from that hour onward.

    Use this to reset a consumer group after a faulty run. Arrival times are not necessarily
    monotonic in offset order, so ``from_offset`` may belong to a message from a later hour.
    """
    hour_desc_window = Window.partitionBy(*PARTITION_COLUMNS).orderBy(
        desc("hour_start")
    )
    return (
        MESSAGES.read(spark, data_dir)
        .groupBy(
            *PARTITION_COLUMNS, floor_to(arrival_seconds(), HOUR).alias("hour_start")
        )
        .agg(F.min("msg_offset").alias("lowest"))
        .select(
            *PARTITION_COLUMNS,
            "hour_start",
            F.min("lowest").over(hour_desc_window).alias("from_offset"),
        )
    )


def replay_ranges_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges needed to reprocess each capture date, with scanned message counts."""
    offset = col("msg_offset")
    bitmaps = materialize(
        with_capture_date(read_decoded(spark, data_dir))
        .groupBy("capture_date", *PARTITION_COLUMNS, word_index(offset).alias("word"))
        .agg(
            offset_mask(offset).alias("held"),
            F.min(offset).alias("lowest"),
            F.max(offset).alias("highest"),
        ),
        "dated-offsets",
    )
    ranges = (
        bitmaps.filter(col("capture_date").isNotNull())
        .groupBy("capture_date", *PARTITION_COLUMNS)
        .agg(
            F.min("lowest").alias("from_offset"),
            (F.max("highest") + 1).alias("until_offset"),
            F.sum(bit_count("held")).alias("wanted_messages"),
        )
    )
    return _with_scanned_message_count(materialize(ranges, "replay-ranges"), bitmaps)


def _with_scanned_message_count(ranges: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Count offsets per range by summing whole bitmap words and adjusting for both boundary words."""
    bitmaps = bitmaps.select(
        *PARTITION_COLUMNS, "word", "held", bit_count("held").alias("messages")
    )
    word_ranges = ranges.withColumns(
        {
            "from_word": word_index(col("from_offset")),
            "until_word": word_index(col("until_offset")),
        }
    )
    bounds = ("from_word", "until_word")
    whole_word_counts = with_range_sums(
        word_ranges, bitmaps, PARTITION_COLUMNS, "word", bounds, ["messages"]
    )

    endpoints = ranges.select("*", explode_signed_bounds("from_offset", "until_offset"))
    count_below_bound = col("messages") - count_offsets_from(
        col("word"), col("held"), col("bound")
    )
    boundary_words = join_lookup(
        bitmaps,
        endpoints.withColumn("word", word_index(col("bound"))),
        [*PARTITION_COLUMNS, "word"],
    )
    return (
        whole_word_counts.select(*ranges.columns, "messages")
        .union(boundary_words.select(*ranges.columns, col("sign") * count_below_bound))
        .groupBy(*ranges.columns)
        .agg(F.sum("messages").alias("scanned_messages"))
    )
