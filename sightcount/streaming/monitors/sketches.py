"""Approximate streaming aggregations backed by bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    count,
    hll_sketch_estimate,
    inline,
    left,
    length,
    lit,
    spark_partition_id,
    split,
    substr,
)

from sightcount.functions.numbers import sum_columns
from sightcount.functions.sketches import distinct_sketch
from sightcount.operators.decode import filter_valid_dates, filter_readable
from sightcount.operators.unnest import explode_sightings
from sightcount.sinks.keyed_table import KeyedTable
from sightcount.sources.feed import BACKLOG, Feed
from sightcount.streaming.runner import run_foreach_batch, run_upserts
from sightcount.workspace import resolve_output_folder

# A pair is a heavy hitter if it accounts for at least one in this many sightings.
HEAVY_HITTER_DIVISOR = 10_000

# Tracking this many pairs requires 2^17 slots. Counts are then overestimated by at most
# 3.5 / 2^17 of the total, about a quarter of the heavy-hitter threshold.
_MAX_TRACKED_PAIRS = 90_000
_SUMMARY_SCHEMA = (
    "summary struct<sketch: binary, maxItemsTracked: int, itemDataType: string,"
    " itemDataTypeDDL: string>, total bigint"
)

# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 64


def approx_daily_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = BACKLOG
) -> DataFrame:
    """Estimate distinct entities per topic and capture date, using a HyperLogLog sketch as state."""
    output_path = resolve_output_folder(spark, out_dir, "daily-reach")
    keys = ["topic", "capture_date"]
    schema = "topic string, capture_date date, sightings bigint, entities bigint"
    reach_df = (
        explode_sightings(filter_valid_dates(feed.decoded(spark, data_dir)))
        .groupBy(*keys)
        .agg(
            count("*").alias("sightings"),
            hll_sketch_estimate(distinct_sketch("entity_id")).alias("entities"),
        )
    )
    return run_upserts(
        reach_df,
        KeyedTable(spark, f"{output_path}/reach", schema, keys),
        output_path,
        feed,
    )


def approx_heavy_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = BACKLOG
) -> DataFrame:
    """Find the entity-device pairs that account for at least one in 10,000 sightings.

    Each task aggregates its sightings into a frequent-items sketch, so individual pairs are never
    shuffled. These sketches are merged into the stored sketch after each batch.
    """
    output_path = resolve_output_folder(spark, out_dir, "heavy-pairs")
    table = KeyedTable(spark, f"{output_path}/summary", _SUMMARY_SCHEMA, keys=[])

    def call_top_k(
        operation: str, column: str, size: int = _MAX_TRACKED_PAIRS
    ) -> Column:
        return call_function(f"approx_top_k_{operation}", col(column), lit(size))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_sketches_df = (
            batch_df.withColumn("part", spark_partition_id() % _MERGE_GROUPS)
            .groupBy("part")
            .agg(
                call_top_k("accumulate", "pair").alias("summary"),
                count("*").alias("total"),
            )
        )
        # Group by a constant: in a global aggregation, a task with no sketches would run combine and fail.
        all_sketches = (
            partial_sketches_df.drop("part")
            .unionByName(table.read())
            .groupBy(lit("all"))
        )
        merged_df = all_sketches.agg(
            call_top_k("combine", "summary").alias("summary"), *sum_columns("total")
        )
        table.replace(merged_df, batch_id)

    # The sketch takes one string per item. A length prefix prevents collisions between pairs.
    pair_key = concat_ws(":", length("entity_id"), concat("entity_id", "device_id"))
    pairs_df = explode_sightings(filter_readable(feed.decoded(spark, data_dir))).select(
        pair_key.alias("pair")
    )
    run_foreach_batch(pairs_df, merge_batch, output_path, feed)

    key_parts = split("item", ":", 2)
    entity_id_length = key_parts[0].cast("int")
    concatenated_ids = key_parts[1]
    return (
        table.read()
        .select(
            inline(call_top_k("estimate", "summary", 2 * HEAVY_HITTER_DIVISOR)), "total"
        )
        .filter(col("count") * HEAVY_HITTER_DIVISOR >= col("total"))
        .select(
            left(concatenated_ids, entity_id_length).alias("entity_id"),
            substr(concatenated_ids, entity_id_length + 1).alias("device_id"),
            col("count").alias("num"),
            "total",
        )
    )
