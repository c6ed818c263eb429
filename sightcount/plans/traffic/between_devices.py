"""Cross-device traffic reports, aggregated so that no entity ids are exposed."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    struct,
)

from sightcount.functions.numbers import floor_div
from sightcount.operators.ordered import with_previous_row
from sightcount.operators.similarity import find_similar_sets
from sightcount.operators.unnest import extract_identified_sightings
from sightcount.sources.captures import read_archive, read_dated_archive


def device_overlap(
    spark: SparkSession, data_dir: str, threshold: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Find device pairs whose entity sets have a Jaccard similarity of at least ``threshold``."""
    sightings = extract_identified_sightings(
        read_archive(spark, data_dir).filter(col("device_id") != "")
    )
    set_members = (
        sightings.select("device_id", "entity_id").distinct().toDF("set", "element")
    )
    device_structs = [
        struct(
            col(f"set_{side}").alias("device"), col(f"size_{side}").alias("entities")
        )
        for side in "ab"
    ]
    first = least(*device_structs)
    second = greatest(*device_structs)
    return find_similar_sets(set_members, threshold).select(
        first["device"].alias("device_a"),
        second["device"].alias("device_b"),
        first["entities"].alias("entities_a"),
        second["entities"].alias("entities_b"),
        "shared",
        expr("shared / (size_a + size_b - shared)").alias("similarity"),
    )


def device_flows(
    spark: SparkSession, data_dir: str, longest_move: int = 1_800
) -> DataFrame:
    """Count device-to-device transitions within ``longest_move`` seconds, with their mean duration.

    Each entity's timeline is sorted in one-minute blocks to avoid skew: an id that many devices
    keep reporting would otherwise be sorted in a single task.
    """
    event_columns = ["capture_time", "device_id"]
    captures = read_dated_archive(spark, data_dir).filter(col("device_id") != "")
    events = (
        extract_identified_sightings(captures)
        .select("entity_id", *event_columns)
        .distinct()
    )
    minute_block = floor_div(col("capture_time"), 60)
    return (
        with_previous_row(
            events, ["entity_id"], event_columns, minute_block, event_columns
        )
        .select(
            "entity_id",
            col("previous.device_id").alias("from_device"),
            col("device_id").alias("to_device"),
            (col("capture_time") - col("previous.capture_time")).alias("seconds"),
        )
        .filter(
            (col("from_device") != col("to_device")) & (col("seconds") <= longest_move)
        )
        .groupBy("from_device", "to_device")
        .agg(
            count("*").alias("moves"),
            count_distinct("entity_id").alias("entities"),
            avg("seconds").alias("mean_seconds"),
        )
    )
