"""Reach metrics: the number of distinct entities seen by devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
)

from sightcount.functions.numbers import sum_columns
from sightcount.functions.sketches import distinct_sketch
from sightcount.functions.times import week_start
from sightcount.operators.counting import DAILY_KEY, count_daily_sightings
from sightcount.operators.registry import with_owner
from sightcount.operators.unnest import extract_identified_sightings, explode_sightings
from sightcount.sinks.files import replace_table
from sightcount.sources.captures import read_dated_archive
from sightcount.sources.tables import REGISTRY
from sightcount.workspace import resolve_output_folder

_DEVICE_DAY_COLUMNS = ["device_id", "capture_date"]
_DAYS_PER_WEEK = 7


def new_and_returning_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning entities per device and day.

    ``back_within_week`` counts the new entities that the device sees again within seven days.
    """
    date = col("capture_date")
    entity_window = Window.partitionBy("device_id", "entity_id").orderBy(date)
    is_new = col("is_new")
    days_to_next = col("days_to_next")
    return (
        extract_identified_sightings(read_dated_archive(spark, data_dir))
        .select(*DAILY_KEY)
        .distinct()
        .withColumn("is_new", lag(date).over(entity_window).isNull())
        .withColumn("days_to_next", datediff(lead(date).over(entity_window), date))
        .groupBy(*_DEVICE_DAY_COLUMNS)
        .agg(
            count("*").alias("entities"),
            count_if(is_new).alias("new_entities"),
            count_if(~is_new).alias("returning_entities"),
            count_if(is_new & (days_to_next <= _DAYS_PER_WEEK)).alias(
                "back_within_week"
            ),
        )
    )


def rolling_week_reach(
    spark: SparkSession, data_dir: str, days: int = _DAYS_PER_WEEK
) -> DataFrame:
    """Compute exact distinct entity and sighting counts per device over a rolling window.

    Each date on which an entity is seen emits a +1 delta, then a -1 delta after ``days`` days or on
    the entity's next date, whichever is first. A running sum of deltas avoids collecting id sets.
    """
    date, num = col("capture_date"), col("num")
    expiry_date = date_add(date, days)
    next_date = lead(date).over(
        Window.partitionBy("device_id", "entity_id").orderBy(date)
    )
    cumulative_window = Window.partitionBy("device_id").orderBy(date)

    def build_delta(
        effective_date: Column,
        day_entities: int,
        week_entities: int,
        week_sightings: Column,
    ) -> Column:
        return struct(
            effective_date.alias("capture_date"),
            lit(day_entities).alias("day_entities"),
            lit(week_entities).alias("week_entities"),
            week_sightings.alias("week_sightings"),
        )

    deltas = array(
        build_delta(date, 1, 1, num),
        build_delta(least(expiry_date, "next_date"), 0, -1, num * 0),
        build_delta(expiry_date, 0, 0, -num),
    )
    rolling_columns = ["week_entities", "week_sightings"]
    return (
        count_daily_sightings(read_dated_archive(spark, data_dir))
        .withColumn("next_date", next_date)
        .select("device_id", inline(deltas))
        .groupBy(*_DEVICE_DAY_COLUMNS)
        .agg(*sum_columns("day_entities", *rolling_columns))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in rolling_columns}
        )
        .filter(col("day_entities") > 0)
    )


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per device and day, then estimate weekly reach per owner."""
    sketches = (
        explode_sightings(read_dated_archive(spark, data_dir))
        .groupBy(*_DEVICE_DAY_COLUMNS)
        .agg(distinct_sketch("entity_id").alias("sketch"))
    )
    stored_sketches = replace_table(
        sketches, f"{resolve_output_folder(spark, out_dir, 'reach')}/summaries"
    )
    return estimate_weekly_owner_reach(stored_sketches, REGISTRY.read(spark, data_dir))


def estimate_weekly_owner_reach(sketches: DataFrame, registry: DataFrame) -> DataFrame:
    """Merge stored daily sketches to estimate distinct entities per owner and week."""
    return (
        with_owner(sketches, registry)
        .groupBy("org_id", week_start(col("capture_date")).alias("week_start"))
        .agg(
            count("*").alias("device_days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("entities"),
        )
    )
