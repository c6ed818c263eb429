"""Entity-device relations, as overall aggregates and as sessionized visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    size,
    when,
)

from sightcount.functions.numbers import floor_div, sum_columns
from sightcount.functions.times import epoch_to_date
from sightcount.operators.decode import filter_valid_dates
from sightcount.operators.unnest import extract_identified_sightings, explode_sightings
from sightcount.sinks.keyed_table import DELETED_COLUMN, KeyedTable
from sightcount.sources.feed import BACKLOG, Feed
from sightcount.streaming.runner import run_foreach_batch, run_upserts
from sightcount.workspace import cached, resolve_output_folder

PAIR_COLUMNS = ["entity_id", "device_id"]
_SPAN_SCHEMA = "entity_id string, device_id string, first_time bigint, last_time bigint, num bigint"


def entity_device_relation_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = BACKLOG
) -> DataFrame:
    """Maintain the first and last capture time, sighting count and active days per entity and device.

    Each pair's state holds its set of dates, so a date seen in several batches is counted once.
    The set is bounded by the 100-year range of valid capture dates.
    """
    output_path = resolve_output_folder(spark, out_dir, "relations")
    table = KeyedTable(
        spark,
        f"{output_path}/relations",
        f"{_SPAN_SCHEMA}, active_days bigint",
        PAIR_COLUMNS,
    )
    relations_df = (
        explode_sightings(filter_valid_dates(feed.decoded(spark, data_dir)))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            *_build_span_aggregates(),
            size(collect_set("capture_date")).alias("active_days"),
        )
    )
    return run_upserts(relations_df, table, output_path, feed)


def stream_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = BACKLOG,
    gap_seconds: int = 300,
) -> DataFrame:
    """Sessionize sightings into visits per entity and device, splitting on gaps over ``gap_seconds``.

    A late sighting can extend a stored visit or merge two, so the table serves as the state; a
    session window would need a watermark and drop late data. A visit is stored in every ``day``
    partition it overlaps, so that a batch reads only the days around its own sightings.
    """
    output_path = resolve_output_folder(spark, out_dir, "visits")
    keys = ["day", *PAIR_COLUMNS, "first_time"]
    table = KeyedTable(
        spark,
        f"{output_path}/visits",
        f"{_SPAN_SCHEMA}, day date",
        keys,
        date_column="day",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sightings in the same gap-sized time bucket always belong to one visit. Pre-aggregating
        # them limits even a hot key to one span per bucket.
        time_bucket = floor_div(col("capture_time"), gap_seconds).alias("cell")
        with cached(
            batch_df.groupBy(*PAIR_COLUMNS, time_bucket)
            .agg(*_build_span_aggregates())
            .drop("cell")
        ) as new_df:
            lookup_keys_df = new_df.select(
                *PAIR_COLUMNS, _explode_span_days(margin=gap_seconds)
            ).distinct()
            existing_df = table.matching(lookup_keys_df).drop("day").distinct()
            changes_df = _compute_visit_changes(existing_df, new_df, gap_seconds)
            table.upsert(changes_df.select("*", _explode_span_days()), batch_id)

    sightings_df = extract_identified_sightings(
        filter_valid_dates(feed.decoded(spark, data_dir))
    )
    run_foreach_batch(
        sightings_df.select(*PAIR_COLUMNS, "capture_time"),
        upsert_batch,
        output_path,
        feed,
    )
    return (
        table.read().filter(col("day") == epoch_to_date(col("first_time"))).drop("day")
    )


def _build_span_aggregates() -> list[Column]:
    """Return aggregate expressions for the first and last capture time and the sighting count."""
    return [
        F.min("capture_time").alias("first_time"),
        F.max("capture_time").alias("last_time"),
        count("*").alias("num"),
    ]


def _explode_span_days(margin: int = 0) -> Column:
    """Explode a span into one row per ``day``, after padding both ends by ``margin`` seconds."""
    start_date = epoch_to_date(col("first_time") - margin)
    end_date = epoch_to_date(col("last_time") + margin)
    return explode(sequence(start_date, end_date)).alias("day")


def _compute_visit_changes(
    existing_df: DataFrame, new_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return new and updated visits, plus tombstones for the existing visits merged into them."""
    first_time = col("first_time")
    visit_start = col("visit_start")
    pair_window = Window.partitionBy(*PAIR_COLUMNS).orderBy(first_time)
    max_prior_end = F.max("last_time").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_visit_start = coalesce(first_time - max_prior_end > gap_seconds, lit(True))
    # Every span counts towards its visit. A superseded visit also emits a tombstone for its old key.
    is_superseded = ~col("is_new") & (first_time != visit_start)
    start_times = when(is_superseded, array(visit_start, first_time)).otherwise(
        array(visit_start)
    )
    return (
        existing_df.withColumn("is_new", lit(False))
        .unionByName(new_df.withColumn("is_new", lit(True)))
        .withColumn("opening", when(is_visit_start, first_time))
        .withColumn("visit_start", F.max("opening").over(pair_window))
        .withColumn("first_time", explode(start_times))
        .groupBy(
            *PAIR_COLUMNS, first_time, (first_time != visit_start).alias(DELETED_COLUMN)
        )
        .agg(
            F.max("last_time").alias("last_time"),
            *sum_columns("num"),
            bool_or("is_new").alias("grew"),
        )
        .filter(col("grew") | col(DELETED_COLUMN))
    )
