"""Device health checks: inactivity gaps, clock skew, registry mismatches and volume anomalies."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    percentile_approx,
    sequence,
    translate,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from sightcount.functions.faces import sighting_count
from sightcount.functions.numbers import floor_div
from sightcount.functions.times import arrival_date, arrival_seconds
from sightcount.operators.decode import filter_valid_dates, filter_readable
from sightcount.operators.joins import join_lookup
from sightcount.operators.ordered import compute_lower_medians
from sightcount.sources.captures import read_dated_archive, read_decoded
from sightcount.sources.tables import MESSAGES, POSITION_COLUMNS, REGISTRY
from sightcount.workspace import materialize

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of percentile_approx is about 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def device_silences(
    spark: SparkSession, data_dir: str, longer_than: int = 21_600
) -> DataFrame:
    """Find gaps of over ``longer_than`` seconds (default six hours) in a device's readable messages.

    ``caught_up`` counts captures that occurred during a gap and were delivered afterwards.
    """
    arrival_time = col("arrival")
    event_time = col("stated")
    silent_from = col("silent_from")
    silent_until = col("silent_until")
    messages = materialize(
        filter_readable(read_decoded(spark, data_dir)).select(
            *POSITION_COLUMNS,
            "device_id",
            arrival_seconds().alias("arrival"),
            col("event_seconds").alias("stated"),
        ),
        "arrivals",
    )

    def to_time_bucket(seconds: Column) -> Column:
        return floor_div(seconds, longer_than)

    # A gap is longer than a bucket, so only each bucket's first and last arrivals need sorting.
    latest_arrival = (
        MESSAGES.read(spark, data_dir).agg(F.max(arrival_seconds())).scalar()
    )
    gaps = materialize(
        messages.groupBy("device_id", to_time_bucket(arrival_time))
        .agg(
            F.min(arrival_time).alias("first"), F.max(arrival_time).alias("silent_from")
        )
        .withColumn(
            "next", lead("first").over(Window.partitionBy("device_id").orderBy("first"))
        )
        .select(
            "device_id",
            silent_from,
            coalesce("next", latest_arrival).alias("silent_until"),
            col("next").isNull().alias("ongoing"),
        )
        .filter(silent_until - silent_from > longer_than),
        "silences",
    )

    # A bucket overlaps at most two gaps per device, limiting join fan-out to two rows per message.
    gap_buckets = explode(
        sequence(to_time_bucket(silent_from), to_time_bucket(silent_until))
    )
    delayed = messages.filter(event_time < arrival_time).withColumn(
        "cell", to_time_bucket(event_time)
    )
    late_counts = (
        join_lookup(
            delayed, gaps.withColumn("cell", gap_buckets), ["device_id", "cell"]
        )
        .filter(
            (event_time > silent_from)
            & (event_time < silent_until)
            & (arrival_time >= silent_until)
        )
        .groupBy("device_id", silent_from)
        .agg(count_distinct(*POSITION_COLUMNS).alias("caught_up"))
    )
    return gaps.join(late_counts, ["device_id", "silent_from"], "left").fillna(
        {"caught_up": 0}
    )


def _read_message_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages with a valid capture date, adding ``arrival_date`` and ``delay`` in seconds."""
    return filter_valid_dates(read_decoded(spark, data_dir)).withColumns(
        {
            "arrival_date": arrival_date(),
            "delay": arrival_seconds() - col("capture_time"),
        }
    )


def device_clock_offsets(
    spark: SparkSession, data_dir: str, tolerance: int = 60
) -> DataFrame:
    """Classify each device's daily clock skew by the exact median delay from capture to arrival."""
    group_keys = ["device_id", "arrival_date"]
    is_date_mismatch = col("capture_date") != col("arrival_date")
    histogram = materialize(
        _read_message_delays(spark, data_dir)
        .groupBy(*group_keys, "delay")
        .agg(count("*").alias("rows"), count_if(is_date_mismatch).alias("other_day")),
        "delays",
    )
    totals = histogram.groupBy(*group_keys).agg(
        F.sum("rows").alias("messages"),
        F.min("delay").alias("min_delay"),
        F.sum("other_day").alias("other_day_messages"),
    )
    median = col("median")
    clock_status = when(median < -tolerance, "ahead").when(median > tolerance, "behind")
    return totals.join(
        compute_lower_medians(histogram, group_keys, "delay", "rows"), group_keys
    ).select(
        *group_keys,
        "messages",
        "min_delay",
        median.alias("median_delay"),
        "other_day_messages",
        clock_status.otherwise("ok").alias("verdict"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles, to help choose the allowed lateness for daily counts."""
    quantiles = percentile_approx(
        "delay", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _read_message_delays(spark, data_dir)
        .groupBy("topic", "arrival_date")
        .agg(
            count("*").alias("messages"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("delay").alias("max_delay"),
        )
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the devices that send messages against the device registry.

    For an unregistered sender, ``likely_device_id`` is a registered id that matches after trimming
    whitespace and normalising ASCII case.
    """
    registry = REGISTRY.read(spark, data_dir).withColumn("registered", lit(True))
    senders = (
        filter_readable(read_decoded(spark, data_dir)).groupBy("device_id").count()
    )
    normalised_id = translate(
        btrim("device_id", lit(" \t\r\n")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    id_lookup = registry.groupBy(normalised_id.alias("spelling")).agg(
        F.min("device_id").alias("likely")
    )
    is_unregistered = col("registered").isNull()
    status = when(is_unregistered, "unregistered").when(col("count").isNull(), "silent")
    return (
        senders.join(registry, "device_id", "full")
        .join(id_lookup, normalised_id == col("spelling"), "left")
        .select(
            "device_id",
            status.otherwise("active").alias("status"),
            zeroifnull("count").alias("messages"),
            "org_id",
            when(is_unregistered, col("likely")).alias("likely_device_id"),
        )
    )


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, factor: int = 3, least_change: int = 10
) -> DataFrame:
    """Flag daily device counts above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median for the same weekday over the previous four weeks, at least three of
    which must have data. Absolute changes smaller than ``least_change`` are ignored.
    """
    num, baseline = col("num"), col("baseline")
    baseline_window = (
        Window.partitionBy("device_id", weekday("capture_date"))
        .orderBy(unix_date("capture_date"))
        .rangeBetween(-28, -7)
    )
    day_count, total, min_num, max_num = (
        agg(num).over(baseline_window) for agg in (count, F.sum, F.min, F.max)
    )
    # For three or four values, the median equals the mean after excluding the min and max.
    median = when(day_count >= 3, (total - min_num - max_num) / (day_count - 2))
    direction = when(num > baseline * factor, "spike").when(
        num * factor < baseline, "drop"
    )
    return (
        read_dated_archive(spark, data_dir)
        .groupBy("device_id", "capture_date")
        .agg(F.sum(sighting_count()).alias("num"))
        .withColumn("baseline", median)
        .withColumn("direction", direction)
        .filter((F.abs(num - baseline) >= least_change) & col("direction").isNotNull())
    )
