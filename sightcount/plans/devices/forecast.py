"""Forecast each device's captures one week ahead, to plan ingestion rate limits and partitions."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    date_add,
    datediff,
    floor,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from sightcount.sinks.files import replace_table
from sightcount.sources.captures import read_dated_archive
from sightcount.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Exponential decay factor: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.9

# Weight, in captures, of the uniform prior that smooths each device's weekday distribution.
_PRIOR_CAPTURES = 15


def device_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = date(2024, 12, 16),
    history_weeks: int = 11,
) -> DataFrame:
    """Forecast each device's daily captures for the week starting on ``first_day``.

    The exponentially weighted volume of the preceding weeks is split by the device's weekday
    distribution. The ``errors`` table compares the forecast's mean absolute error with that of a
    seasonal naive baseline, which repeats the previous week.
    """
    output_path = resolve_output_folder(spark, out_dir, "forecast")
    day_offset = col("day")
    captures = col("captures")
    is_history = day_offset < 0
    total_weight = sum(_WEEKLY_DECAY**age for age in range(history_weeks))
    weight = F.pow(lit(_WEEKLY_DECAY), floor((-1 - day_offset) / 7)) / total_weight

    def sum_captures_if(condition: Column) -> Column:
        return F.sum(when(condition, captures).otherwise(0))

    weekday_stats = [
        struct(
            date_add(lit(first_day), days_ahead).alias("forecast_date"),
            sum_captures_if(day_offset == days_ahead).alias("actual"),
            sum_captures_if(day_offset == days_ahead - 7).alias("last_week"),
            sum_captures_if(
                is_history & (pmod(day_offset, lit(7)) == days_ahead)
            ).alias("on_weekday"),
        )
        for days_ahead in range(7)
    ]
    weekday_share = (col("on_weekday") + _PRIOR_CAPTURES / 7) / (
        col("in_history") + _PRIOR_CAPTURES
    )
    # The median minimises absolute error. For count data it is approximately
    # floor(mean + 1/3).
    median = floor(col("volume") * weekday_share + 1 / 3).cast("double")
    forecasts = (
        read_dated_archive(spark, data_dir)
        .withColumn("day", datediff("capture_date", lit(first_day)))
        .filter(day_offset.between(-7 * history_weeks, 6))
        .groupBy("device_id", day_offset)
        .agg(count_distinct("capture_id").alias("captures"))
        .groupBy("device_id")
        .agg(
            sum_captures_if(is_history).alias("in_history"),
            F.sum(when(is_history, captures * weight)).alias("volume"),
            array(*weekday_stats).alias("week"),
        )
        .filter(col("in_history") > 0)
        .select("*", inline("week"))
        .select(
            "device_id",
            "forecast_date",
            "actual",
            "last_week",
            median.alias("forecast"),
        )
    )
    forecasts = replace_table(forecasts, f"{output_path}/forecasts")

    errors = forecasts.agg(
        *(
            avg(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
            for name in ("forecast", "last_week")
        )
    )
    log.info(
        "Mean absolute errors: %s",
        replace_table(errors, f"{output_path}/errors").first().asDict(),
    )
    return forecasts
