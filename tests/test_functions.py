"""Tests for numeric, time, key and offset bitmask column expressions."""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from sightcount.functions.keys import RAW_KEY, format_result_line
from sightcount.functions.numbers import (
    LONG_MAX,
    clamped_difference,
    floor_div,
    parse_long,
)
from sightcount.functions.offset_bits import count_offsets_from, offset_mask, word_index
from sightcount.functions.times import (
    epoch_to_date,
    month_day,
    parse_seconds,
    week_start,
    zone_or_utc,
)


def evaluate(spark, function, values, data_type):
    return list(
        spark.range(1)
        .select(*(function(lit(v).cast(data_type)) for v in values))
        .first()
    )


def test_parse_long_accepts_only_optional_sign_and_ascii_digits(spark):
    valid_cases = {"5": 5, "+5": 5, "-0": 0, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)}
    invalid_inputs = [
        None,
        "",
        "+",
        " 5",
        "5 ",
        "5\n",
        "1.0",
        "1e3",
        "٥",
        "5L",
        str(2**63),
    ]
    assert evaluate(spark, parse_long, valid_cases, "string") == list(
        valid_cases.values()
    )
    assert evaluate(spark, parse_long, invalid_inputs, "string") == [None] * len(
        invalid_inputs
    )


def test_parse_seconds_returns_null_for_out_of_range_timestamps(spark):
    inputs = ["8999999999999", "9000000000000", "-8999999999999", str(-(2**63))]
    expected = [8_999_999_999_999, None, -8_999_999_999_999, None]
    assert evaluate(spark, parse_seconds, inputs, "string") == expected


def test_floor_div_rounds_down_without_precision_loss(spark):
    numbers = [-11, -10, -1, 0, 9, LONG_MAX]
    quotients = evaluate(spark, lambda number: floor_div(number, 10), numbers, "bigint")
    assert quotients == [number // 10 for number in numbers]


def test_clamped_difference_is_non_negative_and_does_not_overflow(spark):
    lower_bounds = [3, 5, 9, -(2**63), None]
    differences = evaluate(
        spark, lambda lower: clamped_difference(lit(5), lower), lower_bounds, "bigint"
    )
    assert differences == [2, 0, 0, LONG_MAX, None]


@pytest.mark.parametrize(
    "zone", ["UTC", "Asia/Shanghai", "America/New_York", "Pacific/Apia"]
)
def test_month_day_respects_time_zone(spark, zone):
    dst_transition_times = range(1_730_516_400, 1_730_710_800, 3_599)
    times = [0, -1, 951_782_400, 1_514_764_800, *dst_transition_times]
    expected = [
        datetime.fromtimestamp(time, ZoneInfo(zone)).strftime("%m%d") for time in times
    ]
    assert (
        evaluate(spark, lambda time: month_day(time, zone), times, "bigint") == expected
    )


def test_month_day_handles_extreme_years(spark):
    four_centuries = 146_097 * 86_400
    times = [951_782_400 + cycles * four_centuries for cycles in (-700, 137, 700)]
    assert evaluate(spark, month_day, times, "bigint") == ["0229"] * 3


def test_weeks_start_on_monday(spark):
    times = [1_734_911_999, 1_734_912_000]
    week_starts = evaluate(
        spark, lambda time: week_start(epoch_to_date(time)), times, "bigint"
    )
    assert week_starts == [date(2024, 12, 16), date(2024, 12, 23)]


def test_non_iana_time_zones_fall_back_to_utc(spark):
    valid_zones = ["Europe/Berlin", "Etc/GMT+8", "Japan", "EST"]
    invalid_zones = [
        None,
        "",
        "europe/berlin",
        "+08:00",
        "GMT+8",
        "CST",
        "Local/Unset",
        "localtime",
    ]
    zones = evaluate(spark, zone_or_utc, valid_zones + invalid_zones, "string")
    assert zones == valid_zones + ["UTC"] * len(invalid_zones)


def test_format_result_line(spark):
    df = spark.createDataFrame([("v", "c\t", "", "5")], RAW_KEY.columns)
    line = df.select(format_result_line(RAW_KEY.text(), lit(12))).first()[0]
    assert line == "--------------didv\tc\t\t\t5:12"


@pytest.mark.parametrize("start", [-70, -1, 0, 63, 64, 65, 127, 128, 2**40])
def test_bitmasks_count_distinct_offsets(spark, start):
    offsets = [-65, -1, 0, 0, 5, 63, 63, 64, 127, 2**40]
    offset = col("offset")
    word = word_index(offset)
    grouped_by_word = (
        spark.range(1).select(explode(lit(offsets)).alias("offset")).groupBy(word)
    )
    counts_df = grouped_by_word.agg(
        count_offsets_from(word, offset_mask(offset), lit(start)).alias("count")
    )
    assert counts_df.agg(F.sum("count")).first()[0] == len(
        {o for o in offsets if o >= start}
    )
