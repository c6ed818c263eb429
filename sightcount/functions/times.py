"""Calendar arithmetic on epoch seconds."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    pmod,
    split,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

from sightcount.functions.binding import let
from sightcount.functions.numbers import parse_long

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 86_400

# A capture time is valid ("dated") if it falls in the years 2000 to 2099, UTC.
MIN_VALID_EPOCH_SECONDS = 946_684_800
MAX_VALID_EPOCH_SECONDS = 4_102_444_799

# Larger values don't fit in a timestamp, so they are treated as non-numeric.
MAX_TIMESTAMP_SECONDS = 9 * 10**12 - 1

# IANA zones that Spark can convert to, although its timestamp parser doesn't recognise them.
_FIXED_OFFSET_ZONES = ["EST", "HST", "MST"]


def parse_seconds(text: Column) -> Column:
    """Parse a string as epoch seconds, or return null if it is non-numeric or out of range."""

    def null_if_out_of_range(seconds: Column) -> Column:
        return when(
            seconds.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), seconds
        )

    return let(parse_long(text), null_if_out_of_range)


def is_valid_epoch_seconds(seconds: Column) -> Column:
    return seconds.between(MIN_VALID_EPOCH_SECONDS, MAX_VALID_EPOCH_SECONDS)


def is_valid_epoch_millis(value: Column) -> Column:
    """Check whether ``value`` is a valid capture time when interpreted as epoch milliseconds."""
    return value.between(
        MIN_VALID_EPOCH_SECONDS * 1000, MAX_VALID_EPOCH_SECONDS * 1000 + 999
    )


def epoch_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / DAY).cast("int"))


def epoch_to_hour(seconds: Column) -> Column:
    return (pmod(seconds, lit(DAY)) / HOUR).cast("int")


def to_local_seconds(seconds: Column, zone: Column | str) -> Column:
    """Shift a time so ``epoch_to_date`` and ``epoch_to_hour`` return local values for ``zone``."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone))


def month_day(seconds: Column, zone: str = "UTC") -> Column:
    """Format the month and day in ``zone`` as four digits, MMdd."""
    date = epoch_to_date(seconds if zone == "UTC" else to_local_seconds(seconds, zone))
    return lpad((month(date) * 100 + dayofmonth(date)).cast("string"), 4, "0")


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def zone_or_utc(name: Column) -> Column:
    """Return ``name`` if it is an IANA time zone that Spark supports, otherwise ``UTC``.

    Spark alone would also accept offsets and ambiguous abbreviations such as ``CST``.
    """
    iana_names = split(lit(" ".join(sorted(zoneinfo.available_timezones()))), " ")
    is_parseable = try_to_timestamp(
        concat(lit("2000 "), name), lit("yyyy VV")
    ).isNotNull()
    is_supported = is_parseable | name.isin(_FIXED_OFFSET_ZONES)
    return when(array_contains(iana_names, name) & is_supported, name).otherwise("UTC")


def arrival_seconds() -> Column:
    """Return a message's broker arrival time in epoch seconds, rounded down."""
    return unix_seconds("arrived_at")


def arrival_date() -> Column:
    return epoch_to_date(arrival_seconds())
