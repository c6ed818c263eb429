"""Validate decoded messages and count their sightings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    size,
    when,
)

from sightcount.functions.faces import sighting_count
from sightcount.functions.keys import CountKey, format_result_line
from sightcount.functions.times import month_day
from sightcount.operators.decode import (
    BAD_ARRAY,
    BLANK,
    IDS_NOT_ARRAY,
    MALFORMED,
    NULL_FACE,
    NULL_HEADER,
    is_readable,
)
from sightcount.operators.unnest import explode_sightings
from sightcount.sources.tables import POSITION_COLUMNS

BAD_TIME = "bad_time"
TIME_OUT_OF_RANGE = "time_out_of_range"

DAILY_KEY = ["capture_date", "device_id", "entity_id"]


class PoisonMessageError(ValueError):
    """Raised in strict mode when a message is a JSON object that can't be fully counted."""


def reject_reason(key: CountKey) -> Column:
    """Return a message's rejection reason when counting by ``key``; null if accepted or blank."""
    status = col("status")
    reason = when(status == BLANK, None).when(
        status.isin(MALFORMED, NULL_HEADER), status
    )
    if key.with_orgs:
        reason = reason.when(col("org_text").isNull(), NULL_HEADER)
    reason = reason.when(status == BAD_ARRAY, BAD_ARRAY)
    if key.by_day:
        is_time_missing = col("event_seconds").isNull()
        reason = reason.when(col("faces").isNotNull() & is_time_missing, BAD_TIME)
    return reason


def invalid_time_reason() -> Column:
    """Return the reason a message has no ``capture_time``; null if it has one or is blank."""
    return (
        when(col("capture_time").isNotNull() | (col("status") == BLANK), None)
        .when(~is_readable(), col("status"))
        .when(col("event_seconds").isNull(), BAD_TIME)
        .otherwise(TIME_OUT_OF_RANGE)
    )


def fatal_reason(key: CountKey) -> Column:
    """Return the reason a message is fatal in strict mode. Only JSON objects can be fatal."""
    return coalesce(
        when(col("status") != MALFORMED, reject_reason(key)),
        *(
            when(array_contains("face_defects", defect), defect)
            for defect in (NULL_FACE, IDS_NOT_ARRAY)
        ),
    )


def is_countable(key: CountKey) -> Column:
    """Check whether a message has all the fields required by ``key``."""
    countable = is_readable()
    if key.with_orgs:
        countable &= col("org_text").isNotNull()
    if key.by_day:
        countable &= col("event_seconds").isNotNull()
    return countable


def volume_aggregates(key: CountKey) -> list[Column]:
    """Return aggregates for total ``messages`` and the ``sightings`` countable by ``key``."""
    accepted_sightings = when(is_countable(key), sighting_count()).otherwise(0)
    return [count("*").alias("messages"), F.sum(accepted_sightings).alias("sightings")]


def select_cache_columns(decoded: DataFrame, key: CountKey) -> DataFrame:
    """Select the columns to cache for counting and reporting.

    The payload is kept only for rejected or defective messages, since reports include it.
    """
    has_defect = size(array_compact("face_defects")) > 0
    payload = when(reject_reason(key).isNotNull() | has_defect, col("payload")).alias(
        "payload"
    )
    header_columns = [
        "status",
        "device_id",
        "event_seconds" if key.by_day else "event_time",
    ]
    if key.with_orgs:
        header_columns.append("org_text")
    return decoded.select(
        *POSITION_COLUMNS, *header_columns, "faces", "face_defects", payload
    )


def fail_on_poison(decoded: DataFrame, key: CountKey) -> None:
    """Raise ``PoisonMessageError`` for the first fatal message, if there is one."""
    fatal = decoded.select(*POSITION_COLUMNS, fatal_reason(key).alias("reason")).dropna(
        subset="reason"
    )
    first = fatal.orderBy(*POSITION_COLUMNS).first()
    if first is not None:
        raise PoisonMessageError(
            f"{first.reason} in topic {first.topic}, partition {first.partition_id},"
            f" offset {first.msg_offset}"
        )


def get_rejected_messages(decoded: DataFrame, key: CountKey) -> DataFrame:
    """Return deduplicated rejected messages for quarantine, with position, reason and payload."""
    reasons = decoded.select(
        *POSITION_COLUMNS, reject_reason(key).alias("reason"), "payload"
    )
    return reasons.filter(col("reason").isNotNull()).distinct()


def get_keyed_sightings(
    decoded: DataFrame, key: CountKey, time_zone: str = "UTC"
) -> DataFrame:
    """Return the sightings countable by ``key``, with all of the key's columns."""
    countable = decoded.filter(is_countable(key))
    if key.by_day:
        countable = countable.withColumn(
            "month_day", month_day(col("event_seconds"), time_zone)
        )
    return explode_sightings(countable)


def count_sightings(
    decoded: DataFrame,
    key: CountKey,
    group_by: Sequence[str] = (),
    time_zone: str = "UTC",
) -> DataFrame:
    """Count sightings as ``num``, grouped by the ``group_by`` columns and ``key``."""
    sightings = get_keyed_sightings(decoded, key, time_zone)
    return sightings.groupBy(*group_by, *key.columns).agg(count("*").alias("num"))


def sum_by_key_text(
    counts: DataFrame, key: CountKey, group_by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``num`` by the ``group_by`` columns and the key's text form ``k``."""
    return counts.groupBy(*group_by, key.text().alias("k")).agg(
        F.sum("num").alias("num")
    )


def format_result_lines(
    counts: DataFrame, key: CountKey, group_by: Sequence[str] = ()
) -> DataFrame:
    """Format one log ``line`` for each key text in ``counts``."""
    totals = sum_by_key_text(counts, key, group_by)
    return totals.select(
        *group_by, format_result_line(col("k"), col("num")).alias("line")
    )


def count_daily_sightings(captures: DataFrame) -> DataFrame:
    """Count the sightings of dated captures as ``num`` per date, device and entity."""
    return explode_sightings(captures).groupBy(*DAILY_KEY).agg(count("*").alias("num"))
