"""Grouping keys for sighting counts, and their string format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit

# The result line format that log consumers expect: prefix, key parts, count.
LINE_PREFIX = "--------------did"
KEY_SEPARATOR = "\t"
COUNT_SEPARATOR = ":"


@dataclass(frozen=True)
class CountKey:
    """A grouping key: entity, device, optional organisations, and raw event time or month-day."""

    name: str
    with_orgs: bool
    by_day: bool

    @property
    def columns(self) -> list[str]:
        org_cols = ["org_text"] if self.with_orgs else []
        return [
            "entity_id",
            "device_id",
            *org_cols,
            "month_day" if self.by_day else "event_time",
        ]

    def text(self) -> Column:
        """Concatenate the key columns. Nothing is escaped, so values with tabs can collide."""
        return concat_ws(KEY_SEPARATOR, *self.columns)


RAW_KEY = CountKey("raw", with_orgs=True, by_day=False)
DAY_KEY = CountKey("day", with_orgs=False, by_day=True)
ORG_DAY_KEY = CountKey("org_day", with_orgs=True, by_day=True)


def format_result_line(key_text: Column, count: Column) -> Column:
    return concat(
        lit(LINE_PREFIX), key_text, lit(COUNT_SEPARATOR), count.cast("string")
    )
