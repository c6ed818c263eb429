"""Integer parsing and arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, try_subtract, when

LONG_MAX = 2**63 - 1


def is_integer_text(text: Column) -> Column:
    """Match an optional sign and ASCII digits. A plain cast would also accept padding."""
    return text.rlike(r"\A[+-]?[0-9]+\z")


def parse_long(text: Column) -> Column:
    """Parse ``text`` as a bigint, or return null if it is not an integer or exceeds 64 bits."""
    return when(is_integer_text(text), text.try_cast("bigint"))


def floor_to(number: Column, step: Column | int) -> Column:
    """Round towards negative infinity to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def floor_div(number: Column, divisor: Column | int) -> Column:
    """Perform floor division without converting to floating point."""
    return call_function("div", floor_to(number, divisor), lit(divisor))


def clamped_difference(high: Column, low: Column) -> Column:
    """Return ``high - low``, clamped to 0 if negative and to the maximum bigint on overflow."""
    difference = coalesce(try_subtract(high, low), lit(LONG_MAX))
    return when(high > low, difference).when(high <= low, lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]
