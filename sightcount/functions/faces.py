"""Expressions over ``faces``, which holds one id array per face, or null for a face with none."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    flatten,
    lit,
    zeroifnull,
)

# Placeholder for a null id in keys and reports.
NULL_ID = "null"


def entity_id(element: Column) -> Column:
    return coalesce(element, lit(NULL_ID))


def is_real_id(element: Column) -> Column:
    """Return false for placeholder ids: null, the string ``null`` and the empty string."""
    return element.isNotNull() & ~element.isin(NULL_ID, "")


def face_count() -> Column:
    return zeroifnull(array_size("faces"))


def identified_face_count() -> Column:
    """Count the faces with at least one id."""
    return zeroifnull(array_size(F.filter("faces", lambda ids: array_size(ids) > 0)))


def all_face_ids() -> Column:
    """Return all ids in a capture in payload order, including nulls and duplicates."""
    return coalesce(flatten(array_compact("faces")), array().cast("array<string>"))


def sighting_count() -> Column:
    """Count the ids in a capture, including nulls and duplicates."""

    def add_id_count(acc: Column, ids: Column) -> Column:
        return acc + zeroifnull(array_size(ids))

    return zeroifnull(aggregate("faces", lit(0).cast("bigint"), add_id_count))
