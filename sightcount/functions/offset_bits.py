"""Offset sets encoded as bitmasks, with 64 consecutive offsets per word.

Grouping by word and aggregating with bitwise OR deduplicates redelivered rows before the shuffle,
and shuffles one row where ``distinct`` would shuffle 64.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    lit,
    shiftright,
    when,
)


def word_index(offset: Column) -> Column:
    return shiftright(offset, 6)


def _shift_by_offset(bits: int, offset: Column) -> Column:
    bit_index = offset.bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(bits).cast("bigint"), bit_index)


def offset_mask(offset: Column) -> Column:
    """Aggregate a word's non-null offsets into a bitmask."""
    return coalesce(bit_or(_shift_by_offset(1, offset)), lit(0))


def count_offsets_from(word: Column, mask: Column, offset: Column) -> Column:
    """Count a word's offsets at or above ``offset``. Return 0 if ``offset`` is null."""
    same_word_count = bit_count(mask.bitwiseAND(_shift_by_offset(-1, offset)))
    return (
        when(word > word_index(offset), bit_count(mask))
        .when(word == word_index(offset), same_word_count)
        .otherwise(0)
    )
