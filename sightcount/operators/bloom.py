"""A Bloom filter stored as a DataFrame, so it can scale beyond a single machine's memory.

This is a split-block Bloom filter: each value sets eight bits, all in one row of four 64-bit words.
It is built with a group-by aggregation, and a membership test is a single-row lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_WORD_COLUMNS = ["word_0", "word_1", "word_2", "word_3"]

# Two bytes per value, which keeps the false positive rate below 1 in 500.
_VALUES_PER_BLOCK = 16


def build_filter(
    df: DataFrame, column: str, max_values: int | None = None
) -> DataFrame:
    """Build a Bloom filter on ``column``, sized by an initial pass over ``df``.

    ``max_values`` caps the filter's capacity. Beyond that, every value is still inserted, but the
    false positive rate rises.
    """
    num_distinct = df.agg(approx_count_distinct(column)).first()[0]
    num_blocks = min(num_distinct, max_values or num_distinct) // _VALUES_PER_BLOCK + 1
    return (
        df.groupBy(_block_index(column, num_blocks).alias("block"))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()))
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def find_definitely_absent(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose value is definitely not in the materialized filter.

    Expects one row per value. A few absent values are missed because of false positives.
    """
    return split_by_filter(df, column, bloom_filter)[0]


def split_by_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, broadcast: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows definitely absent from the materialized filter, and the rest."""
    metadata = bloom_filter.select("blocks").first()
    if metadata is None:
        return df, df.limit(0)
    might_contain = lit(True)
    for word, mask in _bit_masks(column).items():
        might_contain &= col(word).bitwiseAND(mask).eqNullSafe(mask)
    probes = df.withColumn("block", _block_index(column, metadata.blocks))
    words = bloom_filter.drop("blocks")
    joined = probes.join(F.broadcast(words) if broadcast else words, "block", "left")
    return joined.filter(~might_contain).select(*df.columns), joined.filter(
        might_contain
    ).select(*df.columns)


def _block_index(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks))


def _bit_masks(column: str) -> dict[str, Column]:
    """Build a two-bit mask per word, taking each bit position from six bits of a second hash."""
    bit_hash = xxhash64(lit("bits"), column)

    def get_bit_mask(index: int) -> Column:
        position = shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return {
        word: get_bit_mask(2 * i).bitwiseOR(get_bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
