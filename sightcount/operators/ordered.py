"""Window functions for keys with too many rows for one task.

A window per topic partition would sort a third of all messages in a single task. These operators
instead split each key's rows into blocks along the sort order. Blocks are processed in parallel,
and only one or two rows per block are shuffled to the task that combines a key's blocks.

``block`` must be non-decreasing in ``order``, and neither it nor the keys may be null. The input
is read twice, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    shiftright,
    stack,
    struct,
)

BLOCK_COLUMN = "_block"
BLOCK_BITS = 16


def get_block_id(column: str) -> Column:
    """Bucket an integer column into blocks of 65,536 consecutive values."""
    return shiftright(column, BLOCK_BITS)


def with_block(df: DataFrame, block: Column) -> DataFrame:
    """Add the block ID as ``BLOCK_COLUMN``."""
    # A join on the block would infer this filter on one side only. Applying it explicitly gives both
    # sides the same plan, so Spark can reuse the shuffle exchange.
    return df.withColumn(BLOCK_COLUMN, block).filter(col(BLOCK_COLUMN).isNotNull())


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's previous row, or null for its first row.

    The ``order`` columns must be unique within a key.
    """
    current_row = struct(*columns)
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    lagged_df = with_block(df, block).select(
        *df.columns,
        lag(current_row).over(block_window).alias("previous"),
        lead(BLOCK_COLUMN).over(block_window).isNull().alias("_closes_block"),
    )
    is_block_start = col("previous").isNull()
    block_starts_df = (
        lagged_df.filter(is_block_start | col("_closes_block"))
        .withColumn("_across", lag(current_row).over(key_window))
        .filter(is_block_start)
        .select(*df.columns, col("_across").alias("previous"))
    )
    return (
        lagged_df.filter(~is_block_start)
        .drop("_closes_block")
        .unionByName(block_starts_df)
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>``, the cumulative sum per key ordered by ``order``, including ties."""

    def add_sums(preceding_sum: Column, block_sum: Column) -> Column:
        return coalesce(preceding_sum, lit(0)) + coalesce(block_sum, lit(0))

    return _with_running(df, keys, order, block, columns, F.sum, add_sums)


def with_running_max(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, column: str
) -> DataFrame:
    """Add ``running_<column>``, the cumulative maximum per key ordered by ``order``, including ties."""
    return _with_running(df, keys, order, block, [column], F.max, greatest)


def _with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block_keys = [*keys, BLOCK_COLUMN]
    blocked_df = with_block(df, block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_agg_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*(aggregate(name).alias(name) for name in columns))
        .select(
            *block_keys,
            *(
                aggregate(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in columns
            ),
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy(order)
    return blocked_df.join(preceding_agg_df.hint("merge"), block_keys).select(
        *df.columns,
        *(
            combine(col(f"_earlier_{name}"), aggregate(name).over(block_window)).alias(
                f"running_{name}"
            )
            for name in columns
        ),
    )


def with_range_sums(
    ranges: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bounds: tuple[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """For each range, add the sums of ``columns`` over the rows of ``df`` matching its key and bounds.

    ``bounds`` names the columns with the inclusive lower and exclusive upper bound on ``order``. Each
    sum is the difference between the running sums at the two bounds, so wide or overlapping ranges
    cost nothing extra. The ranges must be distinct.
    """
    bounds_df = ranges.select(
        *keys, struct(*ranges.columns).alias("_range"), explode_signed_bounds(*bounds)
    )
    # Shift by one so that a row only counts toward bounds strictly greater than its order value.
    values_df = df.select(*keys, (col(order) + 1).alias("bound"), *columns)
    events_df = values_df.unionByName(bounds_df, allowMissingColumns=True)
    return (
        with_running_sums(events_df, keys, "bound", get_block_id("bound"), columns)
        .filter(col("sign").isNotNull())
        .groupBy("_range")
        .agg(
            *(
                F.sum(col("sign") * col(f"running_{name}")).alias(name)
                for name in columns
            )
        )
        .select("_range.*", *columns)
    )


def explode_signed_bounds(lower_col: str, upper_col: str) -> Column:
    """Generate two rows of ``bound`` and ``sign``: the lower bound with -1, the upper with 1."""
    return stack(lit(2), lower_col, lit(-1), upper_col, lit(1)).alias("bound", "sign")


def compute_lower_medians(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each key's exact ``median`` of the integer ``value_col``, weighted by ``count_col``.

    For an even count, use the lower of the two middle values. Block totals locate the block that
    contains the median, and only that block is sorted.
    """
    block_keys = [*keys, BLOCK_COLUMN]
    blocked_df = with_block(histogram_df, get_block_id(value_col))
    block_size = col("_size")
    key_window = Window.partitionBy(*keys)
    median_rank = shiftright(F.sum(block_size).over(key_window) + 1, 1)
    preceding_count = (
        F.sum(block_size).over(key_window.orderBy(BLOCK_COLUMN)) - block_size
    )
    median_blocks_df = (
        blocked_df.groupBy(*block_keys)
        .agg(F.sum(count_col).alias("_size"))
        .withColumn("_place", median_rank - preceding_count)
        .filter(col("_place").between(1, block_size))
    )
    return (
        blocked_df.join(median_blocks_df.hint("merge"), block_keys)
        .withColumn(
            "_reached",
            F.sum(count_col).over(Window.partitionBy(*block_keys).orderBy(value_col)),
        )
        .filter(col("_reached") >= col("_place"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias("median"))
    )
