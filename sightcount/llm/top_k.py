"""Exact top-k search by inner product over a bit-sliced index.

Candidates are indexed in blocks and queries are hash-partitioned into batches, both of bounded
size. Each task searches one block for one batch, and only the top hits per block are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from sightcount.llm.kernels.arrays import expand_counts
from sightcount.llm.kernels.bit_slices import BitSlicedIndex

_HIT_COLUMNS = ["query_id", "vec_id", "score"]


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    block_values: int = 2**20,
    batch_values: int = 2**16,
) -> DataFrame:
    """Find the top ``k`` candidates for each query, or all of them if there are fewer.

    Both inputs have ``vec_id`` and ``embedding`` columns. Each component x is quantised to
    floor(``scale`` * x), and shorter vectors are zero-padded. A query never matches its own id, and
    ties go to the smaller id. Rows with a null id or vector, or with a null or non-finite
    component, are dropped. Rows are deduplicated; different queries with the same id share one
    ranking. ``block_values`` and ``batch_values`` bound the number of components per block and per
    batch, and don't affect the result.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the integer ``score``. The result is
    empty if either input is empty. The search fails if a score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    candidates, num_blocks = _assign_buckets(
        _quantise(candidates, scale), "block", block_values
    )
    queries, num_batches = _assign_buckets(
        _quantise(queries, scale), "batch", batch_values
    )
    index = candidates.groupBy("block").applyInArrow(
        _index_block, "block int, ids array<long>, lows array<long>, slices array<long>"
    )

    def search(block: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_block(block, batch, k)

    keys = ["block", "batch"]
    num_tasks = min(num_blocks * num_batches, 2**20)
    index = index.withColumn("batch", _explode_range(num_batches)).repartition(
        num_tasks, *keys
    )
    queries = queries.withColumn("block", _explode_range(num_blocks)).repartition(
        num_tasks, *keys
    )
    hits = index.groupBy(*keys).cogroup(queries.groupBy(*keys))
    hits = hits.applyInArrow(search, "query_id long, vec_id long, score long")

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _quantise(rows: DataFrame, scale: float) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("bigint"),
        transform(vector, lambda x: floor(scale * x)).alias("vector"),
    )


def _assign_buckets(
    rows: DataFrame, column: str, max_values: int
) -> tuple[DataFrame, int]:
    """Deduplicate ``rows`` and add a hash bucket id as ``column``. Also return the bucket count."""
    num_rows, dimensions = rows.agg(F.count("*"), F.max(size("vector"))).first()
    num_buckets = num_rows * (dimensions or 1) // max_values + 1
    bucket = pmod(xxhash64("vec_id", "vector"), lit(num_buckets)).cast("int")
    return rows.distinct().withColumn(column, bucket), num_buckets


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int | None = None) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), dimensions or 1)), np.int64)
    matrix[expand_counts(lengths)] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _index_block(rows: pa.Table) -> pa.Table:
    index = BitSlicedIndex.build(rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]))
    columns = {
        name: [array.ravel().view(np.int64)] for name, array in index._asdict().items()
    }
    return pa.table({"block": rows["block"][:1], **columns})


def _search_block(block: pa.Table, batch: pa.Table, k: int) -> pa.Table:
    hits = [np.zeros((len(_HIT_COLUMNS), 0), np.int64)]
    if len(block) and len(batch):
        ids, lows, slices = (
            block[name][0].values.to_numpy() for name in BitSlicedIndex._fields
        )
        slices = slices.view(np.uint64).reshape(-1, len(lows), -(-len(ids) // 64))
        queries = _to_matrix(batch["vector"], len(lows))
        hits += BitSlicedIndex(ids, lows, slices).top(
            batch["vec_id"].to_numpy(), queries, k
        )
    return pa.table(list(np.concatenate(hits, axis=1)), _HIT_COLUMNS)
