"""Tests for bit-sliced top-k search against brute-force inner products."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightcount.llm.kernels.bit_slices import BitSlicedIndex
from sightcount.llm.queries import nearest_vectors
from sightcount.llm.top_k import top_k_by_inner_product
from tests.llm.corpus import assert_matches_sql, table, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.concurrent

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def find_top_k_brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


@settings(deadline=None)
@given(
    st.integers(1, 150),
    st.integers(1, 6),
    st.sampled_from([0, 1, 200, 10**9]),
    st.integers(1, 7),
)
def test_bitmap_arithmetic_is_exact(n_rows, n_dims, max_value, k):
    vectors = np.random.default_rng(n_rows).integers(
        -max_value, max_value + 1, (n_rows, n_dims)
    )
    ids = np.arange(n_rows)
    hits = BitSlicedIndex.build(ids[::-1], vectors[::-1]).top(ids[:9], vectors[:9], k)
    expected = [
        (query_id, *hit)
        for query_id, _, *hit in find_top_k_brute_force(vectors, ids[:9], k)
    ]
    assert sorted(hit for batch in hits for hit in zip(*batch)) == sorted(expected)


def test_raises_on_score_overflow():
    ids = np.arange(2)
    vectors = np.full((2, 1), 3_100_000_000)
    with pytest.raises(OverflowError):
        list(BitSlicedIndex.build(ids, vectors).top(ids, vectors, 1))


def test_sample_vectors_match_sql_reference(spark, sample_dir):
    assert_matches_sql(spark, sample_dir, nearest_vectors)


def test_multiple_blocks_with_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(1).normal(0, 0.3, (600, 8))
    vectors[::3] = vectors[0]
    candidates = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries = candidates.filter("vec_id % 20 = 0")
    result = top_k_by_inner_product(
        queries, candidates, block_values=1_000, batch_values=100
    )
    assert "Join" not in get_physical_plan(result)
    quantised = np.floor(256 * vectors).astype(int)
    assert collect_sorted_rows(result) == list(
        find_top_k_brute_force(quantised, range(0, 600, 20), 5)
    )


def test_edge_case_rows(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [0.5, 0.0, 9.0]),
    ]
    rows = with_conflicting_columns(
        table(
            spark,
            [*rows, (None, [5.0]), *enumerate(invalid_vectors, 5)],
            VECTORS_SCHEMA,
        )
    )
    result = top_k_by_inner_product(rows.filter("vec_id NOT IN (2, 3, 4)"), rows)
    assert collect_sorted_rows(result) == [
        (1, 1, 2, 32_768),
        (1, 2, 4, 32_768),
        (1, 3, 3, 0),
    ]


def test_empty_inputs(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    one_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for queries, candidates in [
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ]:
        assert top_k_by_inner_product(queries, candidates).collect() == []
