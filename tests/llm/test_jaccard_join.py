"""Tests for DivideSkip and the Jaccard join against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightcount.llm.jaccard_join import (
    SimilarityConfig,
    jaccard_components,
    find_jaccard_links,
    keep_one_per_component,
)
from sightcount.llm.kernels.divide_skip import END_SENTINEL, InvertedIndex
from sightcount.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    assert_matches_sql,
    apply_random_edits,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tests.test_graphs import compute_expected_clusters

pytestmark = pytest.mark.concurrent


def build_shingles(text, n):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n, 0) + 1)
    } - {()}


def find_similar_pairs_brute_force(sets, threshold):
    pairs = itertools.combinations(enumerate(sets), 2)
    candidates = [(a, b, len(x & y), len(x | y)) for (a, x), (b, y) in pairs]
    return [link for link in candidates if link[2] and link[2] >= threshold * link[3]]


@pytest.fixture(scope="module")
def texts():
    """Return distinct, loosely clustered texts with many pairs above and below the threshold."""
    rng = random.Random(1)
    texts = [prose(rng, n_words) for n_words in (3, 9, 30, 70, 70)]
    for _ in range(250):
        texts.append(
            apply_random_edits(rng, rng.choice(texts) + " end", rng.randrange(3))
        )
    return list(dict.fromkeys(texts))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 14), min_size=1),
            st.integers(1, 8) | st.just(END_SENTINEL),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_divide_skip_finds_all_sets_meeting_min_overlap(cases):
    sets, min_overlaps = zip(*cases)
    index = InvertedIndex(
        np.array([*itertools.chain(*sets)]), np.array([*map(len, sets)])
    )
    for query_id, tokens in enumerate(sets):
        overlaps = enumerate(len(tokens & other) for other in sets)
        expected = [
            (set_id, overlap)
            for set_id, overlap in overlaps
            if overlap >= min_overlaps[set_id]
        ]
        assert list(index.search(query_id, np.array(min_overlaps))) == expected


def test_sample_documents_match_sql_reference(spark, sample_dir):
    assert_matches_sql(spark, sample_dir, near_duplicate_groups)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(sets_per_part=4), SimilarityConfig(2, Fraction(9, 10))],
)
def test_links_and_components_match_brute_force(spark, texts, similarity):
    sets = [build_shingles(text, similarity.shingle_words) for text in texts]
    links = find_similar_pairs_brute_force(sets, similarity.threshold)
    docs = table(spark, enumerate(texts))
    assert_same_rows(find_jaccard_links(docs, similarity)[1], links)
    component_ids = compute_expected_clusters(link[:2] for link in links)
    expected = [
        (i, len(shingles), component_ids.get(i, i)) for i, shingles in enumerate(sets)
    ]
    assert_same_rows(jaccard_components(docs, similarity), expected)


def test_edge_case_rows_and_threshold_boundary(at_scale):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    cases = [(1, None, 0, 1), (2, None, 0, 2), (3, " \n", 0, 3), (4, " \n", 0, 4)]
    cases += [
        (5, "Two\x0bwords", 1, 5),
        (6, " two  WORDS", 1, 5),
        (None, "two words", 1, None),
    ]
    cases += [
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (8, "é", 1, 8),
        (9, "é", 1, 8),
        (9, "other", 1, 8),
    ]
    cases += [(10, make_text("a", 84), 80, 10), (11, make_text("a", 104), 100, 10)]
    cases += [(12, make_text("b", 83), 79, 12), (13, make_text("b", 104), 100, 13)]
    cases += [
        (14, make_text("c", 200_004), 200_000, 14),
        (15, make_text("c", 190_004), 190_000, 14),
    ]
    docs = with_conflicting_columns(
        table(at_scale, [case[:2] for case in cases]), "component_id"
    )
    assert_same_rows(
        jaccard_components(docs), [(doc_id, *rest) for doc_id, _, *rest in cases]
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    """These 20,000 near-duplicates and 10,000 exact duplicates form 450 million similar pairs."""
    text = prose(random.Random(2), 40)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"'{text} ' || least(id, 20000) AS text"
    )
    assert collect_sorted_rows(keep_one_per_component(docs).select("doc_id")) == [(0,)]


def test_empty_input(spark):
    assert jaccard_components(table(spark, [])).collect() == []
