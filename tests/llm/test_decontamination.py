"""Tests for greedy string tiling and decontamination, using synthetic benchmark items."""

from __future__ import annotations

import itertools
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightcount.llm.decontamination import flag_contamination
from sightcount.llm.kernels.arrays import mix64
from sightcount.llm.kernels.tiling import SeededText, greedy_tiles
from sightcount.llm.kernels.words import Words
from sightcount.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    connect_duckdb,
    apply_random_edits,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.concurrent

ITEMS_SCHEMA = "item_id long, text string"


def find_tiles_brute_force(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        starts = itertools.product(enumerate(pattern), enumerate(text))
        matches = [
            (-len(commonprefix([tuple(pattern[p:]), tuple(text[t:])])), p, t)
            for (p, left), (t, right) in starts
            if left == right
        ]
        neg_length, p, t = min(matches, default=(0, 0, 0))
        if (length := -neg_length) < min_match:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length], text[t : t + length] = "<" * length, ">" * length


@settings(deadline=None)
@given(st.text("abc", max_size=25), st.text("abc", max_size=40), st.integers(1, 4))
def test_greedy_tiling_selects_longest_matches_first(pattern, text, min_match):
    hashes = (mix64(np.array(list(seq.encode()), np.uint64)) for seq in (pattern, text))
    assert greedy_tiles(*hashes, min_match) == find_tiles_brute_force(
        pattern, text, min_match
    )


@settings(deadline=None)
@given(st.text("abc", max_size=25), st.text("abcd", max_size=60), st.integers(1, 4))
def test_seeded_tiling_matches_brute_force(pattern, text, min_match):
    hashes = [mix64(np.array(list(seq.encode()), np.uint64)) for seq in (pattern, text)]
    seeds = [Words(seq, np.array([0, len(seq)])).ngrams(min_match)[0] for seq in hashes]
    seeded_text = SeededText(seeds[1], np.arange(len(seeds[1])), min_match)
    assert seeded_text.tiles(hashes[0], seeds[0]) == find_tiles_brute_force(
        pattern, text, min_match
    )


def test_sample_documents_match_sql_reference(spark, sample_dir):
    reference_sql = """
        SELECT doc_id, bool_or(contains(plain(d.text), plain(b.text))) FROM documents d, benchmark b
        GROUP BY doc_id
    """
    connection = connect_duckdb(sample_dir)
    connection.sql(
        r"CREATE MACRO plain(t) AS trim(regexp_replace(lower(t), '\PL+', ' ', 'g'))"
    )
    result = benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated")
    assert_same_rows(result, connection.sql(reference_sql).fetchall())


def test_candidate_filtering_has_no_false_negatives(spark):
    rng = random.Random(1)
    preamble = prose(rng, 9)
    items = [f"{preamble} {prose(rng, rng.randint(3, 20))}" for _ in range(12)] + [
        "ha " * 20
    ]
    texts = [
        apply_random_edits(rng, " ".join(rng.sample(items, 2)), rng.randrange(12))
        for _ in range(120)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        matches = []
        for item_id, words in enumerate(map(str.split, items)):
            covered = sum(
                tile[2] for tile in find_tiles_brute_force(words, text.split(), 4)
            )
            if covered >= max(len(words) / 2, 8):
                matches.append((covered / len(words), -item_id))
        if matches:
            expected.append((doc_id, len(matches), -max(matches)[1], max(matches)[0]))

    docs = table(spark, enumerate(texts))
    benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
    result = flag_contamination(docs, benchmark).filter("contaminated")
    assert 20 < len(expected) < len(texts)
    assert_same_rows(
        result.select("doc_id", "n_items", "item_id", "coverage"), expected
    )


def test_reordered_passages_and_edge_case_rows(at_scale):
    item = "Which river runs north? It passes three old towns. Name the largest one."
    first, second, third = re.split(r"(?<=[?.]) ", item)
    filler = prose(random.Random(2), 200_000)
    rows = [
        (1, f"{third} “{first.upper()}” Well, {second}"),
        (2, first),
        (3, None),
        (4, ""),
    ]
    rows += [(None, f"{filler} {item}")] * 2
    items = [(8, item), (7, item), (7, item), (None, None), (9, "Which river runs")]
    docs = with_conflicting_columns(table(at_scale, rows), "item_id", "coverage")
    result = flag_contamination(
        docs, with_conflicting_columns(table(at_scale, items, ITEMS_SCHEMA), "doc_id")
    )
    actual = collect_sorted_rows(
        result.select("doc_id", "n_items", "item_id", "coverage", "tiles.doc_word")
    )
    clean_rows = [(doc_id, 0, None, 0.0, None) for doc_id in (2, 3, 4)]
    assert actual == [
        (1, 2, 7, 1.0, [4, 9, 0]),
        *clean_rows,
        *[(None, 2, 7, 1.0, [200_000])] * 2,
    ]


@pytest.mark.parametrize(("min_covered", "expected"), [(8, [2, 4]), (0, [1, 2, 3, 4])])
def test_min_covered_ignores_common_phrases_in_short_items(
    spark, min_covered, expected
):
    items = [
        "What is the capital of Freedonia?",
        "At the end of the day which bell rings twice?",
    ]
    texts = ["What is the capital gains tax?", "Quiz: what is the capital of Freedonia"]
    texts += [
        "At the end of the day, which is now, we rest.",
        "At the end of the day which bell",
    ]
    docs = table(spark, enumerate(texts, 1))
    benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
    result = flag_contamination(docs, benchmark, min_covered=min_covered).filter(
        "contaminated"
    )
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result.select("doc_id"))
    ] == expected


def test_shared_phrase_does_not_cause_join_explosion(spark):
    """A cross join of these 3,000 items and 30,000 documents would require 90 million tilings."""
    phrase = "'choose the best answer below '"
    items = spark.range(3_000).selectExpr(
        "id AS item_id", f"{phrase} || repeat(id || ' ', 9) text"
    )
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"{phrase} || 'no' || id AS text"
    )
    result = flag_contamination(docs.union(items.filter("item_id = 5")), items)
    assert collect_sorted_rows(
        result.filter("contaminated").select("doc_id", "n_items")
    ) == [(5, 1)]


def test_document_containing_entire_benchmark(spark):
    """Tiling each of these 5,000 items against the full document would scan a billion words."""
    rng = random.Random(3)
    items = [prose(rng, 40) for _ in range(5_000)]
    docs = table(spark, [(1, "\n".join(items))])
    benchmark = table(spark, enumerate(items), ITEMS_SCHEMA)
    actual = (
        flag_contamination(docs, benchmark)
        .select("n_items", "item_id", "tiles")
        .first()
    )
    assert actual == (5_000, 0, [(0, 0, 40)])


def test_empty_inputs(spark):
    rows = [(1, "one two three four five")]
    assert (
        flag_contamination(table(spark, []), table(spark, rows, ITEMS_SCHEMA)).collect()
        == []
    )
    assert (
        not flag_contamination(table(spark, rows), table(spark, [], ITEMS_SCHEMA))
        .first()
        .contaminated
    )
