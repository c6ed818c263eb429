"""Tests for the run-length index and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightcount.llm.kernels.arrays import flatten_bytes
from sightcount.llm.kernels.run_length_index import RunLengthIndex
from sightcount.llm.queries import repeated_substrings
from sightcount.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    connect_duckdb,
    apply_random_edits,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.concurrent


def deduplicate_brute_force(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    starts = [range(len(text) - window + 1) for text in texts]
    counts = Counter(
        hash(t[i : i + window]) for t, offsets in zip(texts, starts) for i in offsets
    )
    for text, offsets in zip(texts, starts):
        removed_mask = bytearray(len(text))
        for i in offsets:
            if counts[hash(text[i : i + window])] > 1:
                removed_mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield [run.span() for run in re.finditer(b"x+", removed_mask)], kept_bytes


def assert_matches_brute_force(docs, window, **options):
    result = remove_repeated_substrings(docs, window, **options).collect()
    assert Counter(row.text for row in result) == Counter(
        row.text for row in docs.collect()
    )
    actual = [(list(map(tuple, row.removed_spans)), row.kept_bytes) for row in result]
    assert actual == list(deduplicate_brute_force([row.text for row in result], window))


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=12), min_size=1, max_size=5), st.integers(1, 9)
)
def test_matching_statistics(texts, repeats):
    texts = [text * repeats for text in texts]
    [matches] = RunLengthIndex(*flatten_bytes(pa.array(texts))).matching_statistics()
    suffixes = [text[offset:] for text in texts for offset in range(len(text) + 1)]
    sorted_suffixes = ["", *sorted(suffixes), ""]
    expected = []
    for suffix in suffixes:
        rank = sorted_suffixes.index(suffix, 1)
        expected.append(
            max(
                len(commonprefix([suffix, sorted_suffixes[rank + delta]]))
                for delta in (-1, 1)
            )
        )
    assert np.maximum(matches.above, matches.below).tolist() == expected


def test_runs_encode_bwt_and_duplicates_add_few_runs():
    text = prose(random.Random(1), 100).encode()
    single_index, repeated_index = (
        RunLengthIndex(*flatten_bytes(pa.array([text] * copies))) for copies in (1, 50)
    )
    assert len(repeated_index.symbols) <= len(single_index.symbols) + 2

    symbols = [*(byte + 2 for byte in text), 1, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert np.repeat(single_index.symbols, single_index.lengths).tolist() == [
        symbols[i - 1] for i in suffix_array
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    ids, texts = zip(
        *connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = []
    for doc_id, text, (spans, kept_bytes) in zip(
        ids, texts, deduplicate_brute_force(texts, 400)
    ):
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(repeated_substrings(spark, sample_dir), expected)


def test_edge_case_rows_and_match_boundaries(spark):
    rng = random.Random(2)
    a, b, c, d = (prose(rng, 99)[:400] for _ in range(4))
    long_text = prose(rng, 40_000)
    texts = [
        None,
        "",
        f"1{a}2",
        f"3{a}4",
        f"5{b[:399]}6",
        f"7{b[:399]}8",
        c[:200],
        c[200:],
        c,
    ]
    texts += ["x" * 401, "y" * 400, f"é{d}é", f"©{d}è", "tock " * 30_000, long_text]
    texts += [long_text[32_500:33_000], long_text[100_000:]]
    rows = [
        *enumerate(texts),
        *[(None, prose(rng, 90))] * 2,
        (2, "short"),
        (2, "short"),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(table(spark, rows), "kept_bytes"), 400
    )


@pytest.mark.parametrize("route_bytes", [2**18, 600])
def test_finds_all_matches_with_skewed_routing_keys(at_scale, route_bytes):
    rng = random.Random(3)
    original = prose(rng, 60)
    passage = prose(rng, 20)[:37]
    texts = [apply_random_edits(rng, original, 4) for _ in range(150)] + [
        "=" * size for size in range(30, 90)
    ]
    texts += [f"{prose(rng, 3)} {passage} {prose(rng, 3)}" for _ in range(400)]
    assert_matches_brute_force(
        table(at_scale, enumerate(texts)), 44, route_bytes=route_bytes
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(table(spark, [])).collect() == []
