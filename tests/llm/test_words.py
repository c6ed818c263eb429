"""Tests for word hashing and rolling window hashes."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from sightcount.llm.kernels.arrays import KarpRabin, blocks, mix64, counts_to_offsets
from sightcount.llm.kernels.words import tokenize_alphanumeric, tokenize_whitespace


def encode_by_first_occurrence(values):
    """Dictionary-encode the values, assigning integer codes in order of first occurrence."""
    codes = {}
    return [codes.setdefault(value, len(codes)) for value in values]


@given(st.lists(st.none() | st.text("aAbÉé \n\x0b\x00\xa0", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    words = tokenize_whitespace(pa.array(["sliced off", *texts], pa.string())[1:])
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert encode_by_first_occurrence(words.hashes) == encode_by_first_occurrence(
        word for tokens in expected for word in tokens
    )
    bigrams = [bigram for tokens in expected for bigram in zip(tokens, tokens[1:])]
    assert encode_by_first_occurrence(words.ngrams(2)[0]) == encode_by_first_occurrence(
        bigrams
    )


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    texts = ["L’Été — «très» chaud, 2024!", "l été très chaud 2024"]
    first, second = np.split(tokenize_alphanumeric(pa.array(texts)).hashes, 2)
    assert first.tolist() == second.tolist()
    assert len(first) == len(re.findall(r"\w+", texts[1]))


@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 6))
def test_rolling_hashes_are_equal_iff_windows_are_equal(values, length):
    hashes = KarpRabin(mix64(np.array(values, np.uint64))).windows(length)
    windows = [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    assert encode_by_first_occurrence(hashes) == encode_by_first_occurrence(windows)


def test_oversized_group_gets_its_own_block():
    row_slices = blocks(counts_to_offsets(np.array([2, 2, 9, 0, 1, 4])), limit=4)
    assert [(rows.start, rows.stop) for rows in row_slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
