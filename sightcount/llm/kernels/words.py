"""Vectorized tokenization of texts into 64-bit word and word n-gram hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sightcount.llm.kernels.arrays import (
    HASH_BASE,
    expand_counts,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    translate_bytes,
)

_ALL_BYTES = bytes(range(256))
_ASCII_LOWER = np.frombuffer(_ALL_BYTES.lower(), np.uint8)
_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in _ALL_BYTES])
_ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in _ALL_BYTES])

_WORDS_PER_BATCH = 2**15

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


class Words(NamedTuple):
    """A flat array of word hashes in text order, with offsets delimiting each text's words."""

    hashes: np.ndarray
    offsets: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and first word index of each n-gram within a single text."""
        text_ids, positions = expand_counts(
            np.maximum(np.diff(self.offsets) - n + 1, 0)
        )
        count = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:count]
        for shift in range(1, n):
            hashes = hashes * HASH_BASE + self.hashes[shift : shift + count]
        starts = self.offsets[text_ids] + positions
        return mix64(hashes[starts]), text_ids, starts

    def padded(self, n: int) -> Words:
        """Zero-pad each text to at least ``n`` words. Texts with no words stay empty."""
        counts = np.diff(self.offsets)
        padding = np.where(counts > 0, np.maximum(n - counts, 0), 0)
        hashes = np.insert(self.hashes, np.repeat(self.offsets[1:], padding), 0)
        return Words(hashes, counts_to_offsets(counts + padding))


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation and symbols with spaces."""
    return pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " "))


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    data, offsets = flatten_bytes(texts)
    return _tokenize(
        translate_bytes(data, _ASCII_LOWER), offsets, translate_bytes(data, _NOT_SPACE)
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Tokenize into lowercased runs of Unicode letters and digits."""
    data, offsets = flatten_bytes(normalize_texts(texts))
    return _tokenize(data, offsets, translate_bytes(data, _ALPHANUMERIC))


def _tokenize(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
        hashes[batch] = _hash_strings(windows, starts[batch], lengths[batch])
    return Words(hashes, np.searchsorted(starts, offsets))


def _hash_strings(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash strings by summing their 8-byte chunk hashes, each salted with the remaining length."""
    chunk_counts = (lengths + 7) // 8
    string_ids, chunk_idx = expand_counts(chunk_counts)
    remaining = (lengths[string_ids] - 8 * chunk_idx).view(np.uint64)
    chunks = windows[starts[string_ids] + 8 * chunk_idx] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(mix64(mix64(chunks) + remaining * HASH_BASE), out=prefix_sums[1:])
    return np.diff(prefix_sums[counts_to_offsets(chunk_counts)])
