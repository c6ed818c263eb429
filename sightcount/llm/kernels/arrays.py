"""Utilities for ragged arrays (flat values plus offsets) and 64-bit hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Tasks process each batch in blocks of this many bytes of text to bound memory usage.
BLOCK_BYTES = 2**19

# An odd multiplier (2^64 over the golden ratio), and the two multipliers of SplitMix64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map bytes through a byte lookup table, avoiding the wide indices ``take`` would allocate."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of groups with at most ``limit`` elements; an oversized group gets its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    return blocks(flatten_bytes(texts)[1], limit)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks based on the byte size of the texts in ``column``."""
    for batch in batches:
        for rows in text_blocks(batch[column]):
            yield batch[rows]


class KarpRabin:
    """Rolling polynomial hashes of all windows of a sequence, for any window length."""

    def __init__(self, values: np.ndarray):
        inverse = np.uint64(pow(int(HASH_BASE), -1, 2**64))
        self._unwind = np.cumprod(np.full(len(values), inverse))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), HASH_BASE)), out=self._sums[1:]
        )

    def windows(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._unwind[: len(sums)]
