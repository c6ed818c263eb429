"""Top-k inner product search using bit-sliced arithmetic (Rinfret, O'Neil and O'Neil, 2001)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Total bitmap words per query batch, sized to keep the working set in the CPU cache.
_WORDS_PER_BATCH = 1024


class BitSlicedIndex(NamedTuple):
    """Bit-sliced index of integer vectors, with rows sorted by ``ids``.

    Bit ``r`` of ``slices[s, d]`` is bit ``s`` of row ``r``'s offset from the minimum ``lows[d]``.
    """

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedIndex:
        order = np.argsort(ids, kind="stable")
        minimums = vectors.min(axis=0)
        deltas = np.ascontiguousarray((vectors[order] - minimums).T).view(np.uint64)
        depth = max(int(deltas.max()).bit_length(), 1)
        return cls(
            ids[order],
            minimums,
            np.stack([_pack_bits(deltas >> s & 1 > 0) for s in range(depth)]),
        )

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query ids, row ids and scores of each query's top ``k``, excluding its own id."""
        batch_size = max(_WORDS_PER_BATCH // self.slices.shape[2], 1)
        for start in range(0, len(queries), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            weights = queries[start : start + batch_size]
            sums = self._weighted_sums(weights)
            query_idx, row_idx = _select_top_k(
                sums, _pack_bits(self.ids != batch_ids[:, None]), k
            )

            # Python integers have arbitrary precision, and casting them to int64 raises on overflow.
            bits = (
                sums[:, query_idx, row_idx >> 6].view(np.int64) >> (row_idx & 63) & 1
            ).astype(object)
            weights = weights.astype(object)
            max_delta = 2 ** len(self.slices) - 1
            base = (
                weights @ self.lows.astype(object)
                + np.minimum(weights, 0).sum(axis=1) * max_delta
            )
            scores = sum(
                (bit << position for position, bit in enumerate(bits)), base[query_idx]
            )
            yield batch_ids[query_idx], self.ids[row_idx], scores.astype(np.int64)

    def _weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the scores minus a per-query constant, with shape (slices, queries, words).

        Each set bit of a weight adds that dimension's slices, shifted by the bit position. A
        negative weight adds their complements, which are offsets from the top of the range.
        """
        depth, dimensions, num_words = self.slices.shape
        zeros = np.zeros((depth, 1, num_words), np.uint64)
        terms = np.concatenate([zeros, self.slices, ~self.slices], axis=1)
        term_idx = 1 + np.arange(dimensions) + dimensions * (weights < 0)
        magnitudes, terms_by_bit = np.abs(weights), []
        for bit in range(max(int(magnitudes.max()).bit_length(), 1)):
            selected = np.sort(term_idx * (magnitudes >> bit & 1), axis=1).T
            terms_by_bit.append(selected[selected.any(axis=1)])

        sums, carries = [], []
        while carries or len(sums) < depth + len(terms_by_bit) - 1:
            shifted = (
                (len(sums) - bit, selected) for bit, selected in enumerate(terms_by_bit)
            )
            addends = [
                terms[s].take(selected, axis=0)
                for s, selected in shifted
                if 0 <= s < depth
            ]
            total, carries = _add_bitmaps(np.concatenate(addends + carries))
            sums.append(total)
        return np.stack(sums)


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance with carry-save adders; return the sum bit and carries."""
    carries = []
    while third := len(bitmaps) // 3:
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        bitmaps = bitmaps[2 * third :]
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & bitmaps[:third])
        bitmaps[:third] ^= partial_sum
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def _select_top_k(
    sums: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices of each query's ``k`` largest sums, scanning high bits first."""
    selected, tied = np.zeros_like(allowed), allowed
    for bitmap in sums[::-1]:
        candidates = selected | tied & bitmap
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)

    # Rows that are still tied have equal scores, so fill the remaining slots in row order.
    remaining = k - np.bitwise_count(selected).sum(
        axis=1, keepdims=True, dtype=np.int32
    )
    selected, tied = (
        np.unpackbits(rows.view(np.uint8), 1, bitorder="little")
        for rows in (selected, tied)
    )
    return np.nonzero(
        selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining)
    )


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags, [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )
