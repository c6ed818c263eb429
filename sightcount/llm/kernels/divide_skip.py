"""T-occurrence search over a bounded number of sets using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from sightcount.llm.kernels.arrays import (
    expand_counts,
    mix64,
    counts_to_offsets,
    is_run_start,
)

# Terminates the postings array. As a required overlap, it excludes a set from the search.
END_SENTINEL = np.iinfo(np.int64).max

# Cost of a probe relative to a merge step. Determines how many posting lists are treated as long.
_PROBE_COST = 0.01


class InvertedIndex:
    """Maps each token to a sorted posting list of the sets that contain it.

    Tokens that occur in exactly the same sets share one list, weighted by the number of tokens.
    """

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        self._sets = len(counts)
        order = np.argsort(tokens, kind="stable")
        set_ids = np.repeat(np.arange(self._sets), counts)[order]
        starts = np.flatnonzero(is_run_start(tokens[order]))
        lengths = np.diff(starts, append=len(tokens))
        signatures = np.add.reduceat(mix64(set_ids.view(np.uint64) + 1), starts)
        _, unique_idx, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )

        longest_first = np.argsort(-lengths[unique_idx], kind="stable")
        unique_idx = unique_idx[longest_first]
        self._weights = weights[longest_first]
        list_ids, position = expand_counts(lengths[unique_idx])
        self._holders = set_ids[starts[unique_idx][list_ids] + position]
        self._bounds = counts_to_offsets(lengths[unique_idx])
        self._postings = np.append(list_ids * self._sets + self._holders, END_SENTINEL)
        lists_by_set = list_ids[np.argsort(self._holders, kind="stable")]
        self._lists_of = np.split(
            lists_by_set, np.bincount(self._holders, None, self._sets).cumsum()
        )

    def search(
        self, query: int, required_overlap: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for each set that meets its ``required_overlap`` with ``query``.

        The long posting lists, whose total weight is below every required overlap, are left out of
        the merge. The short lists are merged, and the long ones are probed only for candidates
        that can still reach their threshold. Between results, the caller may exclude more sets by
        setting their ``required_overlap`` to ``END_SENTINEL``.
        """
        list_ids = self._lists_of[query]
        min_overlap = int(required_overlap.min())
        cumulative_weights = counts_to_offsets(self._weights[list_ids])
        if cumulative_weights[-1] < min_overlap:
            return
        max_long_weight = min_overlap / (_PROBE_COST * np.log2(self._sets + 1) + 1)
        split_idx = np.searchsorted(cumulative_weights, max_long_weight, "right") - 1
        long_ids = list_ids[:split_idx]
        short_ids = list_ids[split_idx:]
        long_weight = int(cumulative_weights[split_idx])

        def find_next_candidate(start: int) -> int:
            eligible = np.flatnonzero(required_overlap[start:] != END_SENTINEL)
            return start + int(eligible[0]) if len(eligible) else self._sets

        short_lists = [
            self._holders[self._bounds[list_id] : self._bounds[list_id + 1]].data
            for list_id in short_ids
        ]
        weights = self._weights[short_ids].tolist()
        for candidate, overlap in _merge_skip(
            short_lists, weights, min_overlap - long_weight, find_next_candidate
        ):
            if overlap + long_weight >= required_overlap[candidate]:
                probes = long_ids * self._sets + candidate
                hits = self._postings[np.searchsorted(self._postings, probes)] == probes
                if (
                    overlap := overlap + int(self._weights[long_ids[hits]].sum())
                ) >= required_overlap[candidate]:
                    yield candidate, overlap


def _merge_skip(
    posting_lists: list[memoryview],
    weights: list[int],
    min_weight: int,
    find_next_candidate: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Yield (set id, weight) where the total list weight reaches ``min_weight``, using MergeSkip."""
    heap = [(postings[0], list_id) for list_id, postings in enumerate(posting_lists)]
    heapify(heap)
    while heap:
        candidate, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == candidate or weight + weights[heap[0][1]] < min_weight
        ):
            popped.append(heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= min_weight:
            yield candidate, weight
        elif not heap:
            return

        target = find_next_candidate(
            candidate + 1 if weight >= min_weight else heap[0][0]
        )
        while heap and heap[0][0] < target:
            popped.append(heappop(heap)[1])
        for list_id in popped:
            if (position := bisect_left(posting_lists[list_id], target)) < len(
                posting_lists[list_id]
            ):
                heappush(heap, (posting_lists[list_id][position], list_id))
