"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from sightcount.llm.kernels.arrays import KarpRabin, expand_counts, counts_to_offsets


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class SeededText:
    """A text stored only as the hashes and positions of selected ``min_match``-token seeds."""

    def __init__(self, seeds: np.ndarray, places: np.ndarray, min_match: int):
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._places = places[order]
        self._min_match = min_match

    def tiles(self, pattern: np.ndarray, pattern_seeds: np.ndarray) -> list[Tile]:
        """Compute ``greedy_tiles`` for a pattern. The cost scales with the number of shared seeds.

        Tiles can only cover shared seeds, so the text's tokens can be recovered from the pattern.
        """
        seeds, starts = np.unique(pattern_seeds, return_index=True)
        lo, hi = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        seed, hit = expand_counts(hi - lo)
        window = np.arange(self._min_match)
        positions, first = np.unique(
            self._places[lo[seed] + hit, None] + window, return_index=True
        )
        tokens = pattern[(starts[seed, None] + window).ravel()[first]]

        # Insert a sentinel that matches no token at each gap, so tiles cannot span gaps.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        tokens, positions = np.insert(tokens, gaps, 0), np.insert(positions, gaps, 0)
        tiles = greedy_tiles(pattern, tokens, self._min_match)
        return [
            tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles
        ]


class _Tokens:
    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.marked = np.zeros(len(hashes), bool)
        self._rolling = KarpRabin(hashes)

    def unmarked_windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start and hash of each ``length``-token window that overlaps no tile."""
        marked_before = counts_to_offsets(self.marked)
        starts = np.flatnonzero(marked_before[length:] == marked_before[:-length])
        return starts.tolist(), self._rolling.windows(length)[starts].tolist()


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Find non-overlapping common token sequences, longest first.

    Ties are broken by earliest position in the pattern, then by earliest position in the text.
    """
    sequences = _Tokens(pattern), _Tokens(text)

    def has_no_match(length: int) -> bool:
        (_, pattern_hashes), (_, text_hashes) = (
            seq.unmarked_windows(length) for seq in sequences
        )
        return set(pattern_hashes).isdisjoint(text_hashes)

    tiles = []
    lengths = range(min_match, min(len(pattern), len(text)) + 1)
    while cutoff := bisect_left(lengths, True, key=has_no_match):
        tiles += _place_tiles(*sequences, lengths[cutoff - 1])
        lengths = lengths[: cutoff - 1]
    return tiles


def _place_tiles(pattern: _Tokens, text: _Tokens, length: int) -> list[Tile]:
    starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(*text.unmarked_windows(length), strict=True):
        starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(*pattern.unmarked_windows(length), strict=True):
        while starts_by_hash[window_hash] and not pattern.marked[start]:
            text_start = starts_by_hash[window_hash].popleft()
            span = slice(start, start + length)
            text_span = slice(text_start, text_start + length)
            # Tiles placed in this pass are as long as the window, so any overlap hits an endpoint.
            is_unmarked = not (
                text.marked[text_start] or text.marked[text_span.stop - 1]
            )
            if is_unmarked and np.array_equal(
                pattern.hashes[span], text.hashes[text_span]
            ):
                pattern.marked[span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
