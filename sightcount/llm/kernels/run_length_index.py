"""The r-index (Gagie, Navarro and Prezza, 2020) of a bounded collection of byte strings."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sightcount.llm.kernels.arrays import is_run_start

# Two ranks and a position are packed into one 64-bit sort key, which limits the index size.
_POSITION_BITS = 21
MAX_SYMBOLS = 2**_POSITION_BITS

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_GRAM = 7
_INITIAL_SORT_SYMBOLS = 4
_POSITIONS_PER_BATCH = 2**16


class Matches(NamedTuple):
    """Matching statistics for a batch of consecutive text positions.

    ``string`` and ``offset`` locate each position, and ``left`` is the number of bytes remaining in
    its string. ``above`` and ``below`` are the longest common prefix (LCP) lengths with the
    previous and next suffix in sorted order. The larger one is the longest match with any suffix.
    """

    string: np.ndarray
    offset: np.ndarray
    left: np.ndarray
    above: np.ndarray
    below: np.ndarray

    def repeated(self, length: int) -> np.ndarray:
        """Return (string, start, end) spans covering all repeated ``length``-byte substrings."""
        return self._spans(np.maximum(self.above, self.below) >= length, length)

    def distinct(self, length: int) -> np.ndarray:
        """Return spans covering exactly one occurrence of each ``length``-byte substring."""
        return self._spans((self.left >= length) & (self.above < length), length)

    def _spans(self, mask: np.ndarray, length: int) -> np.ndarray:
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        first, last = edges[::2], edges[1::2] - 1
        return np.column_stack(
            [self.string[first], self.offset[first], self.offset[last] + length]
        )


class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform with suffix array samples at run boundaries.

    ``symbols`` and ``lengths`` encode the runs. ``first`` and ``last`` are the text positions of
    each run's first and last suffix, and ``borders`` holds the LCP length of the two suffixes on
    either side of each run boundary. Neither the text nor the rest of the suffix array is stored,
    so more repetitive input produces a smaller index.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        text = np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
        text = np.append(text, np.int16(_END))
        if len(text) > MAX_SYMBOLS:
            raise ValueError(f"an index holds {MAX_SYMBOLS} symbols, not {len(text)}")
        # Start offset of each string in the concatenated text.
        self.starts = offsets + np.arange(len(offsets))

        grams = _pack_grams(text)
        suffix_array = _build_suffix_array(grams)
        bwt = text[suffix_array - 1]
        run_starts = np.flatnonzero(is_run_start(bwt))
        self.symbols = bwt[run_starts]
        self.lengths = np.diff(run_starts, append=len(text))
        self.first = suffix_array[run_starts]
        self.last = suffix_array[run_starts + self.lengths - 1]
        self.borders = _common_prefix_lengths(grams, self.last[:-1], self.first[1:])

    def matching_statistics(self) -> Iterator[Matches]:
        """Yield each suffix's match lengths against the rest of the text, batched in text order.

        Adjacent suffixes within a run remain adjacent when both are extended left by one symbol.
        The LCP with the previous suffix is therefore the LCP at the nearest preceding run-start
        sample, minus the distance to it. Run-end samples give the LCP with the next suffix.
        """
        above = _get_match_ends(self.first, np.concatenate([[0], self.borders]))
        below = _get_match_ends(self.last, np.concatenate([self.borders, [0]]))
        for start in range(0, self.starts[-1], _POSITIONS_PER_BATCH):
            positions = np.arange(
                start, min(start + _POSITIONS_PER_BATCH, self.starts[-1])
            )
            string_ids = _latest(self.starts, positions)
            remaining = self.starts[string_ids + 1] - 1 - positions
            lengths = (
                np.minimum(ends[_latest(samples, positions)] - positions, remaining)
                for samples, ends in (above, below)
            )
            yield Matches(
                string_ids, positions - self.starts[string_ids], remaining, *lengths
            )


def _get_match_ends(
    samples: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled positions in text order and the end position of each one's match."""
    packed = np.sort(samples << 32 | samples + lengths)
    return packed >> 32, packed & 0xFFFFFFFF


def _latest(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the last sorted start at or before each of the consecutive positions."""
    lo, hi = np.searchsorted(starts, positions[[0, -1]], "right")
    return (
        lo
        - 1
        + np.bincount(starts[lo:hi] - positions[0], minlength=len(positions)).cumsum()
    )


def _pack_grams(text: np.ndarray) -> np.ndarray:
    """Pack the n-gram at each position into an integer that preserves lexicographic order."""
    grams = np.zeros(len(text), np.int64)
    for shift in range(_SYMBOLS_PER_GRAM):
        grams <<= _SYMBOL_BITS
        grams[: len(text[shift:])] |= text[shift:]
    return grams


def _build_suffix_array(grams: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    suffix_array, rank = np.empty((2, len(grams)), np.int64)
    rows = positions = np.arange(len(grams))
    prefix_length = _INITIAL_SORT_SYMBOLS
    keys = grams >> _SYMBOL_BITS * (_SYMBOLS_PER_GRAM - prefix_length)
    while len(rows):
        packed = np.sort(keys << _POSITION_BITS | positions)
        suffix_array[rows] = positions = packed & (MAX_SYMBOLS - 1)
        is_group_start = is_run_start(packed >> _POSITION_BITS)
        rank[positions] = groups = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows, positions = rows[tied], positions[tied]
        keys = groups[tied] << _POSITION_BITS | rank[positions + prefix_length]
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    grams: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing in doubling windows."""
    lengths, active, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    symbol_thresholds = 1 << _SYMBOL_BITS * np.arange(_SYMBOLS_PER_GRAM)
    while len(active):
        offsets = lengths[active] + _SYMBOLS_PER_GRAM * np.arange(width)[:, None]
        diffs = np.bitwise_xor(
            *(grams.take(side[active] + offsets, mode="clip") for side in (left, right))
        )
        equal_grams = np.logical_and.accumulate(diffs[:-1] == 0).sum(axis=0)
        first_diff = diffs[equal_grams, np.arange(len(active))]
        unmatched_symbols = np.searchsorted(symbol_thresholds, first_diff, "right")
        lengths[active] += _SYMBOLS_PER_GRAM * (equal_grams + 1) - unmatched_symbols
        active = active[first_diff == 0]
        width = min(2 * width, MAX_SYMBOLS // max(len(active), 1))
    return lengths
