"""Content-defined anchors (minimizers) for the sliding windows of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sightcount.llm.kernels.arrays import (
    KarpRabin,
    blocks,
    expand_counts,
    mix64,
    counts_to_offsets,
    is_run_start,
)

# Number of windows per tile. Texts are processed in tiles, and runs never cross a tile boundary.
TILE_SIZE = 2**15
_BLOCK_BYTES = 2**16
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> Iterator[dict[str, np.ndarray]]:
    """Group each text's consecutive windows into runs with the same anchor.

    A window's anchor is the minimum hash of its substrings of ``anchor`` bytes (a minimizer,
    Roberts et al., 2004). Identical windows always share an anchor, and adjacent ones usually do.
    A run covers the windows of a ``text`` that start in [``low``, ``high``). It is ``periodic`` if
    its anchor recurs within it, which always holds if it contains two identical windows.
    """
    text_idx, tile_position = expand_counts(
        -(-np.maximum(np.diff(offsets) - window + 1, 0) // TILE_SIZE)
    )
    starts = offsets[text_idx] + tile_position * TILE_SIZE
    ends = np.minimum(starts + TILE_SIZE + window - 1, offsets[text_idx + 1])
    for tiles in blocks(counts_to_offsets(ends - starts), _BLOCK_BYTES):
        tile_data = [
            data[low:high] for low, high in zip(starts[tiles], ends[tiles], strict=True)
        ]
        tile_offsets = counts_to_offsets(ends[tiles] - starts[tiles])
        hashes = KarpRabin(_BYTE_HASHES.take(np.concatenate(tile_data))).windows(anchor)
        minimizers = _sliding_minimum(hashes, window - anchor + 1)

        # Windows that span a tile boundary form separate runs, which are filtered out below.
        is_start = is_run_start(minimizers)
        is_start[tile_offsets[:-1]] = is_start[tile_offsets[1:-1] - window + 1] = True
        low = np.flatnonzero(is_start)
        high = np.append(low[1:], len(minimizers))
        periodic = np.logical_or.reduceat(
            (hashes[window - anchor :] == minimizers) & ~is_start, low
        )
        tile_idx = np.searchsorted(tile_offsets, low, "right") - 1
        in_bounds = low + window <= tile_offsets[tile_idx + 1]

        shift = tile_position[tiles][tile_idx] * TILE_SIZE - tile_offsets[tile_idx]
        yield {
            "text": text_idx[tiles][tile_idx][in_bounds],
            "low": (low + shift)[in_bounds].astype(np.int32),
            "high": (high + shift)[in_bounds].astype(np.int32),
            "anchor": minimizers[low][in_bounds].view(np.int64),
            "periodic": periodic[in_bounds],
        }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
