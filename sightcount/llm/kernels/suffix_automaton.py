"""A suffix automaton for vectorized cross-parsing of text batches."""

from __future__ import annotations

import numpy as np

from sightcount.llm.kernels.arrays import counts_to_offsets

# Number of texts parsed in lockstep, advancing one byte per text at each step.
_LANES = 8192


class SuffixAutomaton:
    """Accepts exactly the substrings of ``exemplar``, using at most 110 bytes per exemplar byte.

    Each state's transitions are stored as a bitmap over the 256 byte values. The rank of a set bit,
    counted across all states, indexes the array of target states.
    """

    def __init__(self, exemplar: bytes):
        edges = _build_transitions(exemplar)
        keys = [
            state << 8 | byte for state, out in enumerate(edges) for byte in sorted(out)
        ]
        self._targets = np.array(
            [0, *(edges[key >> 8][key & 255] for key in keys)], np.int32
        )
        self._from_root = np.array(
            [edges[0].get(byte, 0) for byte in range(256)], np.int32
        )

        keys = np.array(keys, np.uint64)
        self._bitmaps = np.zeros(4 * len(edges), np.uint64)
        np.bitwise_or.at(self._bitmaps, keys >> 6, 1 << (keys & 63))
        self._ranks = counts_to_offsets(np.bitwise_count(self._bitmaps)).astype(
            np.int32
        )
        # A phrase is encoded as either a position in the exemplar or a literal byte.
        self.bits_per_phrase = float(np.log2(len(exemplar) + 256))

    def count_phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Greedily parse each text into longest matches with the exemplar and count the phrases.

        A byte that does not occur in the exemplar counts as one phrase.
        """
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        counts = np.zeros_like(lengths)
        for start in range(0, len(lengths), _LANES):
            batch = longest_first[start : start + _LANES]
            counts[batch] = self._parse(data, offsets[batch], lengths[batch])
        return counts

    def _parse(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        state, counts = np.zeros((2, len(starts)), np.int32)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = state[:num_active]
            byte = data[step:].take(starts[:num_active])
            word_idx = 4 * state.astype(np.intp) + (byte >> 6)
            prefix_bits = self._bitmaps.take(word_idx) << (63 - (byte & 63))
            has_transition = prefix_bits.view(np.int64) < 0
            counts[:num_active] += ~has_transition | (state == 0)
            target = self._targets.take(
                self._ranks.take(word_idx) + np.bitwise_count(prefix_bits)
            )
            state = np.where(has_transition, target, self._from_root.take(byte))
        return counts


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al. (1985)."""
    edges: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = edges[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_link[state]
    return edges
