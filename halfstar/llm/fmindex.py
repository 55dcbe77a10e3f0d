"""A word-level FM-index over passages, with batched pattern search."""

from typing import NamedTuple

import numpy as np

from halfstar.llm.words import lengths_to_bounds, find_sorted_indices

LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)
# Searches run in batches of this size so that their arrays stay in the CPU cache.
SEARCH_BATCH_SIZE = 8192


class _WaveletLevel(NamedTuple):
    """One bit per value, packed into 64-bit words, with the count of set bits before each word."""

    mask: int
    words: np.ndarray
    ones_before: np.ndarray
    n_zeros: int

    def step(
        self, values: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return next-level positions for the values' bits, and the counts of preceding zeros."""
        word_indices = positions >> 6
        bits = self.words.take(word_indices) & LOW_BIT_MASKS.take(positions & 63)
        ones = self.ones_before.take(word_indices) + np.bitwise_count(bits)
        zeros = positions - ones
        return np.where(values & self.mask, ones + self.n_zeros, zeros), zeros


class WaveletTree:
    """A succinct sequence of integers up to `max_value`, using 1.5 bits per input bit.

    The nodes of a level share one bit vector (Claude and Navarro, "The wavelet matrix", 2012).
    """

    def __init__(self, values: np.ndarray, max_value: int):
        self.levels = []
        values = values.astype(np.min_scalar_type(max_value))
        for bit in reversed(range(max_value.bit_length())):
            is_set = values & (1 << bit) > 0
            packed = np.packbits(is_set, bitorder="little")
            words = np.zeros(len(values) // 64 + 1, "<u8")
            words.view(np.uint8)[: len(packed)] = packed
            ones_before = lengths_to_bounds(np.bitwise_count(words)).astype(np.int32)
            self.levels.append(
                _WaveletLevel(
                    1 << bit, words, ones_before, len(values) - int(ones_before[-1])
                )
            )
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])
        alphabet = np.arange(max_value + 1)
        self.leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def _descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level in self.levels:
            positions = level.step(values, positions)[0]
        return positions

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before the corresponding position."""
        return self._descend(values, positions) - self.leaf_starts[values]

    def any_below(self, values: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """For each value, return whether the range `[spans[0], spans[1])` holds a smaller one."""
        found = np.zeros(len(values), bool)
        for level in self.levels:
            spans, zeros = level.step(values, spans)
            found |= (values & level.mask > 0) & (zeros[1] > zeros[0])
        return found


class FMIndex:
    """An index of concatenated word-hash passages, whose source documents are given by `doc_ids`.

    One wavelet tree stores the Burrows-Wheeler transform, and another the document of each suffix.
    Neither the passages nor the suffix array are retained.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray):
        self.alphabet, symbols = np.unique(words, return_inverse=True)
        self.owners, doc_ranks = np.unique(doc_ids, return_inverse=True)
        ends = np.cumsum(lengths)
        # A unique separator after each passage stops suffix comparisons at the passage boundary.
        suffixes = _suffix_array(
            np.insert(symbols + len(ends), ends, np.arange(len(ends)))
        )
        text = np.insert(symbols + 1, ends, 0)
        self.first_rows = lengths_to_bounds(np.bincount(text))
        self.transform = WaveletTree(text[suffixes - 1], len(self.alphabet))
        self.documents = WaveletTree(
            np.repeat(doc_ranks, lengths + 1)[suffixes], len(self.owners)
        )

    def matching_statistics(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        id_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest matching suffix of each `words[start:end]`.

        Only documents with an id below the corresponding entry of `id_limits` can match.
        """
        symbols = find_sorted_indices(self.alphabet, words) + 1
        rank_limits = np.searchsorted(self.owners, id_limits)
        lengths = np.zeros(len(ends), np.int64)
        for batch_start in range(0, len(ends), SEARCH_BATCH_SIZE):
            searches = np.arange(
                batch_start, min(batch_start + SEARCH_BATCH_SIZE, len(ends))
            )
            searches = searches[starts[searches] < ends[searches]]
            rows = np.outer([0, self.first_rows[-1]], np.ones(len(searches), np.int64))
            while len(searches):
                positions = ends[searches] - lengths[searches] - 1
                symbol = symbols[positions]
                rows = self.first_rows[symbol] + self.transform.rank(symbol, rows)
                matched = (symbol > 0) & self.documents.any_below(
                    rank_limits[searches], rows
                )
                lengths[searches] += matched
                is_active = matched & (positions > starts[searches])
                searches = searches[is_active]
                rows = rows.compress(is_active, axis=1)
        return lengths


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Symbols must be below `len(text)`, and the last unique."""
    ranks, depth = text.copy(), 1
    while True:
        keys = ranks * len(text) + np.roll(ranks, -depth)
        order = np.argsort(keys)
        key_changed = np.diff(keys[order]) > 0
        if key_changed.all():
            return order
        ranks[order] = lengths_to_bounds(key_changed)
        depth *= 2
