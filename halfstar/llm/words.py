"""Split batches of texts into words and word n-grams, as NumPy arrays of offsets and hashes."""

import re
from collections.abc import Sequence
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are rare, and cheaper to hash individually.
SHORT_WORD_BYTES = 32
ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)
# Latin-1 punctuation and symbols, the General Punctuation block and ideographic punctuation.
UNICODE_PUNCTUATION = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u3002]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_bounds(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    Words are delimited by ASCII whitespace. Text i contains the words from `bounds[i]` up to
    `bounds[i + 1]`, and word j is `data[starts[j]:ends[j]]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_whitespace = (byte_values == 32) | (byte_values - np.uint8(9) < 5)
        transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, lengths_to_bounds([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across processes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        pending_ids = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining = lengths[pending_ids] - offset
            chunk = (
                uint64_view[self.starts[pending_ids] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_ids] = mix64(hashes[pending_ids] ^ chunk)
            pending_ids = pending_ids[remaining > 8]
        for word_id in pending_ids.tolist():
            hashes[word_id] = xxh3_64_intdigest(
                self.data[self.starts[word_id] : self.ends[word_id]]
            )
        return hashes

    def rolling_hashes(self, size: int) -> np.ndarray:
        """Hash every n-gram of `size` words, including those that cross text boundaries."""
        count = max(0, len(self.starts) - size + 1)
        ngram_hashes = self.hashes[:count].copy()
        for offset in range(1, size):
            ngram_hashes *= HASH_MULTIPLIERS[1]
            ngram_hashes += self.hashes[offset : offset + count]
        return mix64(ngram_hashes)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of `size` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of `size` words within a single text."""
        start_indices = self.window_starts(size)
        return start_indices, self.rolling_hashes(size)[start_indices]

    def per_text(self, word_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Salt each hash with its word's text index, so equal hashes differ across texts."""
        return hashes + self.owners[word_ids].view(np.uint64) * GOLDEN_RATIO_64

    def passages(self, start_indices: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return the text of each word span, preserving the original whitespace."""
        starts = self.starts[start_indices].tolist()
        ends = self.ends[start_indices + lengths - 1].tolist()
        return [self.data[start:end] for start, end in zip(starts, ends)]


def find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted `keys`, or -1 if it is missing."""
    indices = np.full(len(queries), -1)
    if len(keys):
        # Searching in ascending order improves CPU cache locality on large tables.
        order = np.argsort(queries)
        sorted_queries = queries[order]
        positions = np.minimum(np.searchsorted(keys, sorted_queries), len(keys) - 1)
        indices[order] = np.where(keys[positions] == sorted_queries, positions, -1)
    return indices


def normalize_words(texts: Sequence[bytes]) -> Words:
    """Lowercase the texts and split them into words, treating punctuation as whitespace."""
    normalized = []
    for text in texts:
        if not text.isascii():
            text = UNICODE_PUNCTUATION.sub(
                " ", text.decode(errors="replace").lower()
            ).encode()
        normalized.append(text.translate(ASCII_NORMALIZATION_TABLE))
    return Words(normalized)
