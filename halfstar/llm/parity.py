"""Word shingle sets and parity sketches that give a lower bound on their symmetric difference.

A sketch is split into segments, and each shingle is assigned to a segment by its hash. The shingle
flips one bit of that segment's parity word and is XOR-ed into its checksum. Shingles common to two
sets cancel out, and each remaining shingle affects one bit and one segment. The Hamming distance
and the number of differing segments are therefore both at most the symmetric difference size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from halfstar.llm.batches import Texts
from halfstar.llm.words import Words, mix64, run_starts

# With fewer segments, tiny sets might fill only one and have to join on empty ones, causing skew.
MIN_SEGMENTS = 32
WORDS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def sets(self, texts: Texts) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after lowercasing A-Z.

        A text shorter than `shingle_words` yields one shingle, or none if it has no words.
        """
        words = Words([text.lower() for text in texts])
        shingles = words.rolling_hashes(self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                sorted_hashes = np.sort(shingles[start : end - self.shingle_words + 1])
                shingle_sets.append(sorted_hashes[run_starts(sorted_hashes)])
            else:
                text_hash = (
                    [xxh3_64_intdigest(words.hashes[start:end])] if end > start else []
                )
                shingle_sets.append(np.array(text_hash, np.uint64))
        return shingle_sets

    def max_difference(
        self, size_a: int | np.ndarray, size_b: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size_a + size_b) * (100 - self.percent) // (100 + self.percent)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two non-empty sets meets the threshold."""
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def bands(self, size: int) -> list[tuple[int, int]]:
        """Return a set's size bands, each with the maximum symmetric difference for a match.

        Band b covers sets of up to 2 ** b shingles. A pair is compared in its larger set's band.
        """
        max_size = size * 100 // self.percent
        band_ids = (
            range((size - 1).bit_length(), (max_size - 1).bit_length() + 1)
            if size
            else ()
        )
        return [
            (band, self.max_difference(size, min(max_size, 1 << band)))
            for band in band_ids
        ]

    def n_segments(self, band: int) -> int:
        """Return the segment count: twice the pigeonhole bound, so sets can skip frequent ones."""
        return max(MIN_SEGMENTS, 2 * (self.max_difference(1 << band, 1 << band) + 1))

    def parities(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Compute the parity word of each segment."""
        bits = np.uint64(1) << (shingles & np.uint64(63))
        return _xor_by_segment(shingles, bits, self.n_segments(band))

    def segment_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Compute each segment's join key: its checksum, salted with the band and segment index."""
        n_segments = self.n_segments(band)
        return _xor_by_segment(shingles, shingles, n_segments) + _segment_salts(
            band, n_segments
        )


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Build a parity-only sketch, one or two bytes per shingle, to shuffle instead of the text.

    The low bits of a hash select its bit position, and the length is a power of two. XOR-ing a
    sketch's halves therefore gives the half-length sketch, so sets of any size can be compared.
    """
    words = np.zeros(1 << max(0, (len(shingles) - 1).bit_length() - 3), np.uint64)
    word_indices = (shingles >> np.uint64(6)).view(np.int64) & (len(words) - 1)
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (shingles & np.uint64(63)))
    return words.tobytes()


def fold_sketches(sketches: Sequence[bytes]) -> np.ndarray:
    """XOR-fold bit sketches to the length of the shortest and stack them as uint64 rows."""
    width = min(map(len, sketches)) // 8
    reshaped = (
        np.frombuffer(sketch, np.uint64).reshape(-1, width) for sketch in sketches
    )
    return np.stack([np.bitwise_xor.reduce(chunks) for chunks in reshaped])


def hamming_distances(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Hamming distance for each pair of rows indexed by `left` and `right`."""
    distances = np.empty(len(left), np.int64)
    batch_size = WORDS_PER_BATCH // sketches.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        diff_bits = sketches.take(left[batch], axis=0) ^ sketches.take(
            right[batch], axis=0
        )
        distances[batch] = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int32)
    return distances


def _xor_by_segment(
    shingles: np.ndarray, values: np.ndarray, n_segments: int
) -> np.ndarray:
    prefix_xor = np.zeros(len(values) + 1, np.uint64)
    np.bitwise_xor.accumulate(values, out=prefix_xor[1:])
    segment_xor = prefix_xor[
        np.searchsorted(shingles, _segment_upper_bounds(n_segments), "right")
    ]
    segment_xor[1:] ^= segment_xor[:-1].copy()
    return segment_xor


@lru_cache
def _segment_upper_bounds(n_segments: int) -> np.ndarray:
    width = np.uint64((2**64 - 1) // n_segments)
    return ~(np.arange(n_segments, dtype=np.uint64)[::-1] * width)


@lru_cache
def _segment_salts(band: int, n_segments: int) -> np.ndarray:
    return mix64(np.arange(n_segments, dtype=np.uint64) + np.uint64(band + 1 << 48))
