"""Bloom filters for prefiltering joins, so most non-matching rows can skip the join."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.blocks import fingerprint

# Caps a filter at 32 MB. The false positive rate climbs beyond a few tens of millions of members.
MAX_WORDS = 1 << 22
WORDS_PER_MEMBER = 16


@dataclass(frozen=True)
class Screen:
    """A Bloom filter of 64-bit hashes, each setting two bits in one word. No false negatives."""

    words: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame) -> "Screen":
        """Build a filter from a DataFrame with one BIGINT column. The input is scanned twice."""
        words = np.zeros(
            min(MAX_WORDS, WORDS_PER_MEMBER << hashes.count().bit_length()), np.int64
        )
        bitmask = F.expr(
            "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(hash >> 6 & 63))"
        )
        word_index = F.expr(f"hash >> 12 & {len(words) - 1}")
        word_masks = (
            hashes.toDF("hash").groupBy(word_index).agg(F.bit_or(bitmask)).toArrow()
        )
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(words))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        words = self.words.value[hashes >> 12 & (len(self.words.value) - 1)]
        return (words >> (hashes & 63)) & (words >> (hashes >> 6 & 63)) & 1 > 0


def build_text_prefilter(texts: DataFrame) -> Column:
    """Build a Bloom filter predicate testing `text` against the `fingerprint` values in `texts`."""
    return build_hash_prefilter(
        texts.select(F.xxhash64("fingerprint")), F.xxhash64(fingerprint())
    )


def build_hash_prefilter(member_hashes: DataFrame, hash_col: Column) -> Column:
    """Build a Bloom filter predicate testing `hash_col` against a single BIGINT column of hashes."""
    bloom_filter = Screen.of(member_hashes)

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.admits(hashes.to_numpy()))

    return might_contain(hash_col)


def first_matching_filter(filters: Mapping[int, Screen], hash_col: Column) -> Column:
    """Return the key of the first Bloom filter that might contain the hash, or null if none."""

    @F.arrow_udf("int")
    def find_first_match(hashes: pa.Array) -> pa.Array:
        hits = [
            bloom_filter.admits(hashes.to_numpy()) for bloom_filter in filters.values()
        ]
        return pa.array(
            np.select(hits, list(filters)), pa.int32(), mask=~np.any(hits, axis=0)
        )

    # Mark as nondeterministic, or filtering on the result would rerun the UDF in another Python
    # process.
    return find_first_match.asNondeterministic()(hash_col)
