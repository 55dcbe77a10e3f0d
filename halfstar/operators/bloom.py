"""A Bloom filter over whole rows, implemented as a small table and a broadcast join.

Each row's hash selects one 64-bit word and three bits in it. The filter is a table of those words,
so it is built by an aggregation and applied in generated code, with no Python UDFs or collect.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.operators.skew import get_broadcast_threshold

# Broadcast size of one word: its row plus its hash table entry.
WORD_BYTES = 48
# With more rows per word, the false positive rate would exceed one in six.
MAX_ROWS_PER_WORD = 16
# These types are either unhashable or can hash equal values differently.
UNHASHABLE_TYPE_PATTERN = re.compile("map<|variant|collate")


@dataclass(frozen=True)
class RowFilter:
    """A null-safe Bloom filter on the compared columns, with no false negatives."""

    words: DataFrame
    word: Column
    bits: Column

    @classmethod
    def of(
        cls, members_df: DataFrame, n_rows: int, key_schema: StructType
    ) -> "RowFilter | None":
        """Build a filter of `n_rows` members, or return None if no useful one fits in a broadcast.

        Values are cast to the types in `key_schema` before hashing, so an INT matches an equal
        BIGINT.
        """
        n_words = min(
            max(n_rows, 1),
            get_broadcast_threshold(members_df.sparkSession) // WORD_BYTES,
        )
        hash_cols = [
            F.col(field.name).cast(field.dataType)
            for field in key_schema
            if not UNHASHABLE_TYPE_PATTERN.search(field.dataType.simpleString())
        ]
        if not hash_cols or n_words < 1 or n_rows > n_words * MAX_ROWS_PER_WORD:
            return None
        row_hash = F.xxhash64(*hash_cols)
        one = F.lit(1).cast("long")
        first_bit, second_bit, third_bit = (
            F.call_function(
                "shiftleft",
                one,
                F.shiftright(row_hash, offset).bitwiseAND(63).cast("int"),
            )
            for offset in (0, 6, 12)
        )
        word_index = F.shiftrightunsigned(row_hash, 18) % n_words
        bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
        return cls(
            members_df.groupBy(word_index)
            .agg(F.bit_or(bitmask))
            .toDF("_place", "_set"),
            word_index,
            bitmask,
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a member, including false positives."""
        return self._sift(df, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the filter and so cannot match any member."""
        return self._sift(df, "left_anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        probe_df = df.withColumns({"_word": self.word, "_bits": self.bits})
        all_bits_set = F.expr("_word = _place AND _set & _bits = _bits")
        return probe_df.join(F.broadcast(self.words), all_bits_set, how).drop(
            "_word", "_bits"
        )
