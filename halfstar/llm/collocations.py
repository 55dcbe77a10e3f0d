"""Collocation mining: find frequent phrases whose parts rarely occur separately.

A phrase is scored by its lowest Dice coefficient over all split points, which requires the counts
of all its prefixes and suffixes. To avoid lookups, phrase counts are scanned in two sort orders:

- In prefix order, a phrase's k-word prefix is the closest preceding phrase of k words. Forward
  filling the latest count of each length therefore gives every phrase its prefix counts.
- In suffix order, with the words of each key reversed, the same scan gives the suffix counts.

The two scans also pair each phrase with its one-word extensions to the right and to the left.
Longer extensions cannot be more frequent, so these are enough to decide whether it is absorbed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import lists
from halfstar.llm.phrase_counts import count_phrases
from halfstar.operators.ranking import first_rows_per_group
from halfstar.runtime.parallel import map_concurrently, get_shuffle_partitions
from halfstar.runtime.scratch import checkpoint

UNKNOWN_LANGUAGE = "und"
# Score of a phrase whose parts never occur outside it.
MAX_SCORE = 1_000_000

PREFIX_COUNTS_SCHEMA = "key STRING, size INT, count BIGINT, heads ARRAY<BIGINT>"


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation mining.

    Candidates have 2 to `max_words` words and occur at least `min_count` times. A candidate is
    absorbed by a longer one that contains it and has at least `absorbing_percent` of its count.
    """

    max_words: int = 4
    min_count: int = 30
    absorbing_percent: int = 80

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1 or self.absorbing_percent < 1:
            raise ValueError(
                "Phrases need two words, a positive count and a positive percentage."
            )


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return each unabsorbed candidate `phrase` per `lang`, with its counts and `score`.

    Texts are processed in full, with A-Z lowercased. Words are split on spaces and tabs, and phrases
    never span a line break or any of `.,;:!?`. Overlapping occurrences are all counted. `a` is the
    phrase count, `l` and `r` are the counts of its two parts at split point `cut`, and `n` is the
    language's total word count. The score is 2a / (l + r) in millionths, rounded down, at the
    lowest-scoring split point. Ties go to the first split point.

    Null or empty text has no words, and a null `lang` becomes "und". Duplicate rows are each
    counted. Other columns, including `doc_id`, are ignored. Empty input gives empty output.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    )
    phrases = count_phrases(texts, config.max_words, config.min_count)
    scan_inputs = phrases, phrases.withColumn("key", _reverse_phrase_key("key"))
    by_prefix, by_suffix = map_concurrently(
        docs.sparkSession, partial(_add_prefix_counts, config.max_words), scan_inputs
    )

    count = F.col("count").cast("decimal(20)")
    parent_count = F.get("heads", F.col("size") - 1)
    absorbs_parent = (F.col("size") > 2) & (
        100 * count >= config.absorbing_percent * parent_count.cast("decimal(20)")
    )
    parent_key = F.concat(F.expr("substring_index(key, ' ', size)"), F.lit(" "))
    absorbed = by_prefix.where(absorbs_parent).select(parent_key.alias("key"))
    absorbed = absorbed.union(
        by_suffix.where(absorbs_parent).select(_reverse_phrase_key(parent_key))
    )

    suffix_counts = (
        by_suffix.where("size > 1")
        .select(_reverse_phrase_key("key"), "heads")
        .toDF("key", "tails")
    )
    candidates = by_prefix.where("size > 1").join(suffix_counts.hint("merge"), "key")
    return _score_candidates(candidates.join(absorbed.hint("merge"), "key", "anti"))


def top_collocations(collocations: DataFrame, k: int = 2000) -> DataFrame:
    """Return the top `k` per language by score, count, then phrase bytes, with their `rank`.

    Top-k runs in three rounds of decreasing parallelism, so no task sorts an entire language.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    n_tasks = get_shuffle_partitions(collocations.sparkSession)
    for n_salts in (n_tasks, math.isqrt(n_tasks)):
        salted = collocations.withColumn(
            "heat", F.pmod(F.xxhash64("phrase"), F.lit(n_salts))
        )
        collocations = first_rows_per_group(salted, ["lang", "heat"], order, k).drop(
            "heat", "place"
        )
    ranked = first_rows_per_group(collocations, ["lang"], order, k)
    return ranked.withColumn("rank", F.col("place").cast("long")).drop("place")


def _reverse_phrase_key(key: Column | str) -> Column:
    """Reverse the word order of a phrase key, keeping the language prefix in place."""
    fields = F.split(key, " ")
    words = F.reverse(F.slice(fields, 2, F.size(fields) - 2))
    return F.array_join(F.concat(F.slice(fields, 1, 1), words, F.array(F.lit(""))), " ")


def _add_prefix_counts(max_words: int, phrases: DataFrame) -> DataFrame:
    """Add a `heads` array whose element k is the count of the phrase's k-word prefix.

    Sorted range partitions are scanned in parallel. Each scan starts from the last count of each
    phrase length in earlier partitions, so those few values per partition are collected.
    """
    sorted_phrases = phrases.repartitionByRange("key").sortWithinPartitions("key")
    partitioned = checkpoint(sorted_phrases.withColumn("range", F.spark_partition_id()))
    last_counts = (
        partitioned.groupBy("range", "size").agg(F.max_by("count", "key")).collect()
    )
    openings = {}
    current_counts = [0] * (max_words + 1)
    for partition_id, size, count in sorted(last_counts):
        openings.setdefault(partition_id, current_counts[:max_words])
        current_counts[size] = count
    initial_counts_bc = phrases.sparkSession.sparkContext.broadcast(openings)
    return partitioned.mapInArrow(
        partial(_scan_prefix_counts, initial_counts_bc), PREFIX_COUNTS_SCHEMA
    )


def _scan_prefix_counts(
    openings: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_counts = None
    for batch in batches:
        current_counts = (
            openings.value[batch["range"][0].as_py()]
            if current_counts is None
            else current_counts
        )
        sizes = batch["size"].to_numpy()
        counts = batch["count"].to_numpy()
        row_indices = np.where(
            sizes[:, None] == np.arange(len(current_counts)), np.c_[: len(sizes)], -1
        )
        last_indices = np.maximum.accumulate(row_indices)
        prefix_counts = np.where(
            last_indices >= 0, counts[last_indices], current_counts
        )
        current_counts = prefix_counts[-1]
        list_array = lists(
            prefix_counts.ravel(), np.full(len(prefix_counts), len(current_counts))
        )
        yield batch.drop_columns("range").append_column("heads", list_array)


def _score_candidates(candidates: DataFrame) -> DataFrame:
    def score_split(split: Column) -> Column:
        left = F.get("heads", split)
        right = F.get("tails", F.col("size") - split)
        numerator = 2 * MAX_SCORE * F.col("count").cast("decimal(20)")
        score = F.call_function("div", numerator, left.cast("decimal(20)") + right)
        return F.struct(
            score.alias("score"), split.alias("cut"), left.alias("l"), right.alias("r")
        )

    fields = F.split("key", " ")
    scored = candidates.select(
        F.unhex(fields[0]).cast("string").alias("lang"),
        F.array_join(F.slice(fields, 2, F.col("size")), " ").alias("phrase"),
        F.col("count").alias("a"),
        F.get("heads", 0).alias("n"),
        F.array_min(
            F.transform(F.sequence(F.lit(1), F.col("size") - 1), score_split)
        ).alias("weakest"),
    )
    return scored.select("lang", "phrase", "a", "n", "weakest.*")
