"""Exact counts of all frequent phrases (n-grams), using sort-based instead of hash aggregation.

The design follows external-memory language model estimation (Heafield et al., 2013). Each word
starts a sliding window consisting of its language and the next few words. After sorting, windows
with the same prefix are adjacent, so a single scan counts phrases of every length.

1. Each task sorts the windows from a few megabytes of text into a run, pre-aggregating duplicates.
2. Runs are split into blocks, which Spark range-partitions and sorts by first window.
3. Each partition merges its blocks into sorted chunks of bounded size and scans each chunk.

Range boundaries can fall anywhere, even among windows with the same first word, so very frequent
words do not cause skew. Only the first and last phrase of each length in a chunk can have partial
counts. Spark sums those in a final aggregation.

A key is the hex-encoded language and then the words, each followed by a space. A window that
reaches the end of its clause (see `PIECE_ENDS`) is padded with empty words.
"""

import math
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    SLICE_BYTES,
    as_bytes,
    to_binary_array,
    from_binary_array,
    slice_batches,
)
from halfstar.llm.blocks import stage_summary
from halfstar.llm.shipping import ship_package
from halfstar.llm.words import Words, run_starts
from halfstar.runtime.parallel import get_shuffle_partitions, ensure_min_partitions
from halfstar.runtime.scratch import stage

PIECE_ENDS = ".,;:!?\n\v\f\r"
PIECES_AS_LINES = bytes.maketrans(
    f"{ascii_uppercase}\t{PIECE_ENDS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(PIECE_ENDS),
)
SLICES_PER_RUN = 2
ROWS_PER_RUN = 10_000
# A partition buffers about this many bytes of partially merged blocks, and twice that of new ones.
MERGE_BYTES = 2 << 20
# Spark passes 10,000 blocks per Arrow batch.
MAX_BLOCK_BYTES = 1 << 10
SAMPLES_PER_RANGE = 100
MAX_SAMPLES = 1_000_000
SAMPLE_BYTES = 128
COUNT = np.dtype("<i4")

BLOCKS = "range INT, first BINARY, keys BINARY, counts BINARY"
PHRASES = "key BINARY, size INT, count BIGINT, complete BOOLEAN"


class _SortedRun(NamedTuple):
    """Window keys in byte order, with their occurrence counts."""

    keys: pa.BinaryArray
    counts: np.ndarray


def count_phrases(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Return `key`, `size` (in words) and `count` for phrases occurring at least `min_count` times.

    `docs` must have a non-null `lang` column and a `text` column. The empty phrase is included,
    and its count is the total number of words in that language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.concat(F.hex("lang"), F.lit(" ")).alias("lang"), "text")
    n_rows, n_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    n_ranges = get_shuffle_partitions(spark)
    limits = spark.sparkContext.broadcast(
        _sample_range_boundaries(docs, n_bytes, n_ranges, max_words)
    )

    # The merge buffers one block per run, so more runs need smaller blocks, down to one window.
    n_runs = n_bytes // (SLICES_PER_RUN * SLICE_BYTES) + n_rows // ROWS_PER_RUN + 1
    block_bytes = max(1, min(MAX_BLOCK_BYTES, MERGE_BYTES // n_runs))
    blocks = ensure_min_partitions(docs).mapInArrow(
        partial(_partition_sorted_runs, max_words, limits, block_bytes), BLOCKS
    )
    sorted_blocks = (
        blocks.repartitionById(n_ranges, "range")
        .drop("range")
        .sortWithinPartitions("first")
    )
    counts = stage(
        sorted_blocks.mapInArrow(
            partial(_count_stream_phrases, max_words, min_count), PHRASES
        )
    )
    summed = (
        counts.where("NOT complete")
        .groupBy("key", "size")
        .agg(F.sum("count").alias("count"))
    )
    phrases = counts.where("complete").drop("complete").unionByName(summed)
    frequent = phrases.where(F.col("count") >= min_count)
    return stage_summary(
        n_bytes, frequent.withColumn("key", F.col("key").cast("string"))
    )


def _sample_range_boundaries(
    docs: DataFrame, n_bytes: int, n_ranges: int, max_words: int
) -> list[bytes]:
    """Sample the lower bound of every range except the first. Sampling does not affect counts."""
    step = max(1, math.ceil(n_bytes / min(SAMPLES_PER_RANGE * n_ranges, MAX_SAMPLES)))
    offset = F.col("offset")
    size = F.octet_length("text")
    sampled = docs.withColumn("offset", F.floor(F.rand(0) * step)).where(offset < size)

    def sample_window_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part in slice_batches(batches):
            rows = zip(
                as_bytes(part["lang"]),
                as_bytes(part["text"]),
                part["offset"].to_pylist(),
            )
            keys = [
                lang + b"".join(word + b" " for word in words)
                for lang, text, first_offset in rows
                for start in range(first_offset, len(text), step)
                if (words := _first_complete_window(text, start, max_words))
            ]
            yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    keys = sampled.mapInArrow(sample_window_keys, "key BINARY").toArrow()["key"].sort()
    quantile_indices = np.arange(1, n_ranges) * len(keys) // n_ranges
    return keys.take(quantile_indices).unique().to_pylist() if len(keys) else []


def _first_complete_window(text: bytes, start: int, max_words: int) -> list[bytes]:
    """Return the first window in the excerpt at `start`, skipping a leading partial word."""
    excerpt = text[max(0, start - 1) : start + SAMPLE_BYTES].translate(PIECES_AS_LINES)
    boundary = excerpt.replace(b"\n", b" ").find(b" ") if start else 0
    words = next(
        filter(None, map(bytes.split, excerpt[max(0, boundary) :].split(b"\n"))), None
    )
    return (words + [b""] * max_words)[:max_words] if words else []


def _build_sorted_run(part: pa.RecordBatch, max_words: int) -> _SortedRun:
    words = Words(
        [text.translate(PIECES_AS_LINES) + b"\n" for text in as_bytes(part["text"])]
    )
    clause_ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    clause_ids = np.searchsorted(clause_ends, words.starts)
    # The buffer's leading space is the padding token. Take every other value to skip separators.
    bounds = np.append([0, 1], np.column_stack([words.starts, words.ends + 1]))
    tokens = to_binary_array(words.data.replace(b"\n", b" "), bounds).take(
        np.arange(0, len(bounds), 2)
    )
    vocabulary, ranks = _dense_rank_values(tokens)
    languages, language_ranks = _dense_rank_values(part["lang"].cast(pa.binary()))

    columns = [language_ranks[words.owners]]
    for offset in range(max_words):
        positions = np.minimum(np.arange(len(clause_ids)) + offset, len(clause_ids))
        same_clause = np.append(clause_ids, -1)[positions] == clause_ids
        columns.append(ranks[np.where(same_clause, positions + 1, 0)])
    order, group_starts = _sort_and_group_rows(columns, len(vocabulary))
    lookups = [languages, *[vocabulary] * max_words]
    fields = [
        lookup.take(column[order[group_starts]])
        for lookup, column in zip(lookups, columns)
    ]
    counts = np.diff(group_starts, append=len(order)).astype(COUNT)
    return _SortedRun(pc.binary_join_element_wise(*fields, b""), counts)


def _dense_rank_values(values: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the distinct values in byte order and the zero-based dense rank of each input."""
    encoded = values.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.argsort(order).astype(np.int32)
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def _sort_and_group_rows(
    columns: list[np.ndarray], radix: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic row order and the start of each group of equal rows within it."""
    sort_keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        if sort_keys.max(initial=0) >= 2**62 // radix:
            sort_keys = np.unique(sort_keys, return_inverse=True)[1]
        sort_keys = sort_keys * radix + column
    order = np.argsort(sort_keys)
    return order, run_starts(sort_keys[order])


def _count_below(keys: pa.BinaryArray, limits: pa.BinaryArray) -> np.ndarray:
    """Count the sorted keys strictly below each limit using a vectorized binary search."""
    counts = np.zeros(len(limits), np.int64)
    for bit in reversed(range(len(keys).bit_length())):
        probes = np.minimum(counts + (1 << bit), len(keys))
        counts = np.where(
            pc.less(keys.take(probes - 1), limits).to_numpy(False), probes, counts
        )
    return counts


def _partition_sorted_runs(
    max_words: int,
    limits: Broadcast,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    range_boundaries = pa.array(limits.value, pa.binary())
    for part in slice_batches(batches, times=SLICES_PER_RUN):
        keys, counts = _build_sorted_run(part, max_words)
        data, bounds = from_binary_array(keys)
        range_starts = _count_below(keys, range_boundaries)
        splits = np.union1d(
            np.append(run_starts(bounds // block_bytes), len(keys)), range_starts
        )
        yield pa.record_batch(
            {
                "range": np.searchsorted(range_starts, splits[:-1], "right").astype(
                    np.int32
                ),
                "first": keys.take(splits[:-1]),
                "keys": to_binary_array(data, bounds[splits]),
                "counts": to_binary_array(counts, splits * COUNT.itemsize),
            }
        )


def _count_stream_phrases(
    max_words: int, min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _merge_sorted_runs(batches, max_words):
        if len(chunk.keys):
            yield from _count_run_phrases(chunk, max_words, min_count)


def _merge_sorted_runs(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[_SortedRun]:
    """Merge blocks into consecutive sorted chunks. Blocks must arrive sorted by first key."""
    keys = pa.array([], pa.binary())
    counts = np.zeros(0, COUNT)
    for blocks in slice_batches(
        batches, "keys", times=max(1, 2 * MERGE_BYTES // SLICE_BYTES)
    ):
        data, _ = from_binary_array(blocks["keys"])
        keys = pa.concat_arrays(
            [keys, to_binary_array(data, _field_bounds(data)[:: max_words + 1])]
        )
        counts = np.append(counts, from_binary_array(blocks["counts"])[0].view(COUNT))
        order = pc.sort_indices(keys).to_numpy()
        keys, counts = keys.take(order), counts[order]
        upper_bound = pa.array([blocks["first"][-1].as_py() + b"\0"], pa.binary())
        n_ready = int(_count_below(keys, upper_bound)[0])
        yield _SortedRun(keys[:n_ready], counts[:n_ready])
        keys, counts = keys[n_ready:], counts[n_ready:]
    yield _SortedRun(keys, counts)


def _count_run_phrases(
    chunk: _SortedRun, max_words: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count phrases of each length by grouping consecutive windows that share a prefix."""
    data, _ = from_binary_array(chunk.keys)
    bounds, width = _field_bounds(data), max_words + 1
    fields = to_binary_array(data, bounds)
    field_changed = pc.not_equal(
        fields[width:], fields[: len(fields) - width]
    ).to_numpy(False)
    is_group_start = np.arange(len(chunk.keys)) == 0
    for size in range(width):
        is_group_start[1:] |= field_changed[size::width]
        group_starts = np.flatnonzero(is_group_start)
        counts = np.add.reduceat(chunk.counts, group_starts, dtype=np.int64)
        is_complete = (group_starts != group_starts[0]) & (
            group_starts != group_starts[-1]
        )
        selected = np.flatnonzero((counts >= min_count) | ~is_complete)
        last_fields = group_starts[selected] * width + size
        selected = selected[
            (bounds[last_fields + 1] - bounds[last_fields] > 1) | (size == 0)
        ]
        words = [
            fields.take(group_starts[selected] * width + i) for i in range(size + 1)
        ]
        yield pa.record_batch(
            {
                "key": pc.binary_join_element_wise(*words, b""),
                "size": np.full(len(selected), size, np.int32),
                "count": counts[selected],
                "complete": is_complete[selected],
            }
        )


def _field_bounds(data: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(data == ord(" ")) + 1)
