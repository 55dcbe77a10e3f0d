"""Substring deduplication: remove word sequences that also occur in an earlier document.

Each shard has its own FM-index. Searching every shard for every document would be quadratic, so
the data is partitioned by content:

1. A window's anchor is its minimizer: the short n-gram with the lowest hash. Identical windows
   share an anchor, as do most adjacent windows, which are shuffled together as one passage.
2. Passages are partitioned by anchor, and skipped if no other text has that anchor.
3. Each shard indexes its passages and queries the index with them. The matching statistics give
   the longest match with an earlier document ending at each position. Matches of at least one
   window are emitted as intervals.

A hot anchor, shared by very many texts, would skew its shard. Its windows are shuffled individually
and deduplicated in rounds, salted by subgroup (the `heat` column). The first round compares windows
within a block. Unmatched windows continue to later rounds, whose subgroups cover progressively more
blocks. This keeps shard size independent of the number of documents that share a passage.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.batches import Texts, as_bytes, lists, slice_batches
from halfstar.llm.blocks import KeyFrequencies, TextBlocks, fingerprint
from halfstar.llm.fmindex import FMIndex
from halfstar.llm.words import Words, mix64, concat_ranges, run_starts
from halfstar.operators.skew import Lookup
from halfstar.runtime.scratch import stage

WINDOW_SIZE = 13
ANCHOR_WORDS = 5
WINDOWS_PER_PASSAGE = 19
HOT_ANCHOR_THRESHOLD = 1_000
# For hot anchor detection, this many repeats of an anchor within a text count as one extra text.
REPEATS_PER_TEXT = 32
SHARD_BYTES = 3 << 20
# The `heat` value for unsalted passages, which are fully searched in a single round.
NO_SUBGROUP = -1

# `starts` holds the word offsets at which the passage occurs in its text.
PASSAGES_SCHEMA = """
    route INT, heat INT, block INT, slot INT, doc_id BIGINT, starts ARRAY<INT>, text BINARY
"""
SEARCH_RESULT_SCHEMA = f"{PASSAGES_SCHEMA}, start INT, end INT"
CLEANED_SCHEMA = """
    fingerprint BINARY, first_id BIGINT, n_words BIGINT, n_removed BIGINT,
    removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, text BINARY
"""


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_SIZE,
    render: Callable[[Column], Column] = lambda text: text,
    crowded: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, `removed` intervals and cleaned `text` for each row.

    A word is removed if it is part of `window` consecutive words that also occur in a document with
    a smaller ID. Intervals are zero-based word offsets with exclusive ends. `text` is the remaining
    words joined by single spaces; `render` can transform it (e.g. to a digest) before it is staged.
    `crowded` is the hot anchor threshold and the maximum number of texts per subgroup. It does not
    affect the result.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other,
    and duplicate rows get the same result. Rows with a null ID neither lose words nor cause
    removals. Other columns are ignored. Empty input gives an empty result.
    """
    if window < 1 or crowded < 2:
        raise ValueError("A window needs a word, and a heat two texts.")
    has_id = F.col("doc_id").isNotNull().cast("string").cast("binary")
    blocks = TextBlocks.of(docs, F.concat(fingerprint(), has_id))
    route = partial(_route_passages, window, crowded)
    passages = blocks.with_frequencies(
        partial(_extract_weighted_anchors, window), route, PASSAGES_SCHEMA
    )

    null_interval = dict.fromkeys(("start", "end"), F.lit(None).cast("int"))
    results = _run_search_round(passages.withColumns(null_interval), window)
    max_subgroup = blocks.n_blocks - 1
    while max_subgroup:
        results = _run_search_round(
            results.withColumn("heat", F.expr(f"int(heat DIV {crowded})")), window
        )
        max_subgroup //= crowded
    intervals = results.where("text IS NULL").selectExpr(
        "bigint(block)", "slot", "start", "end"
    )

    cleaned = blocks.with_notes(intervals, _remove_matched_intervals, CLEANED_SCHEMA)
    cleaned = stage(cleaned.withColumn("text", render(F.col("text").cast("string"))))
    joined = Lookup(cleaned, "fingerprint").join(blocks.members)

    # Only the first of each set of exact duplicates was searched. The rest match it in every window.
    is_duplicate = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= window)
    overrides = {
        "n_removed": F.col("n_words"),
        "removed": F.expr("array(struct(0L AS start, n_words AS end))"),
        "text": render(F.lit("")),
    }
    columns = {
        name: F.when(is_duplicate, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return joined.withColumns(columns).select("doc_id", "n_words", *columns)


def _split_into_passages(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word index, window count and anchor hash of each passage."""
    starts = words.window_starts(window)
    anchor_size = min(ANCHOR_WORDS, window)
    hashes = words.rolling_hashes(anchor_size)
    min_hashes = hashes[: max(0, len(words.starts) - window + 1)].copy()
    for offset in range(1, window - anchor_size + 1):
        np.minimum(
            min_hashes, hashes[offset : offset + len(min_hashes)], out=min_hashes
        )
    anchors = min_hashes[starts]
    runs = run_starts(words.per_text(starts, anchors))
    index_in_run = concat_ranges(np.zeros_like(runs), np.diff(runs, append=len(starts)))
    splits = np.flatnonzero(index_in_run % WINDOWS_PER_PASSAGE == 0)
    # Rehash, because the minimum of several hashes is not uniformly distributed.
    return starts[splits], np.diff(splits, append=len(starts)), mix64(anchors[splits])


def _extract_weighted_anchors(window: int, texts: Texts) -> np.ndarray:
    words = Words(texts)
    starts, _, anchors = _split_into_passages(words, window)
    distinct = np.unique_all(words.per_text(starts, anchors))
    return np.repeat(anchors[distinct.indices], 1 + distinct.counts // REPEATS_PER_TEXT)


def _route_passages(
    window: int, crowded: int, texts: pa.Table, frequencies: KeyFrequencies
) -> Iterator[dict]:
    for batch in slice_batches([texts.filter(texts["doc_id"].is_valid())]):
        words = Words(as_bytes(batch["text"]))
        starts, n_windows, anchors = _split_into_passages(words, window)
        n_texts = frequencies.of(anchors)

        unsalted = np.flatnonzero((n_texts > 1) & (n_texts <= crowded))
        lengths = n_windows[unsalted] + window - 1
        rows = _build_passage_rows(
            batch, words, starts[unsalted], np.arange(len(unsalted)), lengths
        )
        subgroups = np.full(len(unsalted), NO_SUBGROUP)
        yield {**rows, "route": anchors[unsalted].astype(np.int32), "heat": subgroups}

        hot_starts = concat_ranges(
            starts[n_texts > crowded], n_windows[n_texts > crowded]
        )
        hashes = words.rolling_hashes(window)[hot_starts]
        dedup_keys = words.per_text(hot_starts, hashes)
        order = np.argsort(dedup_keys)
        runs = run_starts(dedup_keys[order])
        rows = _build_passage_rows(batch, words, hot_starts[order], runs, window)
        yield {
            **rows,
            "route": hashes[order[runs]].astype(np.int32),
            "heat": rows["block"],
        }


def _build_passage_rows(
    texts: pa.Table,
    words: Words,
    positions: np.ndarray,
    runs: np.ndarray,
    lengths: np.ndarray | int,
) -> dict:
    """Build one row per run of `positions`. A run lists a passage's occurrences within one text."""
    first_positions = positions[runs]
    starts = positions - words.bounds[words.owners[positions]]
    rows = {
        name: texts[name].take(words.owners[first_positions])
        for name in ("block", "slot", "doc_id")
    }
    rows["starts"] = lists(
        starts.astype(np.int32), np.diff(runs, append=len(positions))
    )
    return {**rows, "text": words.passages(first_positions, lengths)}


def _run_search_round(df: DataFrame, window: int) -> DataFrame:
    """Replace passages with their matched intervals, keeping passages needed in the next round.

    Interval rows have a null `text` and pass through later rounds. This keeps the whole search in
    one query, so it reads the blocks' texts from a single shuffle.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SEARCH_RESULT_SCHEMA))

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _split_into_shards(batches):
            shard = table.filter(table["text"].is_valid())
            results = [table.filter(table["text"].is_null())]
            if shard.num_rows:
                results += _search_shard(shard, window)
            combined = pa.concat_tables(results, promote_options="default")
            yield from combined.cast(arrow_schema).to_batches()

    partitioned = df.repartition("route", "heat").sortWithinPartitions("route", "heat")
    return partitioned.mapInArrow(search_shards, SEARCH_RESULT_SCHEMA)


def _search_shard(shard: pa.Table, window: int) -> list[pa.Table]:
    """Return matched intervals for every passage occurrence, and the unmatched salted passages."""
    rows, starts, ends = _find_matched_intervals(shard, window)
    occurrences = shard["starts"].take(rows).combine_chunks()
    offsets = occurrences.flatten().to_numpy()
    parent_indices = occurrences.value_parent_indices().to_numpy()
    intervals = {
        name: shard[name].take(rows[parent_indices]) for name in ("block", "slot")
    }
    intervals |= {"route": intervals["block"], "heat": intervals["slot"]}
    for name, relative_offsets in [("start", starts), ("end", ends)]:
        intervals[name] = pa.array(
            offsets + relative_offsets[parent_indices], pa.int32()
        )
    needs_next_round = shard["heat"].to_numpy() != NO_SUBGROUP
    needs_next_round[rows] = False
    return [pa.table(intervals), shard.filter(needs_next_round)]


def _split_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split sorted rows into tables of about `SHARD_BYTES`, keeping each subgroup together."""
    buffer, n_bytes = [], 0
    for batch in slice_batches(batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        group_keys = (
            batch["route"].to_numpy().astype(np.int64) * 2**32
            + batch["heat"].to_numpy()
        )
        if n_bytes >= SHARD_BYTES and (split_index := run_starts(group_keys)[-1]):
            yield pa.Table.from_batches([*buffer[:-1], batch[:split_index]])
            buffer, n_bytes = [batch[split_index:]], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_matched_intervals(
    shard: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and passage-relative start and end of each match of `window` or more words."""
    words = Words(as_bytes(shard["text"]))
    doc_ids = shard["doc_id"].to_numpy()
    index = FMIndex(words.hashes, words.counts, doc_ids)
    starts, ends = words.bounds[:-1], words.bounds[1:]
    suffix_lengths = index.matching_statistics(words.hashes, starts, ends, doc_ids)

    # The suffix match often covers the whole passage. Only search the windows it does not cover.
    n_remaining = words.counts - np.maximum(suffix_lengths, window)
    rows = np.repeat(np.arange(len(starts)), n_remaining)
    remaining_ends = concat_ranges(starts + window, n_remaining)
    remaining_lengths = index.matching_statistics(
        words.hashes, starts[rows], remaining_ends, doc_ids[rows]
    )

    lengths = np.r_[suffix_lengths, remaining_lengths]
    is_match = lengths >= window
    rows = np.r_[np.arange(len(starts)), rows][is_match]
    ends = np.r_[ends, remaining_ends][is_match] - starts[rows]
    return rows, ends - lengths[is_match], ends


def _remove_matched_intervals(texts: pa.Table, intervals: pa.Table) -> Iterator[dict]:
    intervals = intervals.sort_by("slot")
    slots, starts, ends = (
        intervals[name].to_numpy() for name in ("slot", "start", "end")
    )
    bounds = np.searchsorted(slots, np.arange(texts.num_rows + 1)).tolist()
    rows = [
        _remove_word_intervals(text.split(), starts[lo:hi], ends[lo:hi])
        for text, (lo, hi) in zip(as_bytes(texts["text"]), pairwise(bounds))
    ]
    columns = dict(
        zip(("n_words", "n_removed", "removed", "text"), map(list, zip(*rows)))
    )
    yield {"fingerprint": texts["fingerprint"], "first_id": texts["doc_id"], **columns}


def _remove_word_intervals(
    words: list[bytes], starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Return the word count, removed word count, merged intervals and remaining text."""
    if not len(starts):
        return len(words), 0, [], b" ".join(words)
    size = len(words) + 1
    is_removed = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )
    bounds = np.flatnonzero(np.diff(is_removed, prepend=False)).tolist()
    cleaned_text = b" ".join(compress(words, (~is_removed).tolist()))
    return (
        len(words),
        int(is_removed.sum()),
        list(zip(bounds[0::2], bounds[1::2])),
        cleaned_text,
    )
