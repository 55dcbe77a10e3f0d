"""Detect benchmark items in training text, allowing word substitutions, insertions and deletions.

Rare word n-grams from the items serve as seeds. Some are gapped so that a few survive dense edits.
Each corpus passage containing a seed is joined to that seed's items. Candidates are pruned with a
score upper bound, and the rest are aligned with the passage in batches using Smith-Waterman. Case
and punctuation are ignored.

An n-gram's rarity is estimated from the corpus counts of its words, not from its own count.
Otherwise a widely leaked item would lose its seeds. The number of items sharing a seed is also
ignored, because a reading passage is part of every question about it.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    Texts,
    as_bytes,
    aggregate_corpus_counters,
    lists,
    slice_batches,
    make_text_udf,
)
from halfstar.llm.blocks import fingerprint, stage_summary
from halfstar.llm.screens import Screen, build_text_prefilter
from halfstar.llm.words import (
    HASH_MULTIPLIERS,
    Words,
    lengths_to_bounds,
    find_sorted_indices,
    mix64,
    normalize_words,
    concat_ranges,
    run_starts,
)
from halfstar.operators.skew import Lookup
from halfstar.runtime.scratch import stage

MATCH, MISMATCH, GAP = 2, -1, -1
# Word counts are bucketed by hash in a 2 MB table.
WORD_COUNTERS = 1 << 18
# Minimum fraction of an item's n-grams kept as seeds (at least one), even if its words are common.
RAREST_SHARE = 0.25
BYTES_PER_WORD = 6
# Candidate items are batched so that a passage is shuffled once per this many items.
ITEMS_PER_ROW = 256
CELLS_AT_ONCE = 1 << 15
# Items in the same length band share passages. Each successive band holds items 4x as long.
FIRST_BAND_WORDS = 128

SeedShape = tuple[int, ...]

ITEMS = "item_words ARRAY<BIGINT>, exempt ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
PASSAGES = "fingerprint BINARY, band INT, offset BIGINT, words ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
ALIGNED = "fingerprint BINARY, item BIGINT, score BIGINT, start BIGINT, end BIGINT"


@dataclass(frozen=True)
class ContaminationConfig:
    """Seed selection settings and match thresholds.

    A seed is an n-gram with words at the offsets of one of the `seed_shapes`, expected to occur by
    chance at most once in 2 ** `seed_bits` positions. It matches the same words in any of the
    shapes, so it tolerates substitutions, insertions and deletions.

    A match must score as much as a verbatim copy of a `similarity` fraction of the item. That
    threshold is clamped between `min_words` and `ample_words` words and capped at the item length.

    `templates` are benchmark boilerplate, such as instructions. If an item contains one verbatim,
    those words are excluded from its length and score, and a match may omit them.
    """

    seed_shapes: tuple[SeedShape, ...] = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
    seed_bits: float = 30.0
    similarity: float = 0.5
    min_words: int = 8
    ample_words: int = 13
    templates: tuple[str, ...] = ()

    def required_score(self, item_length: Column) -> Column:
        """Return the minimum alignment score for an item of this length to count as a match."""
        words = F.greatest(item_length * self.similarity, F.lit(self.min_words))
        return MATCH * F.least(words, F.lit(self.ample_words), item_length)


@dataclass(frozen=True)
class ContaminationResult:
    """`texts` maps each contaminated text's `fingerprint` to its `matches`, best first.

    `unseeded` holds the `item_id` of each item that is too short to search for.
    """

    texts: Lookup
    unseeded: DataFrame

    def report(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated` and `matches` for each searched document.

        Each match has `similarity`, `score`, `item_id`, and `start` and `end` word offsets.
        """
        doc_fingerprints = stage(
            docs.select("doc_id", fingerprint().alias("fingerprint"))
        )
        matches = F.coalesce("matches", F.array()).alias("matches")
        contaminated = F.col("matches").isNotNull().alias("contaminated")
        return self.texts.join(doc_fingerprints).select("doc_id", contaminated, matches)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated rows from the searched documents. Only prefilter hits are shuffled."""
        is_candidate = build_text_prefilter(self.texts.rows)
        candidates = (
            docs.where(is_candidate)
            .select(F.struct("*"), fingerprint())
            .toDF("doc", "fingerprint")
        )
        contaminated = Lookup(self.texts.rows.select("fingerprint"), "fingerprint")
        false_positives = contaminated.join(stage(candidates), "anti").select("doc.*")
        return docs.where(~is_candidate).union(false_positives)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationConfig = ContaminationConfig(),
) -> ContaminationResult:
    """Search the full text of every document for benchmark items (`item_id`, `text`).

    Null or empty texts are clean, and an item with fewer words than a seed matches nothing.
    Duplicate documents get the same matches, duplicate items are matched once, and ids may be null.
    If an item has tied alignments in a text, the first is used. Other columns are ignored.
    """
    counts = aggregate_corpus_counters(docs, WORD_COUNTERS, _count_words)
    materialize = partial(stage_summary, BYTES_PER_WORD * int(counts.sum()))
    items = materialize(_build_item_seeds(benchmark, counts + 1, criteria))
    length = F.size("item_words")
    band = F.ceil(F.log(4.0, F.greatest(length / FIRST_BAND_WORDS, F.lit(1)))).cast(
        "int"
    )
    banded_seed = F.explode(F.transform("seeds", lambda seed: seed.bitwiseXOR(band)))
    seeds = Lookup(materialize(items.select("item", banded_seed.alias("seed"))), "seed")

    # Beyond this distance from a seed, an alignment's gap penalties outweigh its match scores.
    radius = F.max(length) * (1 + MATCH // -GAP)
    radius_by_band = dict(
        items.where(F.size("seeds") > 0).groupBy(band).agg(radius).collect()
    )
    screen = Screen.of(seeds.rows.select("seed"))
    find_passages = partial(
        _find_candidate_passages, criteria.seed_shapes, radius_by_band, screen
    )
    passages = docs.select(fingerprint().alias("fingerprint"), "text").mapInArrow(
        find_passages, PASSAGES
    )
    passages = materialize(passages.distinct())

    passage_keys = ("fingerprint", "band", "offset")
    hits = passages.select(*passage_keys, F.explode("seeds").alias("seed"))
    pairs = materialize(
        seeds.join(hits, "inner").select(*passage_keys, "item").distinct()
    )
    min_score = criteria.required_score(F.size("item_words") - F.size("exempt")).alias(
        "required"
    )
    item_features = F.struct("item", "item_words", "exempt", min_score).alias("wording")
    pairs = Lookup(items.select("item", item_features), "item").join(pairs)
    batch_id = F.floor(
        F.row_number().over(Window.partitionBy(*passage_keys).orderBy("item"))
        / ITEMS_PER_ROW
    )
    item_batches = pairs.withColumn("row", batch_id).groupBy(*passage_keys, "row")
    item_batches = materialize(
        item_batches.agg(F.collect_list("wording").alias("items"))
    )
    item_batches = Lookup(passages.drop("seeds"), *passage_keys).join(item_batches)
    alignments = materialize(item_batches.mapInArrow(_align_passages, ALIGNED))
    texts = Lookup(materialize(_aggregate_matches(alignments, items)), "fingerprint")
    return ContaminationResult(
        texts, items.where(F.size("seeds") == 0).select("item_id")
    )


def align(
    item: np.ndarray, passage: np.ndarray, exempt: Sequence[int] = ()
) -> tuple[int, int, int]:
    """Return the score of the best local alignment, and its start and end in the passage.

    Item words at the `exempt` positions score nothing and incur no gap penalty when omitted.
    """
    is_scored = ~np.isin(np.arange(len(item)), exempt)
    return tuple(align_all(item[None], is_scored[None], passage)[:, 0].tolist())


def align_all(items: np.ndarray, counts: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Return the `align` scores, starts and ends for each item row. `counts` marks scored words.

    Each cell packs its score in the high 32 bits and its path's start column in the low 32. A run
    of gaps is a cumulative maximum, so one DP row for all items takes a few vectorized operations.
    """
    columns = np.tile(np.arange(len(passage) + 1), (len(items), 1))
    cumulative_gaps = (GAP << 32) * columns
    row, best = columns, columns
    match_scores, gap_scores = (
        counts.T[..., None] * (score << 32) for score in (MATCH, GAP)
    )
    for words, match_score, gap_score in zip(
        items.T[..., None], match_scores, gap_scores
    ):
        word_scores = np.where(passage == words, match_score, MISMATCH << 32)
        next_row = np.maximum(columns, row + gap_score)
        np.maximum(next_row[:, 1:], row[:, :-1] + word_scores, out=next_row[:, 1:])
        row = (
            np.maximum.accumulate(next_row - cumulative_gaps, axis=1) + cumulative_gaps
        )
        best = np.maximum(best, row)
    ends = np.argmax(best >> 32, axis=1)
    cells = best[np.arange(len(items)), ends]
    return np.stack([cells >> 32, cells & 0xFFFFFFFF, ends])


def item_score_upper_bounds(
    words: np.ndarray, counts: np.ndarray, bounds: np.ndarray, passage: np.ndarray
) -> np.ndarray:
    """Return an alignment score upper bound for each concatenated item, delimited by `bounds`.

    A word missing from the passage costs a mismatch or a gap. If two adjacent item words are never
    adjacent in the passage, one goes unmatched or a gap separates them. The bound is the maximum
    subarray sum of these scores.
    """
    in_passage = np.isin(words, passage)
    word_scores = np.where(in_passage, MATCH, max(MISMATCH, GAP)) * counts
    bigram_missing = ~np.isin(_hash_bigrams(words), _hash_bigrams(passage))
    deltas = word_scores + GAP * np.append(
        False, bigram_missing & (word_scores[:-1] > 0) & (word_scores[1:] > 0)
    )
    # A large penalty at the start of each item stops subarrays from crossing item boundaries.
    deltas[bounds[:-1]] -= (MATCH + 1) * len(words)
    totals = np.cumsum(deltas)
    return np.maximum.reduceat(
        totals - np.minimum.accumulate(totals - word_scores), bounds[:-1]
    ).clip(0)


def passage_score_upper_bounds(
    items: np.ndarray, counts: np.ndarray, passage: np.ndarray
) -> np.ndarray:
    """Compute the `item_score_upper_bounds` bound along the passage, for each `align_all` row.

    A long passage contains most of an item's common words, but they are close together only in a
    true match. This bound is therefore much tighter, and costs about as much as a few DP rows.
    """

    def isin_per_item(
        item_indices: np.ndarray, values: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        distinct, inverse = np.unique(targets, return_inverse=True)
        table = np.zeros((len(items), len(distinct) + 1), bool)
        table[item_indices, find_sorted_indices(distinct, values)] = True
        return table.take(inverse, axis=1)

    # Unscored words can be omitted without penalty, so the words around them count as adjacent.
    item_indices = np.nonzero(counts)[0]
    words = items[counts]
    same_item = item_indices[1:] == item_indices[:-1]
    bigram_missing = ~isin_per_item(
        item_indices[1:][same_item],
        _hash_bigrams(words)[same_item],
        _hash_bigrams(passage),
    )
    is_match = isin_per_item(item_indices, words, passage)
    is_exempt = isin_per_item(np.nonzero(~counts)[0], items[~counts], passage)
    word_scores = np.where(is_match, MATCH, max(MISMATCH, GAP) * ~is_exempt)
    deltas = word_scores.copy()
    deltas[:, 1:] += GAP * (bigram_missing & is_match[:, :-1] & is_match[:, 1:])
    totals = np.cumsum(deltas, axis=1)
    return (totals - np.minimum.accumulate(totals - word_scores, axis=1)).max(
        axis=1, initial=0
    )


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return words[:-1].astype(np.uint64) * HASH_MULTIPLIERS[1] + words[1:].astype(
        np.uint64
    )


def _hash_ngrams(words: Words, shape: SeedShape) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram of a shape. The hash ignores gaps."""
    hashes = np.zeros(max(0, len(words.starts) - shape[-1]), np.uint64)
    for offset in shape:
        hashes *= HASH_MULTIPLIERS[1]
        hashes += words.hashes[offset : offset + len(hashes)]
    starts = words.window_starts(shape[-1] + 1)
    return starts, mix64(hashes)[starts].view(np.int64)


def _build_item_seeds(
    benchmark: DataFrame, counts: np.ndarray, criteria: ContaminationConfig
) -> DataFrame:
    """Return distinct items, keyed by the `item` hash, with `item_words`, `exempt` and `seeds`."""
    rarities = benchmark.sparkSession.sparkContext.broadcast(
        np.log2(counts.sum() / counts)
    )
    features_udf = make_text_udf(
        partial(_extract_item_features, criteria, rarities), ITEMS
    )
    items = benchmark.select("item_id", "text").distinct()
    item_hash = F.xxhash64("item_id", "text").alias("item")
    features = items.select(item_hash, "item_id", features_udf("text").alias("found"))
    return features.select("item", "item_id", "found.*")


def _count_words(counters: np.ndarray, texts: Texts) -> None:
    np.add.at(
        counters, normalize_words(texts).hashes.view(np.int64) & (WORD_COUNTERS - 1), 1
    )


def _extract_item_features(
    criteria: ContaminationConfig, rarities: Broadcast, texts: Texts
) -> list[tuple]:
    """Return the word hashes, template word positions and distinct seeds of each item."""
    templates = [
        normalize_words([template.encode()]) for template in criteria.templates
    ]
    rows = []
    for text in texts:
        words = normalize_words([text])
        hashes = words.hashes.view(np.int64)
        exempt = _template_positions(words, templates)
        seeds, word_bits = [], rarities.value[hashes & (WORD_COUNTERS - 1)]
        for shape in criteria.seed_shapes:
            starts, ngrams = _hash_ngrams(words, shape)
            # Seeds overlap a template only if the item has no n-gram entirely outside one.
            n_scored = sum(~np.isin(starts + offset, exempt) for offset in shape)
            eligible = n_scored == n_scored.max(initial=1)
            bits = sum(word_bits[starts[eligible] + offset] for offset in shape)
            rarity_cutoff = np.quantile(bits, 1 - RAREST_SHARE) if len(bits) else 0
            seeds.append(
                ngrams[eligible][bits >= min(criteria.seed_bits, rarity_cutoff)]
            )
        rows.append((hashes, exempt, np.unique(np.concatenate(seeds))))
    return rows


def _template_positions(item: Words, templates: list[Words]) -> np.ndarray:
    covered = np.zeros(len(item.hashes), bool)
    for template in templates:
        if size := len(template.hashes):
            starts, window_hashes = item.windows(size)
            for start in starts[window_hashes == template.rolling_hashes(size)[0]]:
                covered[start : start + size] = True
    return np.flatnonzero(covered)


def _find_candidate_passages(
    shapes: Sequence[SeedShape],
    reaches: Mapping[int, int],
    screen: Screen,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield likely seeds with surrounding words, bucketed by each band's radius in `reaches`."""
    for batch in slice_batches(batches):
        words = normalize_words(as_bytes(batch["text"]))
        hits_by_band = {band: [] for band in reaches}
        for ngram_starts, ngrams in (_hash_ngrams(words, shape) for shape in shapes):
            for band, band_hits in hits_by_band.items():
                is_candidate = screen.admits(ngrams ^ band)
                band_hits.append(
                    [ngram_starts[is_candidate], ngrams[is_candidate] ^ band]
                )

        for band, radius in reaches.items():
            positions, ngrams = np.concatenate(hits_by_band[band], axis=1)
            hit_order = np.argsort(positions, kind="stable")
            positions, doc_indices = (
                positions[hit_order],
                words.owners[positions[hit_order]],
            )
            bucket_starts = run_starts(
                positions - (positions - words.bounds[doc_indices]) % radius
            )
            n_hits = np.diff(bucket_starts, append=len(hit_order))
            doc_indices = doc_indices[bucket_starts]
            starts = np.maximum(
                positions[bucket_starts] - radius, words.bounds[doc_indices]
            )
            ends = np.minimum(
                positions[bucket_starts + n_hits - 1] + radius,
                words.bounds[doc_indices + 1],
            )
            passage_words = words.hashes[concat_ranges(starts, ends - starts)].view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "fingerprint": batch["fingerprint"].take(doc_indices),
                    "band": np.full(len(doc_indices), band, np.int32),
                    "offset": starts - words.bounds[doc_indices],
                    "words": lists(passage_words, ends - starts),
                    "seeds": lists(ngrams[hit_order], n_hits),
                }
            )


def _align_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["items"], batch["words"])
        matches_by_row = [
            _copies(items.values, words.values.to_numpy()) for items, words in rows
        ]
        row_indices = np.repeat(
            np.arange(len(matches_by_row)),
            [matches.shape[1] for matches in matches_by_row],
        )
        items, scores, starts, ends = np.concatenate(matches_by_row, axis=1)
        offsets = batch["offset"].to_numpy()[row_indices]
        keys = {"fingerprint": batch["fingerprint"].take(row_indices), "item": items}
        yield pa.record_batch(
            {**keys, "score": scores, "start": offsets + starts, "end": offsets + ends}
        )


def _copies(items: pa.StructArray, passage: np.ndarray) -> np.ndarray:
    """Return the items, scores, starts and ends of the alignments that meet the required score."""
    words = items.field("item_words").flatten().to_numpy()
    sizes = items.field("item_words").value_lengths().to_numpy()
    bounds = lengths_to_bounds(sizes)
    exempt = items.field("exempt")
    is_scored = np.ones(len(words), bool)
    is_scored[
        np.repeat(bounds[:-1], exempt.value_lengths()) + exempt.flatten().to_numpy()
    ] = False
    min_scores = items.field("required").to_numpy()
    candidates = np.flatnonzero(
        item_score_upper_bounds(words, is_scored, bounds, passage) >= min_scores
    )

    matches = [np.zeros((4, 0), np.int64)]
    sorted_candidates = candidates[np.argsort(sizes[candidates])]
    for batch in map(
        np.array, batched(sorted_candidates, CELLS_AT_ONCE // len(passage) + 1)
    ):
        # Pad shorter items with unscored words.
        positions = bounds[batch, None] + np.arange(sizes[batch].max())
        in_item = positions < bounds[1:][batch, None]
        positions = np.minimum(positions, len(words) - 1)
        rows = words[positions]
        score_mask = is_scored[positions] & in_item
        if (
            may_match := passage_score_upper_bounds(rows, score_mask, passage)
            >= min_scores[batch]
        ).any():
            alignments = align_all(rows[may_match], score_mask[may_match], passage)
            results = np.vstack(
                [items.field("item").to_numpy()[batch[may_match]], alignments]
            )
            matches.append(results[:, alignments[0] >= min_scores[batch[may_match]]])
    return np.concatenate(matches, axis=1)


def _aggregate_matches(alignments: DataFrame, items: DataFrame) -> DataFrame:
    size = (F.size("item_words") - F.size("exempt")).alias("size")
    sizes = Lookup(items.select("item", "item_id", size), "item")
    joined = sizes.join(alignments)
    similarity = (F.col("score") / (MATCH * F.col("size"))).alias("similarity")
    match = F.struct(similarity, "score", "item_id", "start", "end").alias("match")
    sort_key = F.struct(-similarity, "item_id", "start", match)
    best_matches = joined.groupBy("fingerprint", "item").agg(
        F.min(sort_key).alias("ranked")
    )
    matches = F.sort_array(F.collect_list("ranked")).match.alias("matches")
    return best_matches.groupBy("fingerprint").agg(matches)
