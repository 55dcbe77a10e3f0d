"""Temperature mixing: flatten the sources' token shares, then sample each source's budget by block.

A source with share p gets the weight p ** exponent, normalised. Its documents are hashed into
blocks. Each epoch visits the blocks in a new pseudo-random order, and epochs repeat until the
source's token budget is exhausted. Only the final block is truncated.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import make_text_udf
from halfstar.operators.skew import Lookup
from halfstar.runtime.scratch import checkpoint, stage

BISECTION_STEPS = 50
# Running totals are computed within 2 ** RANGE_BITS hash ranges per epoch, then across the ranges.
RANGE_BITS = 10
ADDED_COLUMNS = ("n_tokens", "weight", "epoch", "block", "position")


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for temperature mixing.

    The exponent is the largest value, up to 1, at which the weights reach `target_entropy`, given
    as a fraction of the entropy of uniform weights. If unset, the target closes `gap_closed` of the
    gap between the corpus entropy and that maximum, so it applies even to nearly balanced sources.
    If a source would need more than `max_epochs` epochs, the exponent is raised until it does not.
    The token budget is `budget_share` times the corpus token count.
    """

    target_entropy: float | None = None
    gap_closed: float = 0.95
    max_epochs: float = 2.0
    budget_share: float = 1.0
    block_tokens: int = 250_000
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "The budget must be positive, and within max_epochs of the corpus."
            )
        if not (0 <= (self.target_entropy or 0) <= 1 and 0 <= self.gap_closed <= 1):
            raise ValueError(
                "The target and the part of the gap to close must be from 0 to 1."
            )
        if self.block_tokens < 1:
            raise ValueError("A block must have room for a token.")


def count_words(text: Column | str) -> Column:
    """Count the words in a text, splitting on ASCII whitespace. A null text counts as 0."""
    return make_text_udf(
        lambda texts: [len(value.split()) for value in texts], "BIGINT"
    )(text)


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled occurrence of a document, with its columns and `ADDED_COLUMNS`.

    `tokens` is a document's token count and defaults to its word count. `position` is the fraction
    of the source's budget consumed before the block; reading in that order interleaves the sources
    by weight. Each source is within half a document of its budget. If all sources are the same
    size, their weights stay equal. `docs` is scanned twice rather than shuffled, so materialize an
    expensive token count as a column first.

    Documents without tokens, such as null or empty texts, are never sampled. Null is treated as a
    separate source. Within a source, rows with the same `doc_id` (or a null one) are sampled
    together. Existing columns in `ADDED_COLUMNS` are overwritten. Empty input gives empty output.
    """
    tokens = count_words("text") if tokens is None else tokens
    keys = ("source", F.xxhash64(F.lit(config.seed), "doc_id").alias("draw"))
    rows = docs.select(
        F.struct("*").alias("doc"), *keys, tokens.cast("long").alias("n_tokens")
    )
    sizes = stage(rows.drop("doc")).where("n_tokens > 0")
    source_budgets = _compute_source_budgets(sizes, config)

    def assign_blocks(df: DataFrame) -> DataFrame:
        with_budgets = source_budgets.join(df, "inner", like=sizes)
        return with_budgets.withColumn("block", F.pmod("draw", "n_blocks"))

    schedule = _build_block_schedule(assign_blocks(sizes), config.seed)
    scheduled_docs = schedule.join(
        assign_blocks(rows), "inner", like=assign_blocks(sizes)
    )
    occurrences = F.filter(
        "turns", lambda entry: (F.col("n_tokens") > 0) & (F.col("draw") <= entry.last)
    )
    mixed = scheduled_docs.select(
        "doc", "n_tokens", "weight", "block", F.inline(occurrences)
    )
    doc = F.col("doc")
    for name in ADDED_COLUMNS:
        doc = doc.withField(name, F.col(name))
    return mixed.select(doc.alias("doc")).select("doc.*")


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, config: MixtureConfig
) -> float:
    """Return the exponent for `config`, given `n_sources[i]` sources of `sizes[i]` tokens each."""
    if len(sizes) < 2:
        return 1.0
    shares = sizes / (sizes @ n_sources)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ n_sources)

    def normalized_entropy(exponent: float) -> float:
        entropy = -(weights(exponent) * np.log(weights(exponent))) @ n_sources
        return entropy / np.log(n_sources.sum())

    def meets_entropy_target(exponent: float) -> bool:
        if config.target_entropy is not None:
            return normalized_entropy(exponent) >= config.target_entropy
        return 1 - normalized_entropy(exponent) <= (1 - config.gap_closed) * (
            1 - normalized_entropy(1.0)
        )

    def within_epoch_limit(exponent: float) -> bool:
        return (
            config.budget_share * (weights(exponent) / shares).max()
            <= config.max_epochs
        )

    return max(
        _bisect_feasible_limit(meets_entropy_target, 0.0, 1.0),
        _bisect_feasible_limit(within_epoch_limit, 1.0, 0.0),
    )


def _bisect_feasible_limit(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value closest to `target` that satisfies a monotone predicate true at `feasible`."""
    if predicate(target):
        return target
    for _ in range(BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _compute_source_budgets(sizes: DataFrame, config: MixtureConfig) -> Lookup:
    totals = checkpoint(
        sizes.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    # Safe to collect: T tokens give fewer than sqrt(2 T) distinct totals, for any number of sources.
    histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    token_counts, n_sources = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = choose_exponent(token_counts, n_sources, config)
    weight = F.try_divide(
        F.pow("source_tokens", exponent), F.lit(token_counts**exponent @ n_sources)
    )
    budget_columns = {
        "weight": weight,
        "budget": F.round(
            weight * (config.budget_share * (token_counts @ n_sources))
        ).cast("long"),
        "n_blocks": F.ceil(F.col("source_tokens") / config.block_tokens),
    }
    return Lookup(totals.withColumns(budget_columns), "source", nulls_match=True)


def _build_block_schedule(doc_blocks: DataFrame, seed: int) -> Lookup:
    """Build each block's schedule, `turns`: the epoch, position and inclusive hash cutoff `last`."""
    blocks = doc_blocks.groupBy("source", "source_tokens", "budget", "block").agg(
        F.sum("n_tokens").alias("size")
    )
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("budget") / F.col("source_tokens")).cast("int")
    )
    schedule = blocks.withColumn("epoch", F.explode(epochs))
    schedule = schedule.withColumn(
        "order", F.xxhash64(F.lit(seed), "source", "epoch", "block")
    )
    tokens_used = F.col("epoch") * F.col("source_tokens") + F.col("before")
    schedule = (
        _add_token_offsets(schedule)
        .withColumn("left", F.col("budget") - tokens_used)
        .where("left > 0")
    )
    schedule = checkpoint(
        schedule.withColumn("position", 1 - F.col("left") / F.col("budget"))
    )

    columns = ("source", "block", "epoch", "position")
    full_blocks = schedule.where("size <= left").select(
        *columns, F.lit(2**63 - 1).alias("last")
    )
    partial_blocks = schedule.where("size > left").select(*columns, "left")
    partial_block_docs = Lookup(
        partial_blocks, "source", "block", nulls_match=True
    ).join(doc_blocks, "inner")
    sizes_by_hash = partial_block_docs.groupBy(*columns, "left", "draw").agg(
        F.sum("n_tokens").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
        - F.col("size") / 2
    )
    within_budget = sizes_by_hash.withColumn("middle", midpoint).where("middle <= left")
    cutoffs = full_blocks.unionByName(
        within_budget.groupBy(*columns).agg(F.max("draw").alias("last"))
    )
    entries = F.collect_list(F.struct("epoch", "position", "last")).alias("turns")
    per_block = cutoffs.groupBy("source", "block").agg(entries)
    return Lookup.computed(per_block, "source", "block", nulls_match=True)


def _add_token_offsets(schedule: DataFrame) -> DataFrame:
    """Add each block's token offset in its epoch, `before`, without sorting a source in one task."""
    keys = ("source", "epoch", "stretch")
    schedule = checkpoint(
        schedule.withColumn("stretch", F.shiftright("order", 64 - RANGE_BITS))
    )

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(window) - F.col("size")

    ranges = schedule.groupBy(*keys).agg(F.sum("size").alias("size"))
    range_offset = exclusive_prefix_sum(
        Window.partitionBy("source", "epoch").orderBy("stretch")
    )
    ranges = ranges.select(*keys, range_offset.alias("start"))
    range_starts = Lookup.computed(ranges, *keys, nulls_match=True)
    local_offset = exclusive_prefix_sum(
        Window.partitionBy(*keys).orderBy("order", "block")
    )
    return range_starts.join(schedule).withColumn(
        "before", F.col("start") + local_offset
    )
