import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.llm import queries
from halfstar.llm.mixing import MixtureConfig, choose_exponent, mix_sources
from tests.llm.corpora import make_docs_df
from tests.support import collect_sorted

SIZES = np.array([10.0, 100, 5_000])
N_SOURCES = np.array([3.0, 2, 1])
SHARES = np.repeat(SIZES, [3, 2, 1]) / (SIZES @ N_SOURCES)


def compute_mixing_weights(config):
    raw_weights = SHARES ** choose_exponent(SIZES, N_SOURCES, config)
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    weights = compute_mixing_weights(
        MixtureConfig(target_entropy=0.8, max_epochs=1_000)
    )
    assert -(weights @ np.log(weights)) == pytest.approx(0.8 * np.log(6))
    weights = compute_mixing_weights(
        MixtureConfig(target_entropy=0.8, max_epochs=4, budget_share=2)
    )
    assert max(2 * weights / SHARES) == pytest.approx(4)
    assert compute_mixing_weights(MixtureConfig(target_entropy=0.01)) == pytest.approx(
        SHARES
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"budget_share": 3},
        {"target_entropy": 2},
        {"gap_closed": -1},
        {"block_tokens": 0},
    ],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)


def test_default_config_reweights_unless_source_sizes_are_equal():
    assert (
        0 < choose_exponent(np.array([99.0, 100, 101]), np.ones(3), MixtureConfig()) < 1
    )
    assert choose_exponent(np.array([100.0]), np.array([3.0]), MixtureConfig()) == 1


def test_query_upsamples_and_downsamples_like_sequential_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_corpus_table(spark, data_dir)
    docs = docs.select("*", F.xxhash64(F.lit(0), "doc_id").alias("draw")).toPandas()
    docs["n"] = [len(text.encode().split()) for text in docs.text]
    sizes = docs.groupby("source").n.sum()
    assert sizes.max() < MixtureConfig().block_tokens
    raw_weights = sizes ** choose_exponent(
        sizes.to_numpy(float), np.ones(len(sizes)), MixtureConfig()
    )

    expected = []
    for source, source_docs in docs[docs.n > 0].sort_values("draw").groupby("source"):
        remaining_tokens = round(sizes.sum() * raw_weights[source] / raw_weights.sum())
        for epoch, doc in (
            (epoch, doc) for epoch in (0, 1) for doc in source_docs.itertuples()
        ):
            if doc.n / 2 > remaining_tokens:
                break
            expected.append((doc.doc_id, epoch))
            remaining_tokens -= doc.n
    assert collect_sorted(
        queries.temperature_mixture(spark, data_dir)["doc_id", "epoch"]
    ) == sorted(expected)
    sampled_ids = pd.Series([doc_id for doc_id, _ in expected])
    assert sampled_ids.duplicated().any() and not docs.doc_id.isin(sampled_ids).all()


def test_fills_source_budgets_with_full_epochs_and_permuted_blocks(
    spark, no_broadcasts
):
    rng = random.Random(1)
    sources = rng.choices(["hot", "warm", None, "rare"], [30, 6, 3, 1], k=2_000)
    rows = [(n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)]
    docs = make_docs_df(spark, rows + [(-1, None, "void"), (-2, " ", "rare")])
    config = MixtureConfig(target_entropy=0.9, max_epochs=10, block_tokens=200)
    mixture = mix_sources(docs, config)
    sampled = mixture.toPandas()
    total_tokens = sum(len(text) // 2 for _, text, _ in rows)

    per_source = sampled.groupby("source", dropna=False)
    weights = per_source.weight.first()
    assert weights.sum() == pytest.approx(1)
    assert -(weights @ np.log(weights)) == pytest.approx(0.9 * np.log(4))
    assert (
        per_source.n_tokens.sum() - weights * total_tokens
    ).abs().max() <= 40 / 2 + 1
    assert (
        sampled.doc_id.min() >= 0 and not sampled.duplicated(["doc_id", "epoch"]).any()
    )

    rare_docs = sampled[sampled.source == "rare"].sort_values("position")
    epochs = [epoch for _, epoch in rare_docs.groupby("epoch")]
    assert [len(epoch) for epoch in epochs[:-1]] == [sources.count("rare")] * (
        len(epochs) - 1
    )
    assert len({tuple(epoch.block.unique()) for epoch in epochs[:-1]}) > 1
    first_half_tokens = (
        sampled[sampled.position < 0.5].groupby("source", dropna=False).n_tokens.sum()
    )
    assert (first_half_tokens / first_half_tokens.sum()).tolist() == pytest.approx(
        weights.tolist(), abs=0.02
    )
    assert collect_sorted(mix_sources(docs.repartition(5), config)) == collect_sorted(
        mixture
    )


def test_duplicate_rows_and_null_ids_are_sampled_together(spark):
    docs = make_docs_df(
        spark, [(1, "a b", "x"), (1, "a b", "x"), (None, "c" * 10**6, "x")]
    )
    mixture = mix_sources(docs, MixtureConfig(budget_share=2), tokens=F.length("text"))
    sampled = mixture.select("doc_id", "epoch", "n_tokens", "score")
    epoch_rows = [(None, 10**6), (1, 3), (1, 3)]
    assert set(collect_sorted(sampled)) == {
        (n, epoch, size, "extra") for n, size in epoch_rows for epoch in (0, 1)
    }
    assert sampled.count() == 6


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_tokens_returns_empty_mixture(spark, rows):
    assert mix_sources(make_docs_df(spark, rows)).collect() == []
