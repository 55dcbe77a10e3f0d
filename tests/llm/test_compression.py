import base64
import math
import random
from collections import Counter
from itertools import pairwise

import zstandard

from halfstar.llm.compression import CompressionThresholds, evaluate_compression_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    numbered,
    prose,
    split_words,
)
from tests.support import collect_sorted, sort_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_indices = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), not 50 <= len(
        words
    ) >= 2 * len(repeat_indices)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_indices),
        base_failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    unique_words = [f"w{n}" for n in range(25)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\n \na\r\n<#>",
        prose(rng, 49),
        prose(rng, 250_000),
    ]
    texts += [" ".join(unique_words + ["z"] * n_repeats) for n_repeats in (25, 26)]
    rows = numbered(texts) + [(None, texts[-2]), (5, "twice"), (5, "twice")]
    result = evaluate_compression_quality(make_docs_df(spark, rows))
    assert collect_sorted(result.select("doc_id", *COUNT_COLUMNS)) == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert result.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_rejects_repetitive_and_incompressible_documents_and_chunks(spark):
    rng = random.Random(2)

    def make_noise(n_words):
        return " ".join(
            base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
        )

    # No word trigram repeats, so only the compression ratio can detect the repetition.
    template = " ".join(
        f"https://example.com/catalogue/items/page-{n}" for n in range(200)
    )
    expected_verdicts = {
        **{prose(rng, n_words): "prose" for n_words in (60, 200, 1_000, 30_000)},
        template: "repetitive",
        make_noise(100): "incompressible",
        f"{prose(rng, 2_000)} {template}": "repetitive",
        f"{prose(rng, 2_000)} {make_noise(250)}": "incompressible",
    }
    rows = (
        evaluate_compression_quality(
            make_docs_df(spark, list(enumerate(expected_verdicts)))
        )
        .sort("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.verdict, row.kept) for row in rows] == [
        (False, verdict, verdict == "prose") for verdict in expected_verdicts.values()
    ]
    for row, text in list(zip(rows, expected_verdicts))[-2:]:
        min_ratio, max_ratio = CompressionThresholds().band(len(text.encode()))
        assert min_ratio < row.ratio < max_ratio


def plain_kept(text):
    thresholds = CompressionThresholds()
    data = text.encode()
    compressor = zstandard.ZstdCompressor(thresholds.level, write_content_size=False)

    def classify_ratio(chunk):
        """Return -1, 0 or 1 for a compression ratio below, within or above the accepted range."""
        lower, upper = next(
            pair for pair in pairwise(thresholds.limits) if len(chunk) <= pair[1][0]
        )
        weight = math.log(len(chunk) / lower[0], upper[0] / lower[0])
        min_ratio, max_ratio = (
            a + weight * (b - a) for a, b in zip(lower[1:], upper[1:])
        )
        ratio = len(compressor.compress(chunk)) / len(chunk)
        return (ratio > max_ratio) - (ratio < min_ratio)

    chunk_size = thresholds.chunk_bytes
    labels = [
        classify_ratio(data[: start + chunk_size][-chunk_size:])
        for start in range(0, len(data), chunk_size)
    ]
    chunks_pass = (
        max(labels.count(-1), labels.count(1)) / len(labels)
        <= thresholds.max_bad_chunks
    )
    return not reference_counts(text)[-1] and classify_ratio(data) == 0 and chunks_pass


def test_kept_flag_matches_reference_across_noise_levels(spark):
    rng = random.Random(3)
    noise_generators = [
        lambda n: f"https://example.com/page-{n}",
        lambda _: rng.randbytes(20).hex(),
    ]
    noise_generators.append(lambda _: base64.b85encode(rng.randbytes(24)).decode())
    texts = [
        " ".join([prose(rng, n_words), *map(make_token, range(n_noise_tokens))])
        for n_words in (30, 60, 400, 2_000)
        for n_noise_tokens in (0, 5, 20, 60, 150, 400)
        for make_token in noise_generators
    ]
    result = evaluate_compression_quality(make_docs_df(spark, list(enumerate(texts))))
    assert collect_sorted(result.select("doc_id", "kept")) == list(
        enumerate(map(plain_kept, texts))
    )
    assert 10 < sum(map(plain_kept, texts)) < len(texts) - 20


def test_empty_input_returns_no_rows(spark):
    assert evaluate_compression_quality(make_docs_df(spark, [])).collect() == []
