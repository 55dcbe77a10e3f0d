import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import collocations, phrase_counts
from halfstar.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    top_collocations,
)
from halfstar.runtime.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import collect_sorted, get_physical_plan, session_settings, sort_rows

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
CONFLICTING_COLUMNS = (
    "key size count range heads first phrase a n score rank heat place offset".split()
)
# Words that sort before a space, are prefixes of others, or differ only in non-ASCII characters.
WORDS = [
    "a",
    "A",
    "ab",
    "a\x01",
    "\x00",
    "b",
    "é",
    "É",
    "\uffff",
    "𝒳",
    "a\u00a0b",
    "c-d",
]
SEPARATORS = [" "] * 12 + [
    "  ",
    "\t",
    ". ",
    ",",
    "\n",
    "\v",
    "\f",
    "\r",
    ";",
    ":",
    "!?",
]


def reference_collocations(rows, config, k=2000):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + config.max_words, len(words)) + 1):
                    counts[lang, tuple(words[start:end])] += 1
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), phrase_count in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end == len(words), end)
        if 100 * phrase_count
        >= config.absorbing_percent * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count, splits = counts[lang, words], range(1, len(words))
        split_counts = [
            (counts[lang, words[:i]], counts[lang, words[i:]]) for i in splits
        ]
        left, right = min(split_counts, key=lambda pair: 2_000_000 * count // sum(pair))
        score = 2_000_000 * count // (left + right)
        scored.append(
            (lang, " ".join(words), count, left, right, counts[lang, ()], score)
        )
    scored.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    return sort_rows(
        (lang, rank, *row[1:])
        for lang, group in groupby(scored, lambda row: row[0])
        for rank, row in zip(range(1, k + 1), group)
    )


def make_docs_df(spark, rows):
    docs = create_literal_df(spark, rows, "lang STRING, text STRING")
    return docs.selectExpr(
        "NULL AS doc_id", "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def mine_top_collocations(docs, config, k=2000):
    return top_collocations(mine_collocations(docs, config), k).select(*COLUMNS)


def make_edge_case_rows():
    rng = random.Random(1)

    def make_text():
        return "".join(rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(150))

    rows = [
        (rng.choice([None, "und", "", "e n", "e", "中"]), make_text())
        for _ in range(120)
    ]
    fixed_rows = [
        ("en", "Salt and Pepper mill. and pepper, x x x x x x"),
        ("en", "y" * 70_000 + " z"),
    ]
    return rows + [("en", text) for text in EDGE_CASE_TEXTS] + fixed_rows * 4


def test_collocations_match_brute_force_reference(spark):
    rows = make_edge_case_rows()
    config = CollocationConfig(min_count=3)
    result = mine_top_collocations(make_docs_df(spark, rows), config)
    actual = collect_sorted(result)
    assert actual == reference_collocations(rows, config)
    phrases = {row[2] for row in actual if row[0] == "en"}
    assert {
        "salt and pepper mill",
        "and pepper",
    } <= phrases and "salt and" not in phrases
    assert "HashJoin" not in get_physical_plan(result)


def test_matches_reference_with_many_partitions_small_batches_and_small_k(
    spark, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "MERGE_BYTES", 90)
    rows = make_edge_case_rows()
    config = CollocationConfig(max_words=5, min_count=2, absorbing_percent=40)
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with session_settings(spark, settings):
        assert collect_sorted(
            mine_top_collocations(make_docs_df(spark, rows), config, 60)
        ) == reference_collocations(rows, config, 60)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", " .\n")]], ids=["no rows", "no words"]
)
def test_empty_input_returns_no_collocations(spark, rows):
    assert (
        collect_sorted(
            mine_top_collocations(make_docs_df(spark, rows), CollocationConfig())
        )
        == []
    )


def test_ngrams_of_skewed_word_are_spread_across_range_partitions(spark):
    rows = [
        ("656E ", " ".join(f"the w{row}x{n}" for n in range(200))) for row in range(50)
    ]
    docs = create_literal_df(spark, rows, "lang STRING, text STRING")
    phrase_counts.ship_package(spark)
    boundaries = phrase_counts._sample_range_boundaries(
        docs, sum(len(text) for _, text in rows), 10, 4
    )
    run = phrase_counts._build_sorted_run(
        docs.toArrow().combine_chunks().to_batches()[0], 4
    )
    end_offsets = phrase_counts._count_below(run.keys, pa.array(boundaries))
    assert np.diff([0, *end_offsets, len(run.keys)]).max() < len(run.keys) / 4


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count, base_count = 2**61 + 1, 2**62
    schema = (
        "key STRING, size INT, count BIGINT, heads ARRAY<BIGINT>, tails ARRAY<BIGINT>"
    )
    rows = [
        (
            "41 x y z ",
            3,
            count,
            [base_count + 9, base_count + 1, base_count + 3],
            [base_count + 9, base_count, base_count],
        )
    ]
    score = 2_000_000 * count // (2 * base_count + 1)
    assert collect_sorted(
        collocations._score_candidates(create_literal_df(spark, rows, schema))
    ) == [("A", "x y z", count, base_count + 9, score, 1, base_count + 1, base_count)]


@pytest.mark.parametrize(
    "settings", [{"max_words": 1}, {"min_count": 0}, {"absorbing_percent": 0}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        CollocationConfig(**settings)
