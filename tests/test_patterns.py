import random
import re

import pytest
from pyspark.sql import functions as F

from halfstar.functions.genres import is_valid_pattern
from halfstar.operators.grams import extract_required_grams
from halfstar.operators.patterns import (
    find_candidate_pairs,
    count_matches,
    analyze_patterns,
)
from halfstar.runtime.frames import create_literal_df
from tests.support import collect_sorted

REGEX_FRAGMENTS = r"""
    a a b b A c - ] } é . | | ( ( ) ) (?: (?= (?! (?<= (?> (?i) ? * + +? ?+ {2} {0,1} {0} ^ $
    [ab] [^a] [a-c] [A-a] [a&&b] [a[b]] []a] [--a] \. \- \w \b \1 \x61 \Q \E \Q.a\E \p{L}
""".split()


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        ("Saga", [["Saga"]]),
        ("[Ss]aga.*(7|eight)", [["Saga", "saga"], ["7", "eight"]]),
        ("^colou?r$", [["color", "colour"]]),
        ("(?i)a1", [["A1", "a1"]]),
        (r"\w+ing|pre.+d", [["ing", "pre"]]),
        (r"\Q1+1\E=2", [["1+1=2"]]),
        (r"\d+", [[""]]),
        ("(?x) a b", [[""]]),
    ],
)
def test_extracts_required_grams_from_pattern(pattern, clauses):
    assert extract_required_grams(pattern) == clauses


def test_random_pattern_counts_match_brute_force_jvm_regex(spark):
    rng = random.Random(4)
    patterns = {
        "".join(rng.choices(REGEX_FRAGMENTS, k=rng.randint(1, 6))) for _ in range(8_000)
    }
    texts = {
        "".join(rng.choices("aabbAc.-]}éÉ", k=rng.randint(0, 8))) for _ in range(150)
    }
    patterns_df = create_literal_df(
        spark, [(pattern,) for pattern in patterns], "pattern STRING"
    )
    matching_texts = F.filter(
        F.lit(list(texts)), lambda text: F.regexp_like(text, F.col("pattern"))
    )
    expected_df = patterns_df.select(
        "pattern", F.when(is_valid_pattern("pattern"), F.size(matching_texts))
    )
    texts_df = create_literal_df(
        spark, [(text, 1) for text in texts], "text STRING, n BIGINT"
    )
    assert dict(collect_sorted(count_matches(patterns_df, texts_df))) == dict(
        collect_sorted(expected_df)
    )


def test_candidate_pairs_are_pruned_for_patterns_without_literal_prefix(spark):
    templates = ["[Ss]aga{}", "(?i)SAGA{}", "Farce.*aga{}$", "Epic{0}|saga{0}"]
    patterns = [templates[n % 4].format(n) for n in range(1_000, 2_000)]
    texts = [(f"Farce|{'Ss'[n // 4 % 2]}aga{n}", n, n) for n in range(1_000, 4_000)]
    patterns_df = create_literal_df(
        spark, [(pattern,) for pattern in patterns], "pattern STRING"
    )
    texts_df = create_literal_df(spark, texts, "text STRING, n BIGINT, number BIGINT")
    assert find_candidate_pairs(analyze_patterns(patterns_df), texts_df).count() <= len(
        patterns
    )
    expected = {
        regex.pattern: sum(n for text, n, _ in texts if regex.search(text))
        for regex in map(re.compile, patterns)
    }
    assert (
        dict(collect_sorted(count_matches(patterns_df, texts_df.drop("number"))))
        == expected
    )
