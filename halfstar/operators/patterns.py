"""Match counts for many regular expressions over many texts, without a cross join.

Each pattern is reduced to clauses of n-grams, and a matching text must contain an n-gram from each
clause. The most selective clause is joined to the texts' n-grams, and the regex is evaluated only
on those candidates. Only patterns with no required substring, such as `.`, run against every text.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import is_valid_pattern, matches_genre
from halfstar.operators import grams
from halfstar.operators.grams import extract_required_grams
from halfstar.operators.skew import Lookup
from halfstar.runtime.parallel import run_concurrently, ship_module_to_executors
from halfstar.runtime.scratch import checkpoint

ship_module_to_executors(grams)


def count_matches(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """For each distinct `pattern`, sum `n` over the rows of (text, n) that contain a match.

    An invalid pattern gets a null count.
    """
    spark = texts.sparkSession
    analyzed_patterns, numbered_texts = run_concurrently(
        spark,
        lambda: checkpoint(analyze_patterns(patterns)),
        lambda: checkpoint(texts.withColumn("number", F.monotonically_increasing_id())),
    )
    text_lookup = Lookup(numbered_texts.select("number", "text"), "number")
    candidates, _ = run_concurrently(
        spark,
        lambda: find_candidate_pairs(analyzed_patterns, numbered_texts),
        lambda: text_lookup.fits_broadcast,
    )
    # A pattern equal to its n-gram has already matched. Only the others need a regex check.
    is_literal = F.col("pattern") == F.col("gram")
    regex_candidates = text_lookup.join(
        candidates.where(~is_literal).drop("gram").distinct(), "inner"
    )
    verified = regex_candidates.where(matches_genre("text", "pattern")).drop("text")
    matches = candidates.where(is_literal).drop("gram").unionByName(verified)
    counts = matches.groupBy("pattern").agg(F.sum("n").alias("n"))
    return analyzed_patterns.join(counts, "pattern", "left").select(
        "pattern", F.when(F.col("valid"), F.zeroifnull("n")).alias("n")
    )


def analyze_patterns(patterns: DataFrame) -> DataFrame:
    """Return each `pattern` with a `valid` flag and its `clauses` from `extract_required_grams`."""

    @F.arrow_udf("ARRAY<ARRAY<STRING>>")
    def extract_clauses(regexes: pa.Array) -> pa.Array:
        clauses = [extract_required_grams(regex or "") for regex in regexes.to_pylist()]
        return pa.array(clauses, pa.list_(pa.list_(pa.string())))

    is_valid = is_valid_pattern("pattern").alias("valid")
    return patterns.select(
        "pattern",
        is_valid,
        extract_clauses(F.make_valid_utf8("pattern")).alias("clauses"),
    )


def find_candidate_pairs(
    analyzed_patterns: DataFrame, numbered_texts: DataFrame
) -> DataFrame:
    """Join each `pattern` to a text's `number` and `n`, once per selected `gram` they share.

    Substrings are extracted in linear time, and only at the lengths of the patterns' n-grams.
    """
    clauses = analyzed_patterns.where("valid").select(
        "pattern", F.posexplode("clauses")
    )
    gram_lookup = Lookup(
        clauses.select("pattern", "pos", F.explode("col").alias("gram")), "gram"
    )
    lengths, has_multiple_clauses = gram_lookup.measure_with(
        F.collect_set(F.length("gram")), F.max("pos") > 0
    )
    gram_arrays = [
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{n}}}))"))
        for n in lengths or [0]
    ]
    substrings = F.explode(F.array_distinct(F.concat(*gram_arrays))).alias("gram")
    text_grams = numbered_texts.select("number", "n", substrings)
    if has_multiple_clauses:
        gram_lookup = gram_lookup.variant(
            checkpoint(_select_rarest_clauses(gram_lookup, text_grams))
        )
    return gram_lookup.join(text_grams, "inner").drop("pos")


def _select_rarest_clauses(gram_lookup: Lookup, text_grams: DataFrame) -> DataFrame:
    """Return the n-grams of each pattern's rarest clause. Texts are counted before the join."""
    distinct_grams = gram_lookup.variant(gram_lookup.rows.select("gram").distinct())
    counts = Lookup.computed(
        distinct_grams.join(text_grams, "left_semi").groupBy("gram").count(), "gram"
    )
    costs = (
        counts.join(gram_lookup.rows)
        .groupBy("pattern", "pos")
        .agg(
            F.zeroifnull(F.sum("count")).alias("cost"),
            F.collect_list("gram").alias("grams"),
        )
    )
    rarest_clauses = costs.groupBy("pattern").agg(
        F.min_by("grams", "cost").alias("grams")
    )
    return rarest_clauses.select("pattern", F.explode("grams").alias("gram"))
