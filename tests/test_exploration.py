import re

import pytest

from halfstar.operators.bitmaps import count_distinct_ids, build_id_bitmaps
from halfstar.operators.histograms import compute_histogram
from halfstar.operators.patterns import count_matches
from halfstar.queries import diagnosing, exploring
from halfstar.reports.exploration import count_ratings_by_year
from halfstar.runtime.frames import create_literal_df
from tests.support import collect_sorted, get_physical_plan, session_settings

VALUES_SCHEMA = "series STRING, value DOUBLE, n BIGINT"


def test_histogram_is_right_closed_and_includes_empty_bins(spark):
    values_df = create_literal_df(
        spark, [("x", value, 1) for value in (0, 1, 1.5, 3, 8)], VALUES_SCHEMA
    )
    edges = [-1, 1, 3, 5, 7, 9]
    counts = [2, 2, 0, 0, 1]
    expected = [
        ("x", i, edges[i], edges[i + 1], count) for i, count in enumerate(counts)
    ]
    assert collect_sorted(compute_histogram(values_df, "series", 5)) == expected


def test_constant_series_has_one_bin(spark):
    values_df = create_literal_df(spark, [("x", 7, 2), ("x", 7, 3)], VALUES_SCHEMA)
    assert collect_sorted(
        compute_histogram(values_df, "series", 20, logarithmic=True)
    ) == [("x", 0, 7, 7, 5)]


@pytest.mark.parametrize(("undated", "peak"), [(5, 1990), (6, None)])
def test_peak_year_ties_break_by_earliest_year_nulls_last(spark, undated, peak):
    rows = [("None", undated), ("B (1995)", 5), ("A (1990)", 5), ("C (1980)", 4)]
    years_df = count_ratings_by_year(
        create_literal_df(spark, rows, "title STRING, n BIGINT")
    )
    assert collect_sorted(years_df.where("is_peak").select("year_released")) == [
        (peak,)
    ]


def test_bitmap_distinct_counts_are_exact_for_64_bit_ids(spark):
    ids = [
        -(2**63),
        -(2**63) + 63,
        -65,
        -64,
        -1,
        0,
        0,
        31,
        32,
        63,
        64,
        2**40,
        2**63 - 1,
        None,
    ]
    ids_df = create_literal_df(
        spark, [(value, 7) for value in ids], "wide BIGINT, narrow INT"
    )
    assert collect_sorted(count_distinct_ids(ids_df, ids_df.columns)) == [(12, 1)]
    assert collect_sorted(count_distinct_ids(ids_df.limit(0), ids_df.columns)) == [
        (0, 0)
    ]


@pytest.mark.parametrize(("step", "n_words"), [(1, 100), (8, 800), (10**12, 6_400)])
def test_dense_ids_share_bitmap_rows_and_sparse_ids_do_not(spark, step, n_words):
    assert (
        build_id_bitmaps(spark.range(0, 6_400 * step, step), ["id"]).count() == n_words
    )


def test_anchored_match_counts_equal_brute_force(spark):
    texts = [
        "",
        "x" * 30 + "y",
        *"Saga Space-Saga|Saga Sga Saaga Expo Exp saga 𝒳y".split(),
    ]
    valid = [
        "",
        "x" * 30,
        "x" * 31,
        *"Saga Never 𝒳 𝒳?y Sa?ga Sa*ga Sa+ga Sa{0,2}ga".split(),
    ]
    valid += r"Exp. (Exp) ^Saga a$ [Ss]aga (?i)SAGA \w- Expo|Sga".split()
    valid += [
        "x" * 32 + "?y",
        *"(Exp)? (Exp)*o (E)xp ((Sa)ga) .aga (Never){0}S".split(),
    ]
    invalid = ["(Saga", "*", "[a", "Saga\\"]
    weighted_texts = [(text, 2**i) for i, text in enumerate(texts)]
    expected = {
        pattern: sum(n for text, n in weighted_texts if re.search(pattern, text))
        for pattern in valid
    }
    counts_df = count_matches(
        create_literal_df(
            spark, [(pattern,) for pattern in valid + invalid], "pattern STRING"
        ),
        create_literal_df(spark, weighted_texts, "text STRING, n BIGINT"),
    )
    assert dict(collect_sorted(counts_df)) == expected | dict.fromkeys(invalid)


def test_genre_counts_prune_unused_columns(spark, data_root):
    plan = get_physical_plan(
        exploring.ratings_per_genre(spark, str(data_root / "sf0.001"))
    )
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert read_schemas == {"movie_id:bigint", "movie_id:bigint,genres:string"}


def test_long_token_list_is_matched_without_truncation(spark):
    tokens = [f"{'g' * (n % 25)}{n}" + "." * (n % 100 == 0) for n in range(3_000)]
    texts = [("|".join(tokens), 1), (tokens[-1], 2)]
    counts_df = count_matches(
        create_literal_df(spark, [(token,) for token in tokens], "pattern STRING"),
        create_literal_df(spark, texts, "text STRING, n BIGINT"),
    )
    expected = {
        token: sum(n for text, n in texts if re.search(token, text)) for token in tokens
    }
    assert dict(collect_sorted(counts_df)) == expected


@pytest.mark.parametrize(
    "query",
    [
        exploring.top_movies,
        exploring.preview_ratings,
        diagnosing.best_and_worst_movies,
        diagnosing.largest_residuals,
    ],
)
def test_top_n_queries_semi_join_large_catalogue_before_exchange(
    spark, data_root, query
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        result_df = query(spark, str(data_root / "sf0.01"))
        assert result_df.collect()
    plan_above_scan = get_physical_plan(result_df).partition("title:string")[0]
    assert re.findall("Exchange|BroadcastHashJoin.*LeftSemi", plan_above_scan)[
        -1
    ].endswith("LeftSemi")
