import numpy as np
import pandas as pd
import pytest

from halfstar.queries import estimating
from halfstar.queries.exploring_sql import RATING_GENRE_ROWS
from halfstar.queries.fitting_sql import RESIDUAL_TERMS
from halfstar.reports import sketches
from halfstar.sources.tables import read_tables
from tests.samples import make_edge_case_tables
from tests.support import (
    collect_sorted,
    make_movies_df,
    make_ratings_df,
    run_sql,
    write_data_folder,
)


@pytest.fixture(scope="module", params=["odd", "large"])
def data_dir(request, spark, data_root, tmp_path_factory):
    """Provide one dataset small enough for exact sketches and one exceeding every sketch's capacity."""
    if request.param == "large":
        return str(data_root / "sf0.1")
    return write_data_folder(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


def assert_rank_within_half_a_point(values, percentile, estimate):
    assert np.abs(values - estimate).min() < 1e-9
    assert 100 * np.mean(values < estimate - 1e-9) <= percentile + 0.5
    assert 100 * np.mean(values <= estimate + 1e-9) >= percentile - 0.5


def test_genre_audience_approximates_exact_distinct_counts(spark, data_dir):
    count_exprs = (
        "count(DISTINCT user_id) AS n_user, count(DISTINCT movie_id) AS n_movie"
    )
    exact_counts = run_sql(
        data_dir,
        f"""SELECT 'genre' AS scope, genre, {count_exprs} FROM ({RATING_GENRE_ROWS})
            WHERE genre IS NOT NULL GROUP BY ALL
            UNION ALL SELECT 'all', NULL, {count_exprs} FROM ratings""",
    )
    expected = {
        (row["scope"], row["genre"]): pytest.approx(
            (row["n_user"], row["n_movie"]), rel=0.03
        )
        for row in exact_counts.to_pylist()
    }
    estimates = collect_sorted(estimating.approx_genre_audience(spark, data_dir))
    assert {row[:2]: row[2:] for row in estimates} == expected

    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    ratings_with_duplicates = ratings.where("rating = 2").union(ratings)
    assert (
        collect_sorted(sketches.genre_audience(ratings_with_duplicates, movies))
        == estimates
    )


def test_genre_audience_is_zero_for_empty_input(spark):
    audience_df = sketches.genre_audience(
        make_ratings_df(spark, []), make_movies_df(spark, [])
    )
    assert collect_sorted(audience_df) == [("all", None, 0, 0)]


def test_activity_quantiles_have_a_small_rank_error(spark, data_dir):
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet")
    quantiles = collect_sorted(estimating.approx_activity_quantiles(spark, data_dir))
    assert len(quantiles) == 12
    for entity, percentile, estimate in quantiles:
        assert_rank_within_half_a_point(
            ratings[f"{entity}_id"].value_counts(), percentile, estimate
        )


def test_residual_quantiles_have_a_small_rank_error(spark, data_dir):
    residuals = run_sql(data_dir, RESIDUAL_TERMS)["residual"].to_numpy()
    quantiles = collect_sorted(estimating.approx_residual_quantiles(spark, data_dir))
    assert [percentile for percentile, _ in quantiles] == [1, 5, 25, 50, 75, 95, 99]
    for percentile, estimate in quantiles:
        assert_rank_within_half_a_point(residuals, percentile, estimate)


def test_quantiles_are_null_for_empty_input(spark):
    empty_df = spark.range(0).selectExpr("double(id) AS residual")
    assert collect_sorted(sketches.estimate_residual_quantiles(empty_df, [5, 95])) == [
        (5, None),
        (95, None),
    ]


def test_finds_all_heavy_hitters_within_count_tolerance(spark, data_dir):
    counts = pd.read_parquet(f"{data_dir}/ratings.parquet").movie_id.value_counts()
    total = counts.sum()
    heavy_hitters = collect_sorted(estimating.approx_heavy_movies(spark, data_dir))
    assert set(counts[counts >= 0.005 * total].index) <= {
        row[0] for row in heavy_hitters
    }
    for movie, estimate, n_total in heavy_hitters:
        assert n_total == total
        assert counts[movie] >= 0.004 * total
        assert abs(estimate - counts[movie]) <= 0.001 * total
