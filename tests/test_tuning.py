import re
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.functions.scores import rmse
from halfstar.models import effects, resampling, sweep, trial_arrays
from halfstar.models.effects import EFFECTS, fit_effects
from halfstar.models.tuning import (
    LAMBDA_GRID,
    Score,
    select_best_lambda,
    compare_models,
    build_lambda_grid,
    refine_lambda,
    sweep_movie_user,
    sweep_movie_user_genre,
    tune_lambda,
)
from halfstar.runtime.frames import create_literal_df
from halfstar.sources.tables import read_tables
from tests.samples import (
    SAMPLE_RATINGS,
    SAMPLE_MOVIES,
    SAMPLE_TEST_RATINGS,
    make_edge_case_tables,
)
from tests.support import (
    assert_same_table,
    collect_sorted,
    counted_jobs,
    make_movies_df,
    get_physical_plan,
    make_ratings_df,
    root_mean_square,
    session_settings,
)


@pytest.fixture
def small(spark):
    train = make_ratings_df(spark, SAMPLE_RATINGS)
    test = make_ratings_df(spark, SAMPLE_TEST_RATINGS)
    return train, test, make_movies_df(spark, SAMPLE_MOVIES)


def test_lambda_grid_includes_both_endpoints():
    assert LAMBDA_GRID == tuple(i / 4 for i in range(41))
    assert build_lambda_grid(0, 0.3, 0.1) == (0, 0.1, 0.2, 0.3)
    with pytest.raises(ValueError):
        build_lambda_grid(step=0)


def test_select_best_lambda_prefers_smallest_on_tie_and_ignores_null_scores():
    assert select_best_lambda(
        [Score(0, None), Score(2, 0.5), Score(1, 0.5), Score(3, 0.6)]
    ) == (1, 0.5)
    assert select_best_lambda([Score(0, None)]) == (None, None)


def test_sweep_matches_separate_fits(small):
    train, test, movies = small
    curves = compare_models(*small, lambdas=[0.5]).curves
    for index, lam in enumerate([0, 0.5]):
        model = fit_effects(train, movies, lam)
        for effect in EFFECTS:
            expected_rmse = (
                model.up_to(effect).score(test).agg(rmse(F.col("residual"))).first()[0]
            )
            assert curves[effect][index] == pytest.approx((lam, expected_rmse))


def test_sweep_supports_single_lambda(small):
    assert collect_sorted(sweep_movie_user(*small[:2], [2])) == [
        (2, pytest.approx(0.748042), True)
    ]


def test_job_count_does_not_scale_with_grid_size(spark, data_root):
    tables = read_tables(
        spark, str(data_root / "sf0.001"), "ratings", "probe_ratings", "movies"
    )

    def count_tuning_jobs(lambdas):
        with counted_jobs(spark) as jobs:
            tune_lambda(*tables, lambdas)
        return len(jobs)

    assert 0 < count_tuning_jobs(LAMBDA_GRID) <= count_tuning_jobs([1, 2]) + 1


@pytest.mark.parametrize("limit", ["10MB", "-1"], ids=["broadcast", "salted"])
def test_sweep_shuffles_ratings_by_user_once(spark, data_root, limit):
    tables = read_tables(
        spark, str(data_root / "sf0.01"), "ratings", "probe_ratings", "movies"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        curve = sweep_movie_user_genre(*tables, [1, 2])
        assert len(curve.collect()) == 2
    final_plan = get_physical_plan(curve).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(user_id", final_plan)) == 1


def test_plan_size_is_independent_of_grid_resolution(small):
    coarse, fine = (
        sweep_movie_user_genre(*small, build_lambda_grid(step=1 / n)) for n in (4, 40)
    )

    def get_plan_size(curve):
        plan = get_physical_plan(curve)
        return plan.count("\n"), len(re.findall(r"#\d+", plan))

    assert get_plan_size(coarse) == get_plan_size(fine)
    assert [row[1] for row in collect_sorted(fine)[::10]] == pytest.approx(
        [row[1] for row in collect_sorted(coarse)]
    )


def test_sweep_results_are_independent_of_batch_size_and_hot_keys(spark, monkeypatch):
    tables = make_edge_case_tables()
    train, test = (
        make_ratings_df(spark, tables[name]) for name in ("ratings", "probe_ratings")
    )

    def collect_holdout_errors(is_hot_key):
        monkeypatch.setattr(sweep, "hot_key_test", lambda *_: is_hot_key)
        movies = make_movies_df(spark, tables["movies"])
        return sweep.compute_holdout_errors(train, test, movies, [0, 1.5]).toArrow()

    expected = collect_holdout_errors(None)
    monkeypatch.setattr(trial_arrays, "ROWS_AT_ONCE", 50)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    ):
        assert_same_table(
            collect_holdout_errors(F.col("user_id").isin(2, 3, 900)), expected
        )


def test_refine_lambda_reuses_movie_totals_across_sweeps(small, monkeypatch):
    monkeypatch.setattr(
        effects, "movie_totals", totals_spy := Mock(wraps=effects.movie_totals)
    )
    refine_lambda(*small, [1, 2], precision=0.5)
    assert totals_spy.call_count == 1


def test_multi_pass_backtest_matches_single_pass(spark, monkeypatch):
    tables = make_edge_case_tables()
    inputs = make_ratings_df(spark, tables["ratings"]), make_movies_df(
        spark, tables["movies"]
    )
    single_pass_result = resampling.yearly_backtest(*inputs).toArrow()
    monkeypatch.setattr(resampling, "YEARS_PER_PASS", 2)
    assert single_pass_result.num_rows > 2
    assert_same_table(resampling.yearly_backtest(*inputs).toArrow(), single_pass_result)


def test_backtest_does_not_drop_timestamped_ratings(spark, small):
    rows = [(1, 10, 3.0, 0), (1, 10, 4.0, 1_500_000_000_000_000), (1, 10, 5.0, None)]
    backtest_df = resampling.yearly_backtest(make_ratings_df(spark, rows), small[2])
    assert collect_sorted(backtest_df) == [(47_535_077, 1, 1, 1.0)]
    with pytest.raises(ValueError, match="must be in seconds"):
        resampling.yearly_backtest(
            make_ratings_df(spark, [*rows, (1, 10, 3.0, 10**18)]), small[2]
        )


@pytest.mark.parametrize("copies", [1, 20, 300])
def test_bootstrap_interval_matches_normal_approximation(spark, copies):
    residuals = np.random.default_rng(1).normal(size=6_000 // copies)
    rows = [
        (user, 1, 3.0, residual) for user, residual in enumerate(residuals.tolist())
    ] * copies
    scored_df = create_literal_df(
        spark, rows, "user_id LONG, movie_id LONG, rating DOUBLE, residual DOUBLE"
    )
    expected_rmse = root_mean_square(residuals)
    standard_error = np.std(residuals**2) / (2 * expected_rmse * len(rows) ** 0.5)

    interval = resampling.bootstrap_rmse_interval(scored_df).first()
    assert interval[:2] == (len(rows), pytest.approx(expected_rmse))
    expected_bounds = (
        expected_rmse - 1.96 * standard_error,
        expected_rmse + 1.96 * standard_error,
    )
    assert interval[2:] == pytest.approx(expected_bounds, abs=standard_error / 2)
    repartitioned_interval = resampling.bootstrap_rmse_interval(
        scored_df.repartition(3)
    ).first()
    assert tuple(repartitioned_interval) == pytest.approx(tuple(interval), rel=1e-12)


def test_bootstrap_returns_null_interval_for_empty_input(spark):
    empty_df = make_ratings_df(spark, []).withColumn("residual", F.col("rating"))
    assert collect_sorted(resampling.bootstrap_rmse_interval(empty_df)) == [
        (0, None, None, None)
    ]
