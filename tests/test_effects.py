import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.functions.scores import rmse
from halfstar.models.effects import EFFECTS, fit_effects
from halfstar.models.joint import fit_joint_effects
from halfstar.operators.catalogue import enrich_ratings
from tests.samples import (
    SAMPLE_RATINGS,
    SAMPLE_MOVIES,
    SAMPLE_TEST_RATINGS,
    make_edge_case_tables,
)
from tests.support import collect_sorted, make_movies_df, make_ratings_df, solve_ridge

# For each regularization strength: the movie, user and genre effects in key order,
# the test predictions, and the RMSE after adding each effect.
EXPECTED_BY_LAMBDA = {
    0: (
        [[1 / 2, -1, -1 / 2, 3 / 2], [5 / 6, -1 / 4, -2 / 3], [2 / 3, 1 / 36, -3 / 16]],
        [13 / 2, 41 / 16, 79 / 48],
        [0.645497, 0.806513, 1.185000],
    ),
    2: (
        [
            [3 / 10, -1 / 2, -1 / 4, 1 / 2],
            [0.39, -0.2, -0.21],
            [121 / 300, 31 / 250, -187 / 600],
        ],
        [719 / 150, 1643 / 600, 1487 / 600],
        [0.924211, 0.748042, 0.608728],
    ),
}


def fit_sample_model(spark, lam):
    return fit_effects(
        make_ratings_df(spark, SAMPLE_RATINGS),
        make_movies_df(spark, SAMPLE_MOVIES),
        lam,
    )


@pytest.mark.parametrize("lam", EXPECTED_BY_LAMBDA)
def test_effects_predictions_and_rmse_match_hand_calculated_values(spark, lam):
    expected_effects, expected_predictions, expected_rmses = EXPECTED_BY_LAMBDA[lam]
    model = fit_sample_model(spark, lam)
    test_df = make_ratings_df(spark, SAMPLE_TEST_RATINGS)
    assert (model.mu, model.n) == (3.5, 8)
    assert [row[-1] for row in collect_sorted(model.predict(test_df))] == pytest.approx(
        expected_predictions
    )
    for effect, expected_values, expected_rmse in zip(
        EFFECTS, expected_effects, expected_rmses
    ):
        assert [row[1] for row in collect_sorted(model.table(effect))] == pytest.approx(
            expected_values
        )
        scored_df = model.up_to(effect).score(test_df)
        assert scored_df.agg(rmse(F.col("residual"))).first()[0] == pytest.approx(
            expected_rmse, abs=1e-6
        )


def test_accepts_already_enriched_ratings(spark):
    movies_df = make_movies_df(spark, SAMPLE_MOVIES)
    train_df, test_df = (
        enrich_ratings(make_ratings_df(spark, rows), movies_df)
        for rows in (SAMPLE_RATINGS, SAMPLE_TEST_RATINGS)
    )
    predictions_df = fit_effects(train_df, movies_df, 2).predict(test_df)
    assert [row[-1] for row in collect_sorted(predictions_df)] == pytest.approx(
        EXPECTED_BY_LAMBDA[2][1]
    )


def test_rejects_negative_regularization(spark):
    with pytest.raises(ValueError):
        fit_sample_model(spark, -1)


def test_joint_effects_converge_to_near_optimal_loss(spark):
    tables = make_edge_case_tables()
    model = fit_joint_effects(
        make_ratings_df(spark, tables["ratings"]),
        make_movies_df(spark, tables["movies"]),
    )
    effects = {
        str((row.effect, row.effect_key)): row.b
        for row in model.listing(False).collect()
    }

    genres_by_movie = {movie: genres for movie, _, genres in tables["movies"]}
    effect_keys = [
        [
            ("movie", str(movie)),
            ("user", str(user)),
            ("genres", genres_by_movie.get(movie)),
        ]
        for user, movie, *_ in tables["ratings"]
    ]
    design = pd.DataFrame(
        [dict.fromkeys(map(str, row), 1.0) for row in effect_keys]
    ).fillna(0)
    target = pd.Series([row[2] - model.mu for row in tables["ratings"]])
    assert set(effects) == set(design)

    def ridge_loss(weights):
        return ((target - design @ weights) ** 2).sum() + 2 * (weights**2).sum()

    fitted_weights = pd.Series(effects)[design.columns]
    coordinate_updates = (
        design.T @ (target - design @ fitted_weights) - 2 * fitted_weights
    ) / (design.sum() + 2)
    assert coordinate_updates.abs().max() <= 0.005
    assert ridge_loss(fitted_weights) <= 1.005 * ridge_loss(
        solve_ridge(design, target, 2)
    )
