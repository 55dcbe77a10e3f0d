"""Tune the regularization strength and compare the additive models on a holdout set.

Only holdout ratings whose user and movie appear in the training set are scored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scores import rmse, rmse_from_totals
from halfstar.models.effects import (
    EFFECTS,
    GENRES,
    MOVIE,
    USER,
    Effect,
    MovieTotals,
    global_mean,
)
from halfstar.models.sweep import (
    Trial,
    compute_holdout_errors,
    compute_movie_model_errors,
    compute_user_model_errors,
)
from halfstar.operators.matching import filter_known_keys
from halfstar.operators.ranking import flag_lowest
from halfstar.runtime.frames import create_literal_df

# Model labels for result tables. Each model is keyed by the last effect it adds.
MEAN_METHOD = "Average of Rating"
METHODS = {
    MOVIE: "Movie Effect Model",
    USER: "Movie Effect and User Effect Model",
    GENRES: "Movie Effect and User Effect and Genres Effect Model",
}
TUNED_METHODS = {effect: f"Regularized {method}" for effect, method in METHODS.items()}
FINAL_METHOD = "Final RMSE"


def build_lambda_grid(
    start: float = 0.0, stop: float = 10.0, step: float = 0.25
) -> tuple[float, ...]:
    """Return evenly spaced lambda values from `start` to `stop`, inclusive."""
    if step <= 0 or not 0 <= start <= stop:
        raise ValueError("A grid needs 0 <= start <= stop and a positive step.")
    n_steps = int(round((stop - start) / step, 9))
    return tuple(round(float(start + index * step), 12) for index in range(n_steps + 1))


LAMBDA_GRID = build_lambda_grid()


class Score(NamedTuple):
    """A lambda value and its RMSE."""

    lam: float | None
    rmse: float | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the score as a single-row DataFrame."""
        return create_literal_df(spark, [self], "lam DOUBLE, rmse DOUBLE")


def select_best_lambda(curve: Sequence[Score]) -> Score:
    """Return the score with the lowest RMSE, breaking ties by the smallest `lam`.

    Returns `Score(None, None)` if no point has an RMSE.
    """
    valid_points = [point for point in curve if point.rmse is not None]
    return min(
        valid_points,
        key=lambda point: (point.rmse, point.lam),
        default=Score(None, None),
    )


def evaluate_mean_model(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Evaluate the baseline that always predicts the mean training rating: (mu, n_test, rmse)."""
    mu = F.lit(global_mean(train).first().mu).cast("double")
    return filter_known_keys(holdout, train).agg(
        mu.alias("mu"),
        F.count("*").alias("n_test"),
        rmse(F.col("rating") - mu).alias("rmse"),
    )


def sweep_movie(
    train: DataFrame, holdout: DataFrame, lambdas: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Return the tuning curve (lam, rmse, is_best) for the model with only a movie effect."""
    errors = compute_movie_model_errors(
        train, filter_known_keys(holdout, train), lambdas
    )
    return build_error_curve(errors, "sse_movie")


def sweep_movie_user(
    train: DataFrame, holdout: DataFrame, lambdas: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Return the tuning curve (lam, rmse, is_best) for the model with movie and user effects."""
    errors = compute_user_model_errors(
        train, holdout, [Trial(lam, lam) for lam in lambdas]
    )
    return build_error_curve(errors, "sse_user")


def sweep_movie_user_genre(
    train: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Return the tuning curve (lam, rmse, is_best) for the model with all three effects."""
    return build_error_curve(
        compute_holdout_errors(train, holdout, movies, lambdas), "sse_genres"
    )


def search_separate_lambdas(
    train: DataFrame,
    holdout: DataFrame,
    lambdas: Sequence[float] = build_lambda_grid(step=1),
) -> DataFrame:
    """Return the movie and user model's RMSE for every pair of movie and user lambdas."""
    trials = [Trial(lam_i, lam_u) for lam_i, lam_u in product(lambdas, repeat=2)]
    errors = compute_user_model_errors(train, holdout, trials)
    return build_error_curve(
        errors.withColumnRenamed("lam", "lam_i"), "sse_user", ["lam_i", "lam_u"]
    )


def tune_lambda(
    train: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    lambdas: Sequence[float] = LAMBDA_GRID,
    totals: MovieTotals | None = None,
) -> Score:
    """Return the best lambda and its RMSE for the model with all three effects."""
    errors = compute_holdout_errors(train, holdout, movies, lambdas, totals)
    return select_best_lambda(_collect_curves(errors, "sse_genres")[0])


def refine_lambda(
    train: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    lambdas: Sequence[float] = LAMBDA_GRID,
    precision: float = 0.01,
) -> DataFrame:
    """Return the best grid point and the best point after a finer sweep between its neighbours."""
    totals = MovieTotals.of(train, movies)
    coarse = fine = tune_lambda(train, holdout, movies, lambdas, totals)
    if coarse.lam is not None:
        lower = max((lam for lam in lambdas if lam < coarse.lam), default=coarse.lam)
        upper = min((lam for lam in lambdas if lam > coarse.lam), default=coarse.lam)
        if fine_grid := [
            lam
            for lam in build_lambda_grid(lower, upper, precision)
            if lam not in lambdas
        ]:
            fine = select_best_lambda(
                [coarse, tune_lambda(train, holdout, movies, fine_grid, totals)]
            )
    schema = "grid_lam DOUBLE, grid_rmse DOUBLE, lam DOUBLE, rmse DOUBLE"
    return create_literal_df(train.sparkSession, [(*coarse, *fine)], schema)


def build_error_curve(
    errors: DataFrame, sse_col: str, param_cols: Sequence[str] = ("lam",)
) -> DataFrame:
    """Convert a sum of squared errors (SSE) column to `rmse` and flag the best hyperparameters."""
    rmse_expr = rmse_from_totals(sse_col, "n_test").alias("rmse")
    return flag_best(errors.select(*param_cols, rmse_expr), param_cols)


def flag_best(curve: DataFrame, param_cols: Sequence[str]) -> DataFrame:
    """Add `is_best` for the lowest non-null `rmse`, breaking ties by ascending `param_cols`."""
    return flag_lowest(
        curve, F.when(F.isnotnull("rmse"), F.struct("rmse", *param_cols)), "is_best"
    )


@dataclass(frozen=True)
class ModelComparison:
    """The holdout RMSE of the mean baseline, and a tuning curve for each effect added in turn."""

    spark: SparkSession
    mean_rmse: float | None
    curves: dict[Effect, list[Score]]

    def plain(self, effect: Effect) -> Score:
        """Return a model's unregularized score."""
        return self.curves[effect][0]

    def best(self, effect: Effect) -> Score:
        """Return a model's score at its best lambda."""
        return select_best_lambda(self.curves[effect])

    def tuning_curves(self) -> DataFrame:
        """Return all tuning curves: (method, lam, rmse, is_best)."""
        rows = [
            (TUNED_METHODS[effect], *point, point == self.best(effect))
            for effect, curve in self.curves.items()
            for point in curve
        ]
        schema = "method STRING, lam DOUBLE, rmse DOUBLE, is_best BOOLEAN"
        return create_literal_df(self.spark, rows, schema)

    def tuned_models(self) -> DataFrame:
        """Return the best point on each tuning curve: (method, lam, rmse)."""
        rows = [(TUNED_METHODS[effect], *self.best(effect)) for effect in EFFECTS]
        return create_literal_df(
            self.spark, rows, "method STRING, lam DOUBLE, rmse DOUBLE"
        )

    def gains(self) -> DataFrame:
        """Return the percentage RMSE reduction from adding each effect, and then regularization."""
        additions = [*(effect.name for effect in EFFECTS), "shrinkage"]
        unregularized_rmses = [self.plain(effect).rmse for effect in EFFECTS]
        rmses = [self.mean_rmse, *unregularized_rmses, self.best(GENRES).rmse]
        rows = [
            (
                addition,
                before,
                after,
                100 * (before - after) / before if before else None,
            )
            for addition, (before, after) in zip(additions, pairwise(rmses))
        ]
        schema = (
            "addition STRING, rmse_before DOUBLE, rmse_after DOUBLE, gain_pct DOUBLE"
        )
        return create_literal_df(self.spark, rows, schema)

    def leaderboard(self, final_score: Score) -> DataFrame:
        """List the baseline, unregularized and tuned scores, then the final validation score."""
        rows = [
            (MEAN_METHOD, None, self.mean_rmse),
            *((METHODS[effect], *self.plain(effect)) for effect in EFFECTS),
            *((TUNED_METHODS[effect], *self.best(effect)) for effect in EFFECTS),
            (FINAL_METHOD, *final_score),
        ]
        numbered_rows = [(step, *row) for step, row in enumerate(rows, 1)]
        return create_literal_df(
            self.spark,
            numbered_rows,
            "step INT, method STRING, lam DOUBLE, rmse DOUBLE",
        )


def compare_models(
    train: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    lambdas: Sequence[float] = LAMBDA_GRID,
    totals: MovieTotals | None = None,
) -> ModelComparison:
    """Score all models at every lambda, always including 0 for the unregularized model."""
    errors = compute_holdout_errors(
        train, holdout, movies, sorted({0.0, *lambdas}), totals
    )
    mean_curve, *curves = _collect_curves(
        errors, "sse_mean", *(f"sse_{effect.name}" for effect in EFFECTS)
    )
    return ModelComparison(
        train.sparkSession, mean_curve[0].rmse, dict(zip(EFFECTS, curves))
    )


def _collect_curves(errors: DataFrame, *sse_cols: str) -> list[list[Score]]:
    """Collect one RMSE curve per SSE column, sorted by ascending `lam`."""
    rmse_exprs = [rmse_from_totals(name, "n_test").alias(name) for name in sse_cols]
    rows = sorted(errors.select("lam", *rmse_exprs).collect(), key=lambda row: row.lam)
    return [[Score(row.lam, row[name]) for row in rows] for name in sse_cols]
