"""Compute test errors for many additive models at roughly the cost of a single fit.

Each model is a trial with its own regularization strength or training fold. Ratings are shuffled
once, by user, and no shuffled column depends on the regularization. Trials are passed as data, so
the query plan does not grow with their number.

1. The count and sum of each movie's training ratings determine b_i for any lambda.
2. Each task holds all rows for its users as arrays and computes b_u for each trial in turn.
   Hot users, with too many rows for one task, are instead aggregated by movie support (training
   rating count), and b_u is computed from those few aggregates.
3. The last step only needs the sums of e = rating - mu - b_i - b_u and of e^2 per genre list.
   The training rows determine b_g, and the sum of squared errors (SSE) on the test rows is
   sum(e^2) - 2 b_g sum(e) + n b_g^2.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.models import trial_arrays
from halfstar.models.effects import MovieTotals
from halfstar.models.trial_arrays import SUMS, FoldTrials, UserEffects, sum_errors
from halfstar.operators.skew import Grouped, Lookup, hot_key_test
from halfstar.runtime.parallel import run_concurrently, ship_module_to_executors

TRAINING_PART = 0
TEST_PART = 1

# A per-movie lookup of training rating count `n_F` and sum `s_F` for each fold F, plus fold means.
FoldTotals = tuple[Lookup, list[float]]

ship_module_to_executors(trial_arrays)


@dataclass(frozen=True)
class Fold:
    """A train/test split, defined by SQL predicates on the integer `part` column."""

    label: int
    train: str
    test: str


HOLDOUT = Fold(0, f"part = {TRAINING_PART}", f"part = {TEST_PART}")


@dataclass(frozen=True)
class Trial:
    """A model configuration: `lam` regularizes movie and genre effects, `lam_u` user effects."""

    lam: float
    lam_u: float
    fold: Fold = HOLDOUT


def combine_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union training and test ratings, tagged with the `part` values that `HOLDOUT` expects."""
    columns = ["user_id", "movie_id", "rating"]
    return train.selectExpr(*columns, f"{TRAINING_PART} AS part").unionByName(
        test.selectExpr(*columns, f"{TEST_PART} AS part")
    )


def compute_movie_model_errors(
    train: DataFrame, test: DataFrame, lambdas: Sequence[float]
) -> DataFrame:
    """Return `n_test`, `sse_mean` (for mu) and `sse_movie` (for mu + b_i) per `lam`.

    With no user effect, both errors only need per-movie aggregates. Unseen movies have effect 0.
    """
    trials = [Trial(lam, 0) for lam in lambdas]
    movie_stats = (
        combine_train_test(train, test)
        .groupBy("movie_id")
        .agg(
            F.expr(f"count_if({HOLDOUT.train}) AS n"),
            F.expr(f"sum(if({HOLDOUT.train}, rating, 0)) AS s"),
            F.expr(f"count_if({HOLDOUT.test}) AS n_test"),
            F.expr(f"avg(if({HOLDOUT.test}, rating, NULL)) AS test_mean"),
            F.expr(f"var_pop(if({HOLDOUT.test}, rating, NULL)) AS test_variance"),
        )
        .where("n_test > 0")
        .withColumn("mu", train.agg(F.avg("rating")).scalar())
    )
    errors = movie_stats.select("*", _explode_trials(trials)).selectExpr(
        "trial",
        "n_test",
        "n_test * (test_variance + pow(test_mean - mu, 2)) AS sse_mean",
        "n_test * (test_variance + pow(test_mean - mu - (s - n * mu) / (greatest(n, 1) + lam), 2))"
        " AS sse_movie",
    )
    return _sum_per_trial(errors, trials)


def compute_user_model_errors(
    train: DataFrame, test: DataFrame, trials: Sequence[Trial]
) -> DataFrame:
    """Return `n_test` and `sse_user` (for mu + b_i + b_u) per trial.

    Only test rows whose user and movie appear in the training set are scored.
    """
    rows = combine_train_test(train, test)
    errors = _compute_trial_errors(
        rows,
        trials,
        lambda: _filter_known_movies(MovieTotals.of(train)),
        known_only=True,
    )
    return errors.drop("sse_genres")


def compute_holdout_errors(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    lambdas: Sequence[float],
    totals: MovieTotals | None = None,
) -> DataFrame:
    """Return `n_test`, `sse_mean`, `sse_movie`, `sse_user` and `sse_genres` per `lam`.

    All four errors are computed in one pass, on test rows whose user and movie appear in training.
    Supply precomputed `totals` for `train` and `movies` to avoid an extra scan.
    """

    def get_known_movie_totals() -> FoldTotals:
        return _filter_known_movies(totals or MovieTotals.of(train, movies))

    trials = [Trial(lam, lam) for lam in lambdas]
    return _compute_trial_errors(
        combine_train_test(train, test), trials, get_known_movie_totals, known_only=True
    )


def full_model_errors(
    rows: DataFrame, movies: DataFrame, trials: Sequence[Trial]
) -> DataFrame:
    """Return `n_train`, `n_test`, `sse_user` and `sse_genres` per trial.

    `rows` holds ratings with a `part` column. The two SSEs are measured before and after adding
    b_g. Unseen keys have effect 0.
    """
    compute_totals = partial(
        _compute_fold_totals, rows, movies, _get_distinct_folds(trials)
    )
    return _compute_trial_errors(rows, trials, compute_totals, known_only=False)


def _get_distinct_folds(trials: Sequence[Trial]) -> list[Fold]:
    return list(dict.fromkeys(trial.fold for trial in trials))


def _filter_known_movies(totals: MovieTotals) -> FoldTotals:
    """Convert `totals` to single-fold `FoldTotals`, dropping movies with no training rows."""
    known_movies = totals.lookup.rows.where("n > 0").withColumnsRenamed(
        {"n": "n_0", "s": "s_0"}
    )
    return totals.lookup.variant(known_movies), [totals.mu or 0]


def _compute_fold_totals(
    rows: DataFrame, movies: DataFrame, folds: Sequence[Fold]
) -> FoldTotals:
    total_exprs, mean_exprs = [], []
    for i, fold in enumerate(folds):
        total_exprs.append(F.expr(f"count_if({fold.train}) AS n_{i}"))
        total_exprs.append(F.expr(f"sum(if({fold.train}, rating, 0)) AS s_{i}"))
        mean_exprs.append(F.expr(f"zeroifnull(try_divide(sum(s_{i}), sum(n_{i})))"))
    totals = rows.groupBy("movie_id").agg(*total_exprs)
    totals_with_genres = totals.join(
        movies.select("movie_id", "genres"), "movie_id", "left"
    )
    lookup = Lookup.computed(totals_with_genres, "movie_id")
    return lookup, lookup.measure_with(*mean_exprs)


def _compute_trial_errors(
    rows: DataFrame,
    trials: Sequence[Trial],
    totals: Callable[[], FoldTotals],
    known_only: bool,
) -> DataFrame:
    """Fit and score all trials. If `known_only`, users without training rows are not scored."""
    if not trials or len(set(trials)) < len(trials):
        raise ValueError("A sweep needs at least one trial, and none of them twice.")
    spark = rows.sparkSession
    folds = _get_distinct_folds(trials)
    (movie_lookup, means), is_hot = run_concurrently(
        spark, totals, lambda: hot_key_test(rows, ["user_id"])
    )
    # The genre list is only a grouping key, so shuffle its 64-bit hash instead of the full value.
    genres_hash = F.xxhash64(
        "genres" if "genres" in movie_lookup.rows.columns else F.lit("")
    )
    joined_df = movie_lookup.variant(
        movie_lookup.rows.withColumn("genres", genres_hash)
    ).join(rows, "inner")
    input_cols = [f"{name}_{i}" for i in range(len(folds)) for name in "ns"]
    input_cols = ["user_id", "genres", "rating", *input_cols]
    by_user = Grouped.by(joined_df.select("part", *input_cols), "user_id", is_hot)

    split_flags, fold_trials = [], []
    for i, (fold, mu) in enumerate(zip(folds, means)):
        split_flags += [f"({fold.train}) AS train_{i}", f"({fold.test}) AS test_{i}"]
        trial_params = [
            (index, trial.lam, trial.lam_u)
            for index, trial in enumerate(trials)
            if trial.fold == fold
        ]
        fold_trials.append(FoldTrials(i, mu, trial_params, known_only))
    cold_df = by_user.cold.sortWithinPartitions("user_id").selectExpr(
        *input_cols, *split_flags
    )
    partial_sums = cold_df.mapInArrow(
        partial(sum_errors, fold_trials, None), trial_arrays.SCHEMA
    )
    if by_user.hot is not None:
        effects_bc = spark.sparkContext.broadcast(
            _collect_hot_user_effects(by_user.hot, trials, means)
        )
        hot_df = by_user.hot.selectExpr(*input_cols, *split_flags)
        partial_sums = partial_sums.union(
            hot_df.mapInArrow(
                partial(sum_errors, fold_trials, effects_bc), trial_arrays.SCHEMA
            )
        )

    errors = (
        partial_sums.groupBy("genres", "trial", "lam")
        .agg(*(F.sum(name).alias(name) for name in SUMS))
        .withColumn("b_g", F.expr("train_e / (greatest(n_train, 1) + lam)"))
        .selectExpr(
            *("trial", "n_train", "n_test", "sse_mean", "sse_movie", "sse_user"),
            "greatest(sse_user + b_g * (n_test * b_g - 2 * test_e), 0) AS sse_genres",
        )
    )
    return _sum_per_trial(errors, trials)


def _collect_hot_user_effects(
    hot_df: DataFrame, trials: Sequence[Trial], means: list[float]
) -> UserEffects:
    """Collect b_u per trial for hot users, of which there are fewer than two per shuffle partition.

    Movies with equal support share a shrinkage factor, so rows are pre-aggregated by support
    before being exploded across trials.
    """
    fold_structs = [
        f"({fold.label} AS label, ({fold.train}) AS trains, n_{i} AS n,"
        f" rating - {float(mu)!r}D AS centred, s_{i} - n_{i} * {float(mu)!r}D AS excess)"
        for i, (fold, mu) in enumerate(zip(_get_distinct_folds(trials), means))
    ]
    effects = (
        hot_df.selectExpr("user_id", f"inline(array({', '.join(fold_structs)}))")
        .where("trains")
        .groupBy("user_id", "label", "n")
        .agg(
            *map(
                F.expr,
                ["count(*) AS n_u", "sum(centred) AS centred", "sum(excess) AS excess"],
            )
        )
        .select("*", _explode_trials(trials))
        .where("label = fold")
        .groupBy("user_id", "trial", "lam_u")
        .agg(F.expr("sum(centred - excess / (n + lam)) / (sum(n_u) + lam_u) AS b_u"))
        .toArrow()
    )
    user_ids, user_indices = np.unique(
        effects["user_id"].to_numpy(), return_inverse=True
    )
    values = np.zeros((len(trials), len(user_ids) + 1))
    is_trained = np.zeros(values.shape, bool)
    values[effects["trial"].to_numpy(), user_indices] = effects["b_u"].to_numpy()
    is_trained[effects["trial"].to_numpy(), user_indices] = True
    return UserEffects(user_ids, values, is_trained)


def _explode_trials(trials: Sequence[Trial]) -> Column:
    """Return a generator column with one row per trial: `trial` (index), `fold`, `lam`, `lam_u`."""
    trial_params = [
        {
            "trial": index,
            "fold": trial.fold.label,
            "lam": trial.lam,
            "lam_u": trial.lam_u,
        }
        for index, trial in enumerate(trials)
    ]
    schema = "ARRAY<STRUCT<trial: INT, fold: INT, lam: DOUBLE, lam_u: DOUBLE>>"
    return F.inline(F.from_json(F.lit(json.dumps(trial_params, default=float)), schema))


def _sum_per_trial(errors: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Return each trial's parameters and column sums. Sums are 0 for a trial with no rows."""
    params_df = errors.sparkSession.range(1, numPartitions=1).select(
        _explode_trials(trials)
    )
    param_exprs = [
        F.max(name).alias(name) for name in params_df.columns if name != "trial"
    ]
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in errors.columns
        if name != "trial"
    ]
    combined_df = errors.unionByName(params_df, allowMissingColumns=True)
    return combined_df.groupBy("trial").agg(*param_exprs, *sum_exprs).drop("trial")
