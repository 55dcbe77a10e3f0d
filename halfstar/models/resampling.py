"""Estimate the variability of holdout RMSE with cross-validation, backtests and resampling."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.hashing import uniform
from halfstar.functions.scores import rmse_from_totals
from halfstar.models.effects import DEFAULT_LAMBDA
from halfstar.models.sweep import Fold, Trial, full_model_errors
from halfstar.models.tuning import LAMBDA_GRID, build_error_curve
from halfstar.operators.copies import number_duplicates
from halfstar.operators.draw import Draw
from halfstar.operators.holdout import mark_holdouts
from halfstar.runtime.frames import union_all, create_literal_df
from halfstar.runtime.parallel import map_concurrently, get_shuffle_partitions
from halfstar.sources.schemas import RATING_KEY_COLUMNS

YEARS_PER_PASS = 16
# Poisson(1) CDF at 0, 1, ..., truncated at the limit of double precision.
POISSON_STEPS = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))


def kfold_lambda_curve(
    ratings: DataFrame,
    movies: DataFrame,
    folds: int = 5,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Return the full model's cross-validated curve (lam, rmse, is_best), pooled over all ratings.

    Folds are assigned by user and movie ID, so duplicates of a pair cannot leak across folds.
    """
    fold_id = F.pmod(
        F.pmod("user_id", F.lit(folds)) + F.pmod("movie_id", F.lit(folds)), F.lit(folds)
    )
    splits = [Fold(part, f"part != {part}", f"part = {part}") for part in range(folds)]
    trials = [Trial(lam, lam, split) for split in splits for lam in lambdas]
    errors = full_model_errors(ratings.withColumn("part", fold_id), movies, trials)
    pooled_errors = errors.groupBy("lam").agg(
        F.sum("n_test").alias("n_test"),
        F.when(F.min("n_train") > 0, F.sum("sse_genres")).alias("sse"),
    )
    return build_error_curve(pooled_errors, "sse")


def yearly_backtest(
    ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return the RMSE for each year after the first, training on all earlier years.

    Only ratings without a timestamp are excluded. Raises ValueError if a year overflows an INT.
    """
    spark = ratings.sparkSession
    dated_df = ratings.withColumn("part", utc_year(F.col("rated_ts"))).where(
        F.isnotnull("part")
    )
    years = sorted(row.part for row in dated_df.select("part").distinct().collect())
    if invalid_years := [year for year in years if abs(year) >= 2**31]:
        raise ValueError(
            f"A rating is dated in the year {invalid_years[0]}. Times must be in seconds."
        )
    trials = [
        Trial(lam, lam, Fold(year, f"part < {year}", f"part = {year}"))
        for year in years[1:]
    ]
    if not trials:
        return create_literal_df(
            spark, [], "test_year INT, n_train BIGINT, n_test BIGINT, rmse DOUBLE"
        )
    trial_batches = batched(trials, YEARS_PER_PASS)
    errors = union_all(
        map_concurrently(
            spark, partial(full_model_errors, dated_df, movies), trial_batches
        )
    )
    return errors.select(
        F.col("fold").alias("test_year"),
        "n_train",
        "n_test",
        rmse_from_totals("sse_genres", "n_test").alias("rmse"),
    )


def split_seed_stability(
    ratings: DataFrame,
    movies: DataFrame,
    seeds: Sequence[int] = (1, 2, 3, 4, 5),
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Return the validation holdout size and the full model's RMSE for each split seed."""
    split_df = mark_holdouts(ratings, [Draw(seed=seed) for seed in seeds], "part")
    trials = [
        Trial(
            lam, lam, Fold(seed, f"getbit(part, {bit}) = 0", f"getbit(part, {bit}) = 1")
        )
        for bit, seed in enumerate(seeds)
    ]
    return full_model_errors(split_df, movies, trials).select(
        F.col("fold").alias("seed"),
        F.col("n_test").alias("n_holdout"),
        rmse_from_totals("sse_genres", "n_test").alias("rmse"),
    )


def bootstrap_rmse_interval(
    scored_df: DataFrame,
    n_resamples: int = 400,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Return the RMSE of scored ratings with a bootstrap confidence interval: (n, rmse, lo, hi).

    Uses a Poisson bootstrap: every row gets a Poisson(1) weight in each resample. Weights are
    derived from row hashes, so they are deterministic across reruns and task retries.
    """
    numbered_df = number_duplicates(
        scored_df.select(*RATING_KEY_COLUMNS, "rating", "residual"), "copy"
    )
    squared_errors = numbered_df.select(
        (F.col("residual") ** 2).alias("sq_error"),
        F.xxhash64(F.lit(seed), *RATING_KEY_COLUMNS, "rating", "copy").alias("unit"),
    ).repartition(get_shuffle_partitions(scored_df.sparkSession), "unit")
    is_original = F.col("resample") == 0
    weight = F.when(is_original, 1).otherwise(_sample_poisson("unit", "resample"))
    errors = (
        squared_errors.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples)))
        )
        .withColumn("weight", weight)
        .groupBy("resample")
        .agg(
            F.sum("weight").alias("n"),
            F.sum(F.col("weight") * F.col("sq_error")).alias("sse"),
        )
        .withColumn("rmse", rmse_from_totals("sse", "n"))
    )
    resampled_rmse = F.when(~is_original, F.col("rmse"))
    tail_prob = (1 - confidence) / 2
    return errors.agg(
        F.zeroifnull(F.max(F.when(is_original, F.col("n")))).alias("n"),
        F.max(F.when(is_original, F.col("rmse"))).alias("rmse"),
        F.percentile(resampled_rmse, tail_prob).alias("lo"),
        F.percentile(resampled_rmse, 1 - tail_prob).alias("hi"),
    )


def _sample_poisson(*seeds: str) -> Column:
    """Draw a Poisson(1) value by inverse transform sampling, seeded by the given columns."""
    uniform_draw = uniform(*seeds)
    sample = F.when(uniform_draw < POISSON_STEPS[0], 0)
    for k, cumulative_prob in enumerate(POISSON_STEPS[1:], 1):
        sample = sample.when(uniform_draw < cumulative_prob, k)
    return sample.otherwise(len(POISSON_STEPS))
