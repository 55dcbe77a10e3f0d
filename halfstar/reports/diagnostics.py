"""Model diagnostics: distributions of the fitted effects and prediction error analysis.

A `scored` argument expects the output of `EffectModel.score`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import distinct_genre_tokens
from halfstar.functions.scores import (
    clip_to_scale,
    round_for_comparison,
    rmse,
    rmse_from_totals,
)
from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    MOVIE,
    USER,
    EffectModel,
    fit_movie_effects,
)
from halfstar.operators.catalogue import with_short_title
from halfstar.operators.histograms import compute_histogram
from halfstar.operators.quantiles import quantiles_by
from halfstar.operators.ranking import first_rows, build_rank_lookup
from halfstar.operators.skew import Lookup, attach
from halfstar.reports.exploration import TOP_LIST_LENGTH
from halfstar.runtime.frames import union_all
from halfstar.runtime.parallel import map_concurrently

EFFECT_BINS = 30
ERROR_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
CALIBRATION_BIN_WIDTH = 0.5


def effect_histograms(model: EffectModel, bins: int = EFFECT_BINS) -> DataFrame:
    """Compute a histogram of each effect, counting every movie, user or genre list once."""
    values = model.listing(with_mean=False).selectExpr("effect", "b AS value", "1 AS n")
    return compute_histogram(values, "effect", bins)


def largest_residuals(
    scored: DataFrame, movies: DataFrame, k: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the `k` ratings with the largest absolute residuals."""
    order_by = [
        round_for_comparison(F.abs("residual")).desc(),
        "movie_id",
        "user_id",
        "rating",
    ]
    top_residuals = with_short_title(first_rows(scored, order_by, k), movies)
    return top_residuals.select(
        "place", "user_id", "movie_id", "title", "residual", "b_i"
    )


def best_and_worst_movies(
    model: EffectModel, movies: DataFrame, k: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the `k` highest and `k` lowest movie effects, each with its rating count `n`."""
    b_i = round_for_comparison("b_i")
    extremes = union_all(
        first_rows(model.table(MOVIE), [order_by, "movie_id"], k).withColumn(
            "side", F.lit(side)
        )
        for side, order_by in [("best", b_i.desc()), ("worst", b_i.asc())]
    )
    return with_short_title(extremes, movies).select(
        "side", "place", "movie_id", "title", "b_i", F.col("n_i").alias("n")
    )


def rank_movies_with_shrinkage(
    ratings: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return each movie's effect and rank with and without shrinkage. Ties share a rank."""
    n, b_i = F.col("n_i"), F.col("b_i")
    unregularized = fit_movie_effects(ratings, lam=0).table(MOVIE)
    effects = unregularized.select(
        "movie_id",
        n.alias("n"),
        b_i.alias("b_plain"),
        (b_i * n / (n + lam)).alias("b_shrunk"),
    )
    variants = ["plain", "shrunk"]
    keyed = effects.withColumns(
        {f"key_{variant}": round_for_comparison(f"b_{variant}") for variant in variants}
    )

    def compute_ranks(variant: str) -> Lookup:
        return build_rank_lookup(keyed, f"key_{variant}", f"place_{variant}")

    ranked = attach(
        keyed, *map_concurrently(ratings.sparkSession, compute_ranks, variants)
    )
    return ranked.select(*effects.columns, "place_plain", "place_shrunk")


def error_by_support(
    holdout: DataFrame, unregularized: EffectModel, regularized: EffectModel
) -> DataFrame:
    """Compare the RMSE of two models fitted on the same data, by movie and user support.

    Support is the number of training ratings. Each `band` spans one power of two up to the next.
    """
    baseline = unregularized.score_known(holdout).select(
        *holdout.columns, F.col("residual").alias("plain")
    )
    bands = [
        F.struct(
            F.lit(side.name).alias("side"),
            _floor_power_of_two(side.support).alias("band"),
        )
        for side in (MOVIE, USER)
    ]
    return (
        regularized.score(baseline)
        .select(F.inline(F.array(*bands)), "plain", "residual")
        .groupBy("side", "band")
        .agg(
            F.count("*").alias("n"),
            rmse(F.col("plain")).alias("rmse_plain"),
            rmse(F.col("residual")).alias("rmse_shrunk"),
        )
    )


def compute_error_by_genre(scored: DataFrame) -> DataFrame:
    """Compute mean residual and RMSE per genre. Ratings with no genre list fall under null."""
    genre_list_totals = scored.groupBy("genres").agg(
        F.count("*").alias("n"),
        F.sum("residual").alias("total"),
        F.sum(F.col("residual") ** 2).alias("sse"),
    )
    return (
        genre_list_totals.withColumn(
            "genre", F.explode_outer(distinct_genre_tokens("genres"))
        )
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("mean_residual"),
            rmse_from_totals(F.sum("sse"), F.sum("n")).alias("rmse"),
        )
    )


def compute_error_quantiles(scored: DataFrame, key: str) -> DataFrame:
    """Return the scored rating count and the exact residual `ERROR_QUANTILES` for each key."""
    return quantiles_by(scored, [key], "residual", ERROR_QUANTILES)


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings in half-star bins, with raw and clipped RMSE."""
    band = (
        F.floor(round_for_comparison("prediction") / CALIBRATION_BIN_WIDTH)
        * CALIBRATION_BIN_WIDTH
    )
    return scored.groupBy(band.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
        rmse(F.col("residual")).alias("rmse"),
        rmse(F.col("rating") - clip_to_scale(F.col("prediction"))).alias(
            "rmse_clipped"
        ),
    )


def evaluate_cold_start(holdout: DataFrame, model: EffectModel) -> DataFrame:
    """Compute model and global-mean RMSE, segmented by whether the user and movie are unseen."""
    is_new_user = F.isnull("b_u")
    is_new_movie = F.isnull("b_i")
    segment = (
        F.when(is_new_user & is_new_movie, "both_new")
        .when(is_new_user, "new_user")
        .when(is_new_movie, "new_movie")
        .otherwise("known")
    )
    return (
        model.score(holdout, unseen_as_zero=True)
        .groupBy(segment.alias("segment"))
        .agg(
            F.count("*").alias("n"),
            rmse(F.col("residual")).alias("rmse"),
            rmse(F.col("rating") - model.mu).alias("rmse_mean"),
        )
    )


def _floor_power_of_two(count_col: str) -> Column:
    """Round a positive count down to a power of two using exact integer arithmetic."""
    return F.expr(f"shiftleft(1L, length(bin({count_col})) - 1)")
