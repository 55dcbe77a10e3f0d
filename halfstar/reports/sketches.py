"""Estimates from mergeable sketches, whose size does not grow with the number of ratings."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import distinct_genre_tokens
from halfstar.operators.skew import Lookup
from halfstar.reports.exploration import SIDE_KEY_COLUMNS, count_ratings_by
from halfstar.runtime.frames import union_all
from halfstar.runtime.scratch import checkpoint

# Distinct counts are exact up to 2 ** 14 and have a standard error of 0.8% above that.
DISTINCT_SKETCH_BITS = 14
# Percentile rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2_000
# The count error for frequent movies is at most 3.5 / MAX_TRACKED_MOVIES of all ratings.
MAX_TRACKED_MOVIES = 6_000


def genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per genre (scope 'genre') and overall (scope 'all').

    Theta sketches keep the smallest hashes of a set, so row order and duplicates have no effect.
    """
    key_by_alias = {"n_user": "user_id", "n_movie": "movie_id"}
    genre_list_sketches = checkpoint(
        Lookup(movies.select("movie_id", "genres"), "movie_id")
        .join(ratings)
        .groupBy("genres")
        .agg(
            *(
                F.theta_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(key)
                for key in key_by_alias.values()
            )
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(key, DISTINCT_SKETCH_BITS)).alias(
            name
        )
        for name, key in key_by_alias.items()
    ]
    exploded = genre_list_sketches.withColumn(
        "genre", F.explode(distinct_genre_tokens("genres"))
    )
    per_genre = exploded.groupBy(F.lit("genre").alias("scope"), "genre").agg(*estimates)
    overall = genre_list_sketches.agg(F.lit("all").alias("scope"), *estimates)
    return per_genre.unionByName(overall, allowMissingColumns=True)


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the rating count per movie and per user."""
    return union_all(
        _estimate_percentiles(count_ratings_by(ratings, key), "n", percentiles).select(
            F.lit(side).alias("side"), "pct", F.col("n").alias("n_ratings")
        )
        for side, key in SIDE_KEY_COLUMNS.items()
    )


def estimate_residual_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the signed residuals of scored ratings."""
    return _estimate_percentiles(scored, "residual", percentiles)


def find_frequent_movies(ratings: DataFrame, share: float = 0.005) -> DataFrame:
    """Return all movies with at least `share` of the ratings, and possibly some just below it.

    Runs in a single pass without shuffling per-movie counts.
    """
    threshold = share - 3.5 / MAX_TRACKED_MOVIES / 2
    if threshold < 10 / MAX_TRACKED_MOVIES:
        raise ValueError(
            f"A sketch of {MAX_TRACKED_MOVIES} movies cannot resolve a share of {share}."
        )
    k = math.ceil(1 / threshold)
    top_k = ratings.agg(
        F.expr(f"approx_top_k(movie_id, {k}, {MAX_TRACKED_MOVIES})").alias("frequent"),
        F.count("*").alias("n_total"),
    )
    counts = top_k.select(F.inline("frequent"), "n_total").toDF(
        "movie_id", "n", "n_total"
    )
    return counts.where(F.col("n") >= threshold * F.col("n_total"))


def _estimate_percentiles(
    df: DataFrame, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one (pct, `column`) row per percentile, with null values if `df` is empty."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        df.agg(
            F.percentile_approx(column, quantiles, QUANTILE_ACCURACY).alias("values")
        )
        .select("values", F.posexplode(F.lit(list(percentiles))).alias("at", "pct"))
        .select("pct", F.get("values", "at").alias(column))
    )
