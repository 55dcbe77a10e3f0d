"""Exact distinct user counts per genre, and user acquisition, retention and reactivation.

A model has no data on new users, so these counts also indicate how soon it needs a refit. Years and
months are in UTC and exclude ratings without a timestamp. Duplicate ratings do not affect counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_month, utc_year
from halfstar.functions.genres import distinct_genre_tokens
from halfstar.operators.bitmaps import (
    compute_cohort_sizes,
    count_distinct_ids,
    compute_turnover,
)
from halfstar.operators.catalogue import enrich_ratings
from halfstar.operators.rating_blocks import joinable
from halfstar.operators.skew import Lookup
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.schemas import RATING_KEY_COLUMNS


def genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count distinct users and rated movies per genre. Movies with no genre list fall under null.

    Large inputs are partitioned by user, so each task holds bitmaps for only its own users.
    """
    movie_genres = movies.select(
        "movie_id", distinct_genre_tokens("genres").alias("genre")
    )
    with joinable(ratings.select(*RATING_KEY_COLUMNS), ratings.count()) as layout:
        exploded = enrich_ratings(layout, movie_genres).withColumn(
            "genre", F.explode_outer("genre")
        )
        counts = checkpoint(count_distinct_ids(exploded, RATING_KEY_COLUMNS, ["genre"]))
    return counts.toDF("genre", "n_user", "n_movie")


def compute_monthly_audience(ratings: DataFrame) -> DataFrame:
    """Return user turnover (see `compute_turnover`) for each `month` with ratings, e.g. 202401."""
    user_months = ratings.select("user_id", utc_month(F.col("rated_ts")).alias("month"))
    indexed = user_months.withColumn(
        "month", F.expr("floor(month / 100) * 12 + pmod(month, 100) - 1")
    )
    counts = compute_turnover(indexed, "user_id", "month")
    month_expr = "floor(period / 12) * 100 + pmod(period, 12) + 1 AS month"
    return counts.selectExpr(month_expr, *counts.columns[1:])


def compute_user_cohorts(ratings: DataFrame) -> DataFrame:
    """Compute the retention of each `first_year` user cohort in each `rated_year`.

    `retention` is `n_active` / `n_cohort`. Years in which a cohort has no active users are omitted.
    """
    user_years = ratings.select("user_id", utc_year(F.col("rated_ts")).alias("year"))
    counts = compute_cohort_sizes(user_years, "user_id", "year").toDF(
        "first_year", "rated_year", "n_active"
    )
    counts = checkpoint(counts)
    cohort_sizes = counts.where("first_year = rated_year").selectExpr(
        "first_year", "n_active AS n_cohort"
    )
    joined = Lookup(cohort_sizes, "first_year").join(counts)
    return joined.withColumn("retention", F.col("n_active") / F.col("n_cohort"))
