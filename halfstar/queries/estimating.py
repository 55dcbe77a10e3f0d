"""Approximate counts and percentiles."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.queries._shared import score_holdout
from halfstar.reports import sketches
from halfstar.sources.tables import read_table, read_tables


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per genre and across all ratings."""
    return sketches.genre_audience(*read_tables(spark, data_dir, "ratings", "movies"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating counts per movie and per user."""
    return sketches.estimate_activity_quantiles(read_table(spark, data_dir, "ratings"))


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the full model's holdout residuals for prediction intervals."""
    return sketches.estimate_residual_quantiles(score_holdout(spark, data_dir))


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that account for at least 0.5% of all ratings."""
    return sketches.find_frequent_movies(read_table(spark, data_dir, "ratings"))
