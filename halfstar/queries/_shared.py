"""Common inputs shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import EffectModel, fit_effects
from halfstar.sources.tables import read_table, read_tables


def fit_default_model(spark: SparkSession, data_dir: str) -> EffectModel:
    """Fit movie, user and genre effects on all ratings with the default shrinkage."""
    return fit_effects(*read_tables(spark, data_dir, "ratings", "movies"))


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout ratings for known users and movies with the model from `fit_default_model`."""
    return fit_default_model(spark, data_dir).score_known(
        read_table(spark, data_dir, "probe_ratings")
    )
