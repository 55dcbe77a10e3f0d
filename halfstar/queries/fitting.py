"""Queries for fitting, saving and applying the additive model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions import scores
from halfstar.models import effects
from halfstar.models.effects import GENRES, MOVIE, USER, fit_effects, fit_movie_effects
from halfstar.models.joint import fit_joint_effects
from halfstar.plans import training
from halfstar.queries._shared import fit_default_model, score_holdout
from halfstar.runtime.scratch import resolve_output_folder
from halfstar.sources.schemas import RATING_COLUMNS
from halfstar.sources.tables import read_table, read_tables


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean rating, the baseline for all effects."""
    return effects.global_mean(read_table(spark, data_dir, "ratings"))


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation of each movie's mean rating from the global mean."""
    return fit_movie_effects(read_table(spark, data_dir, "ratings"), lam=0).table(MOVIE)


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating bias after accounting for movie effects."""
    return fit_effects(read_table(spark, data_dir, "ratings"), lam=0).table(USER)


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of each genre combination after accounting for movie and user effects."""
    return fit_effects(*read_tables(spark, data_dir, "ratings", "movies"), lam=0).table(
        GENRES
    )


def reg_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `movie_effects` with the default regularization."""
    return fit_movie_effects(read_table(spark, data_dir, "ratings")).table(MOVIE)


def reg_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `user_effects` with the default regularization."""
    return fit_effects(read_table(spark, data_dir, "ratings")).table(USER)


def reg_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `genre_effects` with the default regularization."""
    return fit_default_model(spark, data_dir).table(GENRES)


def joint_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all three effects jointly until convergence, rather than in one sequential pass."""
    model = fit_joint_effects(*read_tables(spark, data_dir, "ratings", "movies"))
    return model.listing(with_mean=False)


def train_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune, fit and save the full model, then reload it and return its coefficients."""
    output_dir = resolve_output_folder(spark, output)
    train, holdout, movies = read_tables(
        spark, data_dir, "ratings", "probe_ratings", "movies"
    )
    training.train_model(train, holdout, movies, output_dir)
    model = training.load_model(spark, output_dir)
    return model.listing().withColumn("lam", F.lit(model.lam))


def score_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the full model, then use the saved model to write predictions for the holdout set."""
    output_dir = resolve_output_folder(spark, output)
    training.save_model(fit_default_model(spark, data_dir), f"{output_dir}/model")
    holdout = read_table(spark, data_dir, "probe_ratings")
    return training.score_ratings(
        holdout, f"{output_dir}/model", f"{output_dir}/scores"
    ).read("scores")


def residual_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's signed, absolute and squared error per scorable holdout rating."""
    error_cols = scores.residual_terms(F.col("rating"), F.col("prediction"))
    return (
        score_holdout(spark, data_dir)
        .select(*RATING_COLUMNS, "prediction")
        .withColumns(error_cols)
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's root mean squared error on the scorable holdout ratings."""
    return score_holdout(spark, data_dir).agg(
        scores.rmse(F.col("residual")).alias("rmse")
    )
