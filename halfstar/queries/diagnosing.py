"""Diagnostic queries for fitted effects and prediction errors."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    fit_effect_models,
    fit_effects,
    fit_movie_effects,
)
from halfstar.operators.matching import filter_known_keys
from halfstar.queries._shared import fit_default_model, score_holdout
from halfstar.reports import diagnostics
from halfstar.sources.tables import read_table, read_tables


def effect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the unregularized movie, user and genre effects."""
    model = fit_effects(*read_tables(spark, data_dir, "ratings", "movies"), lam=0)
    return diagnostics.effect_histograms(model)


def largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten holdout ratings that deviate most from their movie's mean training rating."""
    train, holdout, movies = read_tables(
        spark, data_dir, "ratings", "probe_ratings", "movies"
    )
    known_user_ratings = filter_known_keys(holdout, train, ["user_id"])
    scored = fit_movie_effects(train, lam=0).score_known(known_user_ratings)
    return diagnostics.largest_residuals(scored, movies)


def best_and_worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most extreme unregularized movie effects, typically based on very few ratings."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return diagnostics.best_and_worst_movies(fit_movie_effects(ratings, lam=0), movies)


def shrunk_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rank before and after shrinkage."""
    return diagnostics.rank_movies_with_shrinkage(
        read_table(spark, data_dir, "ratings")
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error with and without shrinkage, by movie or user rating count."""
    train, holdout, movies = read_tables(
        spark, data_dir, "ratings", "probe_ratings", "movies"
    )
    unregularized, regularized = fit_effect_models(train, movies, [0, DEFAULT_LAMBDA])
    return diagnostics.error_by_support(holdout, unregularized, regularized)


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full model's holdout bias and error for each individual genre."""
    return diagnostics.compute_error_by_genre(score_holdout(spark, data_dir))


def movie_error_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of holdout residuals per movie to identify polarizing movies."""
    return diagnostics.compute_error_quantiles(
        score_holdout(spark, data_dir), "movie_id"
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full model's mean prediction with the mean rating in each prediction bin."""
    return diagnostics.compute_calibration(score_holdout(spark, data_dir))


def cold_start_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error on unseen users and movies, which other holdout metrics exclude."""
    holdout = read_table(spark, data_dir, "probe_ratings")
    return diagnostics.evaluate_cold_start(holdout, fit_default_model(spark, data_dir))
