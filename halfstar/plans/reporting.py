"""Publish the exploration and diagnostics report tables."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.models.effects import MOVIE, fit_effects
from halfstar.operators.catalogue import aggregate_rated_movies, with_short_title
from halfstar.reports import diagnostics, exploration
from halfstar.runtime.frames import union_all
from halfstar.runtime.parallel import run_concurrently
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.outputs import Output, Version


def publish_exploration(
    ratings: DataFrame, movies: DataFrame, output: str, **notes: Any
) -> Version:
    """Publish all exploration report tables as a single version.

    All tables except the preview and the profile are derived from two shared aggregates.
    """
    spark = ratings.sparkSession
    movie_stats, activity = run_concurrently(
        spark,
        lambda: checkpoint(aggregate_rated_movies(ratings, movies)),
        lambda: checkpoint(exploration.compute_activity_distribution(ratings)),
    )
    counts_by_year = exploration.count_ratings_by_year(movie_stats)
    tables = {
        "preview": exploration.preview_ratings(ratings, movies),
        "profile": exploration.profile_ratings(ratings, movie_stats),
        "overview": _build_overview(activity),
        "top_movie": with_short_title(exploration.top_movies(movie_stats), movies),
        "release_year": counts_by_year.drop("is_peak"),
        "peak_year": counts_by_year.where("is_peak").drop("is_peak"),
        "genre": exploration.rank_genres(movie_stats),
        "genre_matches": exploration.count_genre_matches(movie_stats),
        "movie_activity": _filter_activity_by_side(activity, "movie"),
        "user_activity": _filter_activity_by_side(activity, "user"),
        "activity_histograms": exploration.activity_histograms(activity),
    }
    return Output(spark, output).publish(tables, **notes)


def summarize_exploration(report: Version) -> DataFrame:
    """Combine the counts from a published exploration report into (section, label, n) rows."""
    sections = [
        ("overview", "subject", "n"),
        ("top_movie", "movie_id", "n"),
        ("release_year", "year_released", "n_rating"),
        ("peak_year", "year_released", "n_rating"),
        ("genre", "genre", "n"),
        ("movie_activity", "n_ratings", "n"),
        ("user_activity", "n_ratings", "n"),
    ]
    return union_all(
        report.read(section).select(
            F.lit(section).alias("section"),
            F.col(label_col).cast("string").alias("label"),
            F.col(count_col).alias("n"),
        )
        for section, label_col, count_col in sections
    )


def publish_diagnostics(
    train: DataFrame, test: DataFrame, movies: DataFrame, output: str, **notes: Any
) -> Version:
    """Fit an unregularized model and publish diagnostics that show why shrinkage is needed."""
    model = fit_effects(train, movies, lam=0)
    tables = {
        "effect_histograms": diagnostics.effect_histograms(model),
        "largest_residuals": diagnostics.largest_residuals(
            model.up_to(MOVIE).score(test), movies
        ),
        "best_and_worst_movies": diagnostics.best_and_worst_movies(model, movies),
    }
    return Output(train.sparkSession, output).publish(tables, **notes)


def _build_overview(activity: DataFrame) -> DataFrame:
    def sum_for_side(side: str, value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("side") == side, value)))

    totals = activity.agg(
        sum_for_side("movie", F.col("n") * F.col("value")).alias("ratings"),
        sum_for_side("user", F.col("n")).alias("users"),
        sum_for_side("movie", F.col("n")).alias("movies"),
    )
    return totals.unpivot([], totals.columns, "subject", "n")


def _filter_activity_by_side(activity: DataFrame, side: str) -> DataFrame:
    return activity.where(F.col("side") == side).select(
        F.col("value").alias("n_ratings"), "n"
    )
