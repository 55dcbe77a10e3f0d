"""Batch and streaming queries that process the rating feed.

Each streaming query processes the available data, stops, and returns its output table. Rerunning
with the same `output` processes only the files that have arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import EffectModel, fit_effects
from halfstar.plans import upkeep
from halfstar.plans.training import load_or_fit
from halfstar.queries._shared import fit_default_model
from halfstar.runtime.scratch import resolve_output_folder
from halfstar.sources.outputs import Output
from halfstar.sources.tables import export_new_lines_as_text, read_table, read_tables
from halfstar.streaming import loading, popularity, scoring, users
from halfstar.streaming.feed import read_text_stream, read_event_stream


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored table of current ratings, creating it on the first run."""
    folder = resolve_output_folder(spark, output)
    if Output(spark, folder).latest() is None:
        upkeep.store_ratings(read_table(spark, data_dir, "ratings"), folder)
    upkeep.merge_feed(read_table(spark, data_dir, "rating_feed"), folder)
    return upkeep.read_stored_ratings(spark, folder)


def refresh_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the saved model (created on the first run) with the feed and return a per-term diff.

    The diff is always against the base model with no events, so a rerun returns the same table.
    """
    folder = resolve_output_folder(spark, output)
    _load_deployed_model(spark, data_dir, folder)
    ratings, movies, feed = read_tables(
        spark, data_dir, "ratings", "movies", "rating_feed"
    )
    refreshed = upkeep.refresh_model(ratings, movies, feed, folder)
    return upkeep.diff_models(
        upkeep.load_base_model(spark, folder), EffectModel.load(refreshed)
    )


def stream_load_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the rating export as a file stream, quarantining invalid lines."""
    folder = resolve_output_folder(spark, output)
    lines = read_text_stream(
        spark, export_new_lines_as_text(spark, data_dir, "rating_lines", folder)
    )
    loading.stream_load_ratings(lines, folder).awaitTermination()
    return loading.read_loaded_ratings(spark, folder)


def stream_top_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the feed's top ten movies by popularity (rating count times sum), including ties."""
    folder = resolve_output_folder(spark, output)
    movies = read_table(spark, data_dir, "movies")
    popularity.stream_top_movies(
        _read_feed(spark, data_dir), movies, folder
    ).awaitTermination()
    return popularity.read_top_movies(spark, folder)


def stream_daily_genre_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the feed's rating count, mean rating and late event count by rating date and genre."""
    folder = resolve_output_folder(spark, output)
    movies = read_table(spark, data_dir, "movies")
    popularity.stream_daily_genre_counts(
        _read_feed(spark, data_dir), movies, folder
    ).awaitTermination()
    return popularity.read_daily_genre_counts(spark, folder)


def stream_score_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the deduplicated events with predictions from the saved model."""
    folder = resolve_output_folder(spark, output)
    model = _load_deployed_model(spark, data_dir, f"{folder}/model")
    scoring.stream_score_ratings(
        _read_feed(spark, data_dir), model, folder
    ).awaitTermination()
    return scoring.read_scored_events(spark, folder)


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the saved model's RMSE and coverage by arrival date."""
    folder = resolve_output_folder(spark, output)
    model = _load_deployed_model(spark, data_dir, f"{folder}/model")
    scoring.stream_daily_rmse(
        _read_feed(spark, data_dir), model, folder
    ).awaitTermination()
    return scoring.read_daily_rmse(spark, folder)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest event for each (user, movie) pair."""
    folder = resolve_output_folder(spark, output)
    users.stream_latest_ratings(_read_feed(spark, data_dir), folder).awaitTermination()
    return users.read_latest_ratings(spark, folder)


def stream_user_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update user effects from the feed, so new users are covered without a refit."""
    folder = resolve_output_folder(spark, output)
    ratings = read_table(spark, data_dir, "ratings")
    model = load_or_fit(spark, f"{folder}/model", lambda: fit_effects(ratings))
    users.stream_user_effects(
        _read_feed(spark, data_dir), model, folder
    ).awaitTermination()
    return users.read_user_effects(spark, folder)


def _load_deployed_model(
    spark: SparkSession, data_dir: str, folder: str
) -> EffectModel:
    return load_or_fit(spark, folder, lambda: fit_default_model(spark, data_dir))


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed using a glob, since a plain path fails if the table is a single file."""
    return read_event_stream(spark, f"{data_dir}/{{rating_feed}}.parquet")
