"""Apply rating events to a stored ratings table or a saved model.

Both jobs are idempotent: they can be rerun with the same or overlapping events, whether the
previous run succeeded or failed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.effects import EffectModel, fit_effects
from halfstar.operators.events import (
    complete_events,
    distinct_events,
    latest_per_pair,
    recency,
)
from halfstar.operators.skew import Lookup
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.outputs import Output, Version
from halfstar.sources.schemas import RATING_KEY_COLUMNS, RATING_COLUMNS


def store_ratings(ratings: DataFrame, folder: str) -> None:
    """Initialize a table with the latest rating per user and movie.

    Timestamp ties are resolved by keeping the higher rating.
    """
    with_null_event_id = ratings.withColumn("event_id", F.lit(None).cast("long"))
    latest_ratings = latest_per_pair(with_null_event_id, "event_id", "rating")
    KeyedTable(ratings.sparkSession, folder, RATING_KEY_COLUMNS).replace(latest_ratings)


def merge_feed(feed: DataFrame, folder: str) -> None:
    """Upsert events into the stored table, writing only new or changed (user, movie) pairs.

    The latest rating is kept, so a late-arriving event never overwrites a newer one. On timestamp
    ties, events take precedence over the initial ratings, and higher event ids over lower ones.
    """
    table = KeyedTable(feed.sparkSession, folder, RATING_KEY_COLUMNS)
    updates = Lookup.computed(
        latest_per_pair(complete_events(feed), "event_id", "rating"),
        *RATING_KEY_COLUMNS
    )
    precedence = recency("event_id")
    existing = updates.join(table.read(), "left_semi").select(
        *RATING_KEY_COLUMNS, precedence.alias("held")
    )
    should_upsert = F.isnull("held") | (precedence > F.col("held"))
    table.upsert(
        updates.rows.join(existing, list(RATING_KEY_COLUMNS), "left")
        .where(should_upsert)
        .drop("held")
    )


def read_stored_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current ratings with an `origin` column of 'stored' or 'feed'."""
    origin = F.when(F.isnull("event_id"), "stored").otherwise("feed")
    return (
        KeyedTable(spark, folder, RATING_KEY_COLUMNS)
        .read()
        .select(*RATING_COLUMNS, origin.alias("origin"))
    )


def refresh_model(
    ratings: DataFrame, movies: DataFrame, feed: DataFrame, folder: str
) -> Version:
    """Refit a saved model on its original training `ratings` plus all events received so far.

    Each event changes the global mean and therefore every effect, so an exact update requires a
    full refit. Applied events are saved with the model. Nothing is written if the feed has no new
    events.
    """
    output = Output(ratings.sparkSession, folder)
    current_version = output.current()
    events = feed.select("event_id", *RATING_COLUMNS)
    applied_count = 0
    if "events" in current_version.schemas:
        events = events.unionByName(current_version.read("events"))
        applied_count = current_version.read("events").count()
    events = checkpoint(distinct_events(events))
    if events.count() == applied_count:
        return current_version
    train = ratings.select(*RATING_COLUMNS).unionByName(events.drop("event_id"))
    model = fit_effects(train, movies, EffectModel.load(current_version).lam)
    base_version_name = current_version.notes.get("base", current_version.name)
    return output.publish(
        {**model.to_tables(), "events": events}, base=base_version_name
    )


def load_base_model(spark: SparkSession, folder: str) -> EffectModel:
    """Load the model version saved before any refresh applied events to it."""
    output = Output(spark, folder)
    current_version = output.current()
    return EffectModel.load(
        output.version(current_version.notes.get("base", current_version.name))
    )


def diff_models(old_model: EffectModel, new_model: EffectModel) -> DataFrame:
    """Return each term of the new model with its previous value, which is null for new groups."""
    old_terms = old_model.listing().toDF("old_effect", "old_key", "b_old", "n_old")
    join_condition = [
        F.col("effect") == F.col("old_effect"),
        F.col("effect_key").eqNullSafe(F.col("old_key")),
    ]
    joined = new_model.listing().join(old_terms, join_condition, "left")
    return joined.select(
        "effect", "effect_key", "b_old", F.col("b").alias("b_new"), "n"
    )
