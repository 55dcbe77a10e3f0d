"""Per-user tables maintained from the rating feed. Each batch upserts only the changed rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.models.effects import MOVIE, USER, EffectModel
from halfstar.operators.events import latest_per_pair
from halfstar.operators.skew import heavy_key_test
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.outputs import Output
from halfstar.sources.schemas import RATING_KEY_COLUMNS
from halfstar.streaming.feed import Schedule, start_batch_writer, deduplicate_events


def stream_latest_ratings(
    feed: DataFrame, output: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Upsert the latest event and the event count for each (user, movie) pair.

    Events are ordered by rating time and then by event id, not by arrival order.
    """
    events = deduplicate_events(feed, schedule)
    latest = latest_per_pair(events, "event_id", "rating", count_as="n_events")
    table = KeyedTable(feed.sparkSession, output, RATING_KEY_COLUMNS)
    return start_batch_writer(latest, output, table.upsert, schedule)


def read_latest_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest rating for each (user, movie) pair."""
    return KeyedTable(spark, output, RATING_KEY_COLUMNS).read()


def stream_user_effects(
    feed: DataFrame, model: EffectModel, output: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Update the effect of each user with events, holding the global mean and movie effects fixed.

    Each user's residual sum and count are kept in the state store. The sum can be recovered from
    a fitted effect and its rating count, so the model's users seed the state once, as initial
    stream input. Later batches read neither the model's user table nor the output table.
    """
    spark = feed.sparkSession
    movie_lookup = model.lookups[MOVIE].variant(model.table(MOVIE))
    hot_key_test = partial(
        heavy_key_test, movie_lookup.rows, movie_lookup.keys, F.col("n_i")
    )
    events = movie_lookup.join_expecting(
        deduplicate_events(feed, schedule), hot_key_test
    )
    residual = F.col("rating") - model.mu - F.zeroifnull("b_i")
    increments = events.select(
        "user_id", residual.alias("total"), F.lit(1).alias("n_new")
    )

    seed_output = Output(spark, f"{output}/_start")
    residual_sum = F.col("b_u") * (F.col("n_u") + model.lam)
    seed_sums = model.table(USER).select("user_id", residual_sum.alias("total"), "n_u")
    seed_version = seed_output.latest() or seed_output.publish({"sums": seed_sums})
    seed_stream = spark.readStream.schema(seed_sums.schema).parquet(
        seed_version.location("sums")
    )

    n_new = F.zeroifnull(F.sum("n_new"))
    n_u = F.zeroifnull(F.sum("n_u")) + n_new
    per_user = increments.unionByName(seed_stream, allowMissingColumns=True).groupBy(
        "user_id"
    )
    effects = per_user.agg(
        (F.sum("total") / (n_u + model.lam)).alias("b_u"),
        n_u.alias("n_u"),
        n_new.alias("n_new"),
    )
    table = KeyedTable(spark, output, ["user_id"])
    return start_batch_writer(
        effects.where("n_new > 0"), output, table.upsert, schedule
    )


def read_user_effects(spark: SparkSession, output: str) -> DataFrame:
    """Read the current effect of each user with events."""
    return KeyedTable(spark, output, ["user_id"]).read()
