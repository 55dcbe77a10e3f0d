"""Streaming popularity metrics: top movies and daily statistics per genre."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import SECONDS_PER_DAY, is_later_by, utc_day
from halfstar.functions.genres import distinct_genre_tokens
from halfstar.operators.catalogue import movie_totals, join_catalogue
from halfstar.operators.skew import Lookup
from halfstar.reports.exploration import TOP_LIST_LENGTH, top_movies
from halfstar.sources.outputs import Output
from halfstar.streaming.feed import Schedule, start_batch_writer, deduplicate_events
from halfstar.streaming.totals import merge_running_totals


def stream_top_movies(
    feed: DataFrame,
    movies: DataFrame,
    output: str,
    schedule: Schedule = Schedule(),
    k: int = TOP_LIST_LENGTH,
) -> StreamingQuery:
    """Incrementally update the `top_movies` table.

    A movie's popularity never decreases, so the only candidates are the previous top k and the
    movies updated in the current batch. Totals for all other movies stay in the state store.
    """
    sink = Output(feed.sparkSession, output)

    def write_batch(totals: DataFrame, **notes: Any) -> None:
        if previous := sink.latest():
            candidates = totals.unionByName(
                previous.read("top_movies").select(*totals.columns)
            )
            totals = (
                candidates.groupBy("movie_id").max("n", "s").toDF("movie_id", "n", "s")
            )
        top_k = join_catalogue(
            top_movies(totals, k), movies.select("movie_id", "title")
        )
        sink.publish({"top_movies": top_k}, **notes)

    return start_batch_writer(
        movie_totals(deduplicate_events(feed, schedule)), output, write_batch, schedule
    )


def read_top_movies(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest version of the `top_movies` table."""
    return Output(spark, output).current().read("top_movies")


def stream_daily_genre_counts(
    feed: DataFrame, movies: DataFrame, output: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Incrementally update the `daily_genres` table.

    Events are aggregated by rating date however late they arrive, so late data updates past days.
    `n_late` counts events that arrived over a day late. Events with a null `rated_ts` are excluded.
    """
    sink = Output(feed.sparkSession, output)
    genre_lookup = Lookup(movies.select("movie_id", "genres"), "movie_id")

    def write_batch(events: DataFrame, **notes: Any) -> None:
        rated_ts = F.col("rated_ts")
        increments = genre_lookup.join(events.where(rated_ts.isNotNull())).select(
            utc_day(rated_ts).alias("rated_day"),
            F.explode_outer(distinct_genre_tokens("genres")).alias("genre"),
            F.lit(1).alias("n"),
            F.col("rating").alias("rating_sum"),
            is_later_by(F.col("arrived_at"), rated_ts, SECONDS_PER_DAY)
            .cast("int")
            .alias("n_late"),
        )
        totals = merge_running_totals(
            increments, sink, "daily_genres", ["rated_day", "genre"]
        )
        daily = totals.withColumn("mean_rating", F.col("rating_sum") / F.col("n"))
        sink.publish({"daily_genres": daily}, **notes)

    return start_batch_writer(
        deduplicate_events(feed, schedule), output, write_batch, schedule
    )


def read_daily_genre_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest daily statistics per genre."""
    daily = Output(spark, output).current().read("daily_genres")
    return daily.select("rated_day", "genre", "n", "mean_rating", "n_late")
