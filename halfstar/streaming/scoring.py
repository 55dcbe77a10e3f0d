"""Score streaming ratings with a fitted model. Events never update the model."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import utc_day
from halfstar.functions.scores import rmse_from_totals
from halfstar.models.effects import EffectModel
from halfstar.sources.outputs import Output
from halfstar.streaming.feed import Schedule, start_batch_writer, deduplicate_events
from halfstar.streaming.totals import merge_running_totals

SCORE_COLUMNS = ("event_id", "user_id", "movie_id", "rating", "prediction", "residual")


def stream_score_ratings(
    feed: DataFrame, model: EffectModel, output: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Append each event with its prediction and residual, both null for an unseen user or movie."""
    sink = Output(feed.sparkSession, output)

    def write_batch(events: DataFrame, **notes: Any) -> None:
        sink.append({"scores": model.score(events).select(*SCORE_COLUMNS)}, **notes)

    return start_batch_writer(
        deduplicate_events(feed, schedule), output, write_batch, schedule
    )


def read_scored_events(spark: SparkSession, output: str) -> DataFrame:
    """Read all events scored so far."""
    return Output(spark, output).read_appended("scores")


def stream_daily_rmse(
    feed: DataFrame, model: EffectModel, output: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Incrementally update `daily_errors` with scoring coverage and RMSE per arrival day."""
    sink = Output(feed.sparkSession, output)

    def write_batch(events: DataFrame, **notes: Any) -> None:
        increments = model.score(events).select(
            utc_day(F.unix_seconds("arrived_at")).alias("arrival_day"),
            F.lit(1).alias("n"),
            F.isnotnull("residual").cast("int").alias("n_scored"),
            (F.col("residual") ** 2).alias("sse"),
        )
        totals = merge_running_totals(increments, sink, "daily_errors", ["arrival_day"])
        daily = totals.withColumn("rmse", rmse_from_totals("sse", "n_scored"))
        sink.publish({"daily_errors": daily}, **notes)

    return start_batch_writer(
        deduplicate_events(feed, schedule), output, write_batch, schedule
    )


def read_daily_rmse(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest daily error metrics."""
    daily = Output(spark, output).current().read("daily_errors")
    return daily.select("arrival_day", "n", "n_scored", "rmse")
