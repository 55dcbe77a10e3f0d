"""Streaming ingestion of rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.plans.ingest import QUARANTINE_COLUMNS, route_lines
from halfstar.sources.lines import parse_rating_lines
from halfstar.sources.schemas import RATING_COLUMNS, RATINGS
from halfstar.streaming.feed import Schedule


def stream_load_ratings(
    lines: DataFrame, output: str, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Append valid lines to the ratings table and quarantine invalid lines unchanged.

    Both tables are partitions of one file sink, so each batch commits to both atomically.
    """
    routed = route_lines(parse_rating_lines(lines), "ratings", RATING_COLUMNS)
    return schedule.writer(routed, output).start(
        f"{output}/lines", "parquet", partitionBy="table"
    )


def read_loaded_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Read the ratings loaded so far."""
    return _read(spark, output, "ratings").select(*RATING_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines quarantined so far, with their rejection reasons."""
    return _read(spark, output, "quarantine").select(*QUARANTINE_COLUMNS)


def _read(spark: SparkSession, output: str, table: str) -> DataFrame:
    reader = spark.read.schema(f"{RATINGS}, line STRING, reason STRING, table STRING")
    return reader.parquet(f"{output}/lines").where(F.col("table") == table)
