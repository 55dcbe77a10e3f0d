"""Ingest raw exports into typed tables. Every line is either loaded or quarantined."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.runtime.scratch import checkpoint
from halfstar.sources.lines import parse_movie_lines, parse_rating_lines, read_lines
from halfstar.sources.outputs import Output, Version
from halfstar.sources.schemas import MOVIE_COLUMNS, RATING_COLUMNS

QUARANTINE_COLUMNS = ("line", "reason")


def load_ratings(
    spark: SparkSession, source: str, output: str, **notes: Any
) -> Version:
    """Publish the `ratings` and `quarantine` tables in a single pass over the rating files."""
    parsed = parse_rating_lines(read_lines(spark, source))
    return _publish(parsed, "ratings", RATING_COLUMNS, output, notes)


def load_movies(spark: SparkSession, source: str, output: str, **notes: Any) -> Version:
    """Parse the catalogue files and publish `movies` (deduplicated by id) and `quarantine`."""
    numbered = read_lines(spark, source).withColumn(
        "line_no", F.monotonically_increasing_id()
    )
    return _publish(
        parse_movie_lines(checkpoint(numbered)), "movies", MOVIE_COLUMNS, output, notes
    )


def route_lines(
    parsed: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Tag each parsed line with its destination `table` and null out the other table's columns."""
    is_valid = F.isnull("reason")
    return parsed.select(
        F.when(is_valid, table_name).otherwise("quarantine").alias("table"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in columns),
        *(F.when(~is_valid, F.col(name)).alias(name) for name in QUARANTINE_COLUMNS),
    )


def _publish(
    parsed: DataFrame,
    table_name: str,
    columns: Sequence[str],
    output: str,
    notes: dict[str, Any],
) -> Version:
    columns_by_table = {table_name: columns, "quarantine": QUARANTINE_COLUMNS}
    routed = route_lines(parsed, table_name, columns)
    return Output(parsed.sparkSession, output).publish_routed(
        routed, columns_by_table, **notes
    )
