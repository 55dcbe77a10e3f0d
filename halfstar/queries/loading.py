"""Queries for ingesting the raw exports, stored as tables of text lines, and auditing inputs."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions import text
from halfstar.plans import ingest
from halfstar.reports import audit
from halfstar.runtime.scratch import resolve_output_folder
from halfstar.sources import lines
from halfstar.sources.schemas import MOVIE_COLUMNS
from halfstar.sources.tables import export_table_as_text, read_table, read_tables


def load_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ratings export into a typed table and quarantine invalid lines."""
    output_dir = resolve_output_folder(spark, output)
    export_path = export_table_as_text(spark, data_dir, "rating_lines", output_dir)
    return ingest.load_ratings(spark, export_path, output_dir).read("ratings")


def load_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the catalogue export, deduplicate by movie ID and quarantine rejected lines."""
    output_dir = resolve_output_folder(spark, output)
    export_path = export_table_as_text(spark, data_dir, "movie_lines", output_dir)
    return ingest.load_movies(spark, export_path, output_dir).read("movies")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines of both exports with rejection reasons, so they can be fixed."""
    return lines.get_rejected_lines(
        *read_tables(spark, data_dir, "rating_lines", "movie_lines")
    )


def split_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each catalogue line into three string fields, without validation."""
    fields = text.split_fixed("line", lines.DELIMITER, len(MOVIE_COLUMNS))
    parsed_lines = read_table(spark, data_dir, "movie_lines").select("line_no", *fields)
    return parsed_lines.toDF("line_no", *MOVIE_COLUMNS)


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing catalogue data and holdout keys absent from the training set."""
    return audit.audit_inputs(
        *read_tables(spark, data_dir, "ratings", "movies", "probe_ratings")
    )
