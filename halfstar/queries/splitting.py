"""Queries for creating and comparing dataset splits."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import catalogue, draw, holdout, matching
from halfstar.operators.shift import measure_distribution_shift
from halfstar.operators.strata import describe_strata
from halfstar.plans import datasets
from halfstar.runtime.scratch import resolve_output_folder
from halfstar.sources.tables import (
    EXPORT_TABLES,
    export_table_as_text,
    read_table,
    read_tables,
)


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartile strata used for splitting, with their row counts and sample quotas."""
    return describe_strata(read_table(spark, data_dir, "ratings"))


def stratified_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a stratum and flag a seeded 10% sample of each stratum."""
    return draw.stratified_draw(read_table(spark, data_dir, "ratings"))


def three_way_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the train, test and validation sets, and return each rating with its split label."""
    ratings = read_table(spark, data_dir, "ratings")
    splits = datasets.publish_split(ratings, resolve_output_folder(spark, output))
    return holdout.label_sets(splits.tables())


def prepare_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw exports and write dev and validation sets with titles and genres."""
    output_dir = resolve_output_folder(spark, output)
    export_paths = [
        export_table_as_text(spark, data_dir, name, output_dir)
        for name in EXPORT_TABLES
    ]
    return holdout.label_sets(
        datasets.prepare_datasets(spark, *export_paths, output_dir).tables()
    )


def price_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartile strata of line item price, a continuous column."""
    return describe_strata(read_table(spark, data_dir, "lineitem"), "l_extendedprice")


def split_any_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write train and holdout splits of the line items, stratified by price.

    Every order key and part key in the holdout also appears in the training set. Each row is
    returned with its stratum, sample flag and split label.
    """
    line_items = read_table(spark, data_dir, "lineitem")
    output_dir = resolve_output_folder(spark, output)
    splits = datasets.split_table(
        line_items, "l_extendedprice", ["l_orderkey", "l_partkey"], output_dir
    )
    return holdout.label_sets(splits.tables())


def fold_any_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the line items in five cross-validation folds, stratified by price.

    A row is scorable if its order key and part key also appear in other folds.
    """
    line_items = read_table(spark, data_dir, "lineitem")
    output_dir = resolve_output_folder(spark, output)
    published = datasets.fold_table(
        line_items, "l_extendedprice", ["l_orderkey", "l_partkey"], output_dir
    )
    return published.read("folds")


def holdout_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train-to-holdout distribution shift in rating, timestamp and release year.

    A shift makes the holdout error less representative of data from the training distribution.
    """
    movies, *splits = read_tables(spark, data_dir, "movies", "ratings", "probe_ratings")
    release_years = catalogue.split_release_year(movies).select(
        "movie_id", "year_released"
    )
    train_df, holdout_df = (
        catalogue.enrich_ratings(ratings, release_years) for ratings in splits
    )
    shifts = measure_distribution_shift(
        train_df, holdout_df, ["rating", "rated_ts", "year_released"]
    )
    return shifts.withColumnsRenamed({"n_left": "n_train", "n_right": "n_holdout"})


def known_key_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorable holdout ratings, whose user and movie both appear in the training set."""
    return matching.filter_known_keys(
        *read_tables(spark, data_dir, "probe_ratings", "ratings")
    )


def unmatched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings that are not exact duplicates of a training rating."""
    return matching.natural_anti_join(
        *read_tables(spark, data_dir, "probe_ratings", "ratings")
    )


def repair_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move holdout ratings with an unseen user or movie to training, and return both splits."""
    return holdout.repair_holdout(
        *read_tables(spark, data_dir, "ratings", "probe_ratings")
    )
