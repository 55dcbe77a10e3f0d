"""Publish training and evaluation datasets as separate tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.holdout import (
    Split,
    stratified_folds,
    stratified_split,
    three_way_split,
    two_way_split,
)
from halfstar.operators.skew import Lookup
from halfstar.plans.ingest import load_movies, load_ratings
from halfstar.runtime.parallel import run_concurrently
from halfstar.sources.outputs import Output, Version


def prepare_datasets(
    spark: SparkSession, rating_files: str, movie_files: str, output: str, seed: int = 1
) -> Version:
    """Build the `dev` and `validation` tables from raw exports, enriched with titles and genres.

    Ingested tables and their quarantine tables are written to the `ratings` and `movies`
    subfolders, and the two splits to `sets`. The catalogue is joined last so that the split does
    not shuffle text columns.
    """
    ratings_version, movies_version = run_concurrently(
        spark,
        lambda: load_ratings(spark, rating_files, f"{output}/ratings"),
        lambda: load_movies(spark, movie_files, f"{output}/movies"),
    )
    dev, validation = two_way_split(ratings_version.read("ratings"), seed)
    movie_lookup = Lookup(movies_version.read("movies"), "movie_id")
    tables = {
        "dev": movie_lookup.join(dev),
        "validation": movie_lookup.join(validation),
    }
    return Output(spark, f"{output}/sets").publish(tables)


def publish_split(
    ratings: DataFrame, output: str, seed: int = 1, **notes: Any
) -> Version:
    """Split the ratings and publish the tables `train`, `test` and `validation`."""
    tables = three_way_split(ratings, seed)._asdict()
    return Output(ratings.sparkSession, output).publish(tables, **notes)


def split_table(
    table: DataFrame, target: str, keys: Sequence[str], output: str, **settings: Any
) -> Version:
    """Split a table and publish `train` and `holdout`. See `stratified_split` for settings."""
    train, holdout = stratified_split(table, target, keys, **settings)
    tables = {"train": train, "holdout": holdout}
    return Output(table.sparkSession, output).publish(
        tables, target=target, keys=keys, **settings
    )


def fold_table(
    table: DataFrame, target: str, keys: Sequence[str], output: str, **settings: Any
) -> Version:
    """Assign cross-validation folds and publish `folds`. See `stratified_folds` for settings."""
    tables = {"folds": stratified_folds(table, target, keys, **settings)}
    return Output(table.sparkSession, output).publish(
        tables, target=target, keys=keys, **settings
    )


def read_split(version: Version) -> Split:
    """Read the train, test and validation sets written by `publish_split`."""
    return Split(**version.tables())
