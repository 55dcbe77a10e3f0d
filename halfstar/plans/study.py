"""End-to-end study pipeline, from the two raw exports to the results table.

Each stage publishes to its own output subfolder and records its inputs as metadata. Stages with
unchanged inputs are skipped, so an interrupted run resumes where it stopped, and a new catalogue
does not cause the ratings to be reloaded or split again.

    ratings/      ratings, quarantine
    movies/       movies, quarantine
    sets/         train, test, validation
    exploration/  the exploration report for train and test combined
    diagnostics/  effect_histograms, largest_residuals, best_and_worst_movies
    model/        the final model, tuning_curves, results
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.tuning import LAMBDA_GRID
from halfstar.operators.holdout import Split
from halfstar.plans.datasets import publish_split, read_split
from halfstar.plans.ingest import load_movies, load_ratings
from halfstar.plans.reporting import publish_diagnostics, publish_exploration
from halfstar.plans.training import leaderboard
from halfstar.runtime.parallel import run_concurrently
from halfstar.sources.lines import fingerprint_files
from halfstar.sources.outputs import Output, Version

log = logging.getLogger(__name__)


def run_study(
    spark: SparkSession,
    rating_files: str,
    movie_files: str,
    output: str,
    seed: int = 1,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> Version:
    """Run any missing or stale stages and return the version containing the model and results."""

    def run_stage(
        name: str, inputs: list[Any], publish: Callable[..., Version]
    ) -> Version:
        stage_dir = f"{output}/{name}"
        latest_version = Output(spark, stage_dir).latest()
        if latest_version is not None and latest_version.notes.get("inputs") == inputs:
            log.info("Stage %s is up to date", name)
            return latest_version
        log.info("Running stage %s", name)
        return publish(stage_dir, inputs=inputs)

    rating_inputs = [fingerprint_files(spark, rating_files)]
    movie_inputs = [fingerprint_files(spark, movie_files)]
    ratings_version, movies_version = run_concurrently(
        spark,
        lambda: run_stage(
            "ratings", rating_inputs, partial(load_ratings, spark, rating_files)
        ),
        lambda: run_stage(
            "movies", movie_inputs, partial(load_movies, spark, movie_files)
        ),
    )
    ratings = ratings_version.read("ratings")
    movies = movies_version.read("movies")
    split_version = run_stage(
        "sets", [*rating_inputs, seed], partial(publish_split, ratings, seed=seed)
    )
    train, test, _ = split = read_split(split_version)

    shared_inputs = [*rating_inputs, *movie_inputs, seed]
    dev = train.unionByName(test)
    model_version, *_ = run_concurrently(
        spark,
        lambda: run_stage(
            "model",
            [*shared_inputs, *lambdas],
            partial(_publish_model, split, movies, lambdas),
        ),
        lambda: run_stage(
            "exploration", shared_inputs, partial(publish_exploration, dev, movies)
        ),
        lambda: run_stage(
            "diagnostics",
            shared_inputs,
            partial(publish_diagnostics, train, test, movies),
        ),
    )
    return model_version


def _publish_model(
    split: Split, movies: DataFrame, lambdas: Sequence[float], output: str, **notes: Any
) -> Version:
    model, tables = leaderboard(split, movies, lambdas)
    return Output(model.spark, output).publish({**model.to_tables(), **tables}, **notes)
