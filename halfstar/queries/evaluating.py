"""Queries for regularization tuning, additive model evaluation and the end-to-end study."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import resampling, tuning
from halfstar.models.extended import evaluate_extended_effects
from halfstar.operators.holdout import three_way_split
from halfstar.plans import training
from halfstar.plans.selection import select_model
from halfstar.plans.study import run_study
from halfstar.queries._shared import score_holdout
from halfstar.runtime.scratch import resolve_output_folder
from halfstar.sources.outputs import Output
from halfstar.sources.tables import EXPORT_TABLES, export_table_as_text, read_tables

HOLDOUT = ("ratings", "probe_ratings")


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE of the baseline model, which always predicts the global mean."""
    return tuning.evaluate_mean_model(*read_tables(spark, data_dir, *HOLDOUT))


def lambda_sweep_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie model's holdout RMSE for each lambda."""
    return tuning.sweep_movie(*read_tables(spark, data_dir, *HOLDOUT))


def lambda_sweep_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie and user model's holdout RMSE for each lambda."""
    return tuning.sweep_movie_user(*read_tables(spark, data_dir, *HOLDOUT))


def lambda_sweep_movie_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's holdout RMSE for each lambda."""
    return tuning.sweep_movie_user_genre(
        *read_tables(spark, data_dir, *HOLDOUT, "movies")
    )


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's best lambda from a grid search, with its holdout RMSE."""
    return tuning.tune_lambda(
        *read_tables(spark, data_dir, *HOLDOUT, "movies")
    ).to_frame(spark)


def refine_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's best lambda on the coarse grid and refined to the nearest 0.01."""
    return tuning.refine_lambda(*read_tables(spark, data_dir, *HOLDOUT, "movies"))


def separate_lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE for each combination of movie lambda and user lambda."""
    return tuning.search_separate_lambdas(*read_tables(spark, data_dir, *HOLDOUT))


def tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best lambda and RMSE for the models with one, two and three effects."""
    return tuning.compare_models(
        *read_tables(spark, data_dir, *HOLDOUT, "movies")
    ).tuned_models()


def model_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reduction in holdout RMSE from adding each effect, then regularization."""
    return tuning.compare_models(
        *read_tables(spark, data_dir, *HOLDOUT, "movies")
    ).gains()


def extended_effect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE as each effect is added, including release year and rating month."""
    return evaluate_extended_effects(*read_tables(spark, data_dir, *HOLDOUT, "movies"))


def kfold_lambda_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's five-fold cross-validated RMSE for each lambda."""
    return resampling.kfold_lambda_curve(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's RMSE for a model trained only on earlier years."""
    return resampling.yearly_backtest(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def split_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE for five seeds to measure sensitivity to the random split."""
    return resampling.split_seed_stability(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE with a 95% bootstrap confidence interval to show its precision."""
    return resampling.bootstrap_rmse_interval(score_holdout(spark, data_dir))


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings, tune the full model on the test set and score it on the validation set."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return training.final_validation(three_way_split(ratings), movies).score.to_frame(
        spark
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the ratings, then write the tuning curves and the RMSE of all seven models."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    _, tables = training.leaderboard(three_way_split(ratings), movies)
    return (
        Output(spark, resolve_output_folder(spark, output))
        .publish(tables)
        .read("results")
    )


def select_final_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the best of four model families on the test set and write its validation RMSE."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    tables = {"results": select_model(three_way_split(ratings), movies)}
    return (
        Output(spark, resolve_output_folder(spark, output))
        .publish(tables)
        .read("results")
    )


def run_full_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every stage of the study on the raw exports, and return the written results table."""
    output_dir = resolve_output_folder(spark, output)
    export_paths = [
        export_table_as_text(spark, data_dir, name, output_dir)
        for name in EXPORT_TABLES
    ]
    return run_study(spark, *export_paths, output_dir).read("results")
