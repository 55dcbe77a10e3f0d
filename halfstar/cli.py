"""Rating analytics and rating prediction on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.tuning import build_lambda_grid
from halfstar.operators.shift import measure_distribution_shift
from halfstar.operators.strata import HOLDOUT_SHARE, QUARTERS
from halfstar.plans import training
from halfstar.plans.datasets import fold_table, split_table
from halfstar.plans.study import run_study
from halfstar.queries import (
    diagnosing,
    estimating,
    evaluating,
    exploring,
    fitting,
    loading,
    recommending,
    splitting,
    updating,
)
from halfstar.runtime.session import build_session, local_session
from halfstar.sources import schemas
from halfstar.sources.outputs import Output
from halfstar.streaming.feed import Schedule, read_text_stream
from halfstar.streaming.loading import stream_load_ratings

QUERY_MODULES = (
    loading,
    splitting,
    exploring,
    estimating,
    fitting,
    evaluating,
    diagnosing,
    recommending,
    updating,
)
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    options.run(options)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    study = add_command("study", _study)
    study.add_argument(
        "--ratings", required=True, help="rating export: file, folder or pattern"
    )
    study.add_argument(
        "--movies", required=True, help="catalogue export: file, folder or pattern"
    )
    study.add_argument("--output", required=True, help="folder for all stages")
    study.add_argument(
        "--seed", type=int, default=1, help="seed of the two hold-out draws"
    )
    study.add_argument(
        "--lambdas",
        type=float,
        nargs=3,
        default=(),
        metavar=("START", "STOP", "STEP"),
        help="shrinkage values to try (default: 0 10 0.25)",
    )

    score = add_command("score", _score)
    score.add_argument(
        "--model", required=True, help="model folder, such as a study's model/"
    )
    score.add_argument("--ratings", required=True, help="Parquet ratings")
    score.add_argument("--output", required=True, help="folder for the scores")

    split = add_command("split", _split)
    split.add_argument("--table", required=True, help="Parquet file or folder")
    split.add_argument("--target", required=True, help="numeric column to stratify on")
    split.add_argument(
        "--keys", nargs="*", default=[], help="columns whose values train must know"
    )
    split.add_argument(
        "--ids", nargs="*", default=[], help="columns to hash (default: all)"
    )
    size = split.add_mutually_exclusive_group()
    size.add_argument(
        "--share", type=float, default=HOLDOUT_SHARE, help="of each stratum to draw"
    )
    size.add_argument(
        "--folds", type=int, help="number the rows into folds instead of two sets"
    )
    split.add_argument("--groups", type=int, default=QUARTERS, help="strata to aim for")
    split.add_argument("--seed", type=int, default=1, help="seed of the draw")
    split.add_argument(
        "--output", required=True, help="folder for the sets or the folds"
    )

    compare = add_command("compare", _compare)
    compare.add_argument(
        "--left", required=True, help="Parquet file or folder, such as train"
    )
    compare.add_argument("--right", required=True, help="another, such as the hold-out")
    compare.add_argument(
        "--columns", nargs="+", required=True, help="numeric columns of both"
    )

    watch = add_command("watch", _watch)
    watch.add_argument(
        "--landing", required=True, help="folder in which rating files arrive"
    )
    watch.add_argument(
        "--output", required=True, help="folder for ratings and quarantine"
    )
    watch.add_argument(
        "--every", help="such as '1 minute' (default: stop after the backlog)"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of Parquet tables")
    query.add_argument("--output", help="folder to publish the result in")

    add_command("list", _list)
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return local_session(options.local) if options.local else build_session()


def _study(options: argparse.Namespace) -> None:
    """Run or resume the whole study on two raw exports, and show its results."""
    version = run_study(
        _create_session(options),
        options.ratings,
        options.movies,
        options.output,
        options.seed,
        build_lambda_grid(*options.lambdas),
    )
    version.read("results").orderBy("step").show(truncate=False)


def _score(options: argparse.Namespace) -> None:
    """Score ratings with a saved model, and print where the scores are."""
    ratings = (
        _create_session(options).read.schema(schemas.RATINGS).parquet(options.ratings)
    )
    print(
        training.score_ratings(ratings, options.model, options.output).location(
            "scores"
        )
    )


def _split(options: argparse.Namespace) -> None:
    """Split any table into train and hold-out sets or into folds, and print where they are."""
    if options.folds is None:
        split_fn = partial(split_table, share=options.share)
    else:
        split_fn = partial(fold_table, folds=options.folds)
    splits = split_fn(
        _create_session(options).read.parquet(options.table),
        options.target,
        options.keys,
        options.output,
        id_cols=options.ids,
        seed=options.seed,
        groups=options.groups,
    )
    print(*map(splits.location, splits.schemas), sep="\n")


def _compare(options: argparse.Namespace) -> None:
    """Show how far the distributions of some columns differ between two tables."""
    left, right = map(
        _create_session(options).read.parquet, (options.left, options.right)
    )
    shifts = measure_distribution_shift(left, right, options.columns)
    shifts.orderBy("distance", ascending=False).show(
        len(options.columns), truncate=False
    )


def _watch(options: argparse.Namespace) -> None:
    """Load rating files as they arrive."""
    lines = read_text_stream(_create_session(options), options.landing)
    stream_load_ratings(
        lines, options.output, Schedule(options.every)
    ).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run one query on a data folder, and show its first rows."""
    spark = _create_session(options)
    query = get_named_queries()[options.name]
    if options.output is None:
        result = query(spark, options.data)
    elif "output" in inspect.signature(query).parameters:
        result = query(spark, options.data, options.output)
    else:
        tables = {options.name: query(spark, options.data)}
        result = Output(spark, options.output).publish(tables).read(options.name)
    result.show(MAX_DISPLAY_ROWS, truncate=70)


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in get_named_queries().items():
        print(f"{name:31} {inspect.getdoc(query).splitlines()[0]}")
