"""Data quality checks for input issues that would distort a study."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.titles import extract_release_year
from halfstar.runtime.frames import union_all
from halfstar.sources.schemas import RATING_KEY_COLUMNS, RATING_COLUMNS


def audit_inputs(
    ratings: DataFrame, movies: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return one row per `finding` with its count `n`, including zero counts.

    Tables are compared with a union and per-key counts instead of a join, so partial aggregation
    reduces a hot key to one row per task before the shuffle.
    """
    n_ratings = F.col("rated")
    n_holdout = F.col("held")
    n_catalogue = F.col("listed")
    row_counts = _count_rows_per_key(RATING_COLUMNS, rated=ratings)
    pair_counts = _count_rows_per_key(RATING_KEY_COLUMNS, rated=ratings, held=holdout)
    user_counts = _count_rows_per_key(["user_id"], rated=ratings, held=holdout)
    movie_counts = _count_rows_per_key(
        ["movie_id"], rated=ratings, held=holdout, listed=movies
    )
    return union_all(
        [
            _aggregate_findings(
                row_counts,
                surplus_copies=F.sum(n_ratings - 1),
                undated=F.sum(F.when(F.isnull("rated_ts"), n_ratings)),
            ),
            _aggregate_findings(
                pair_counts,
                repeated_pairs=F.count_if(n_ratings > 1),
                seen_pair=F.sum(F.when(n_ratings > 0, n_holdout)),
            ),
            _aggregate_findings(
                user_counts, unknown_user=F.sum(F.when(n_ratings == 0, n_holdout))
            ),
            _aggregate_findings(
                movie_counts,
                uncatalogued=F.sum(F.when(n_catalogue == 0, n_ratings)),
                unrated=F.sum(F.when(n_ratings == 0, n_catalogue)),
                unknown_movie=F.sum(F.when(n_ratings == 0, n_holdout)),
            ),
            _aggregate_findings(
                movies,
                no_year=F.count_if(extract_release_year("title").isNull()),
                no_genres=F.count_if(F.isnull("genres") | (F.col("genres") == "")),
            ),
        ]
    )


def _count_rows_per_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per value of `keys`, with one count column for each named table."""
    tagged_dfs, count_exprs = [], []
    for index, (name, df) in enumerate(tables.items()):
        tagged_dfs.append(df.select(*keys, F.lit(index).alias("table")))
        count_exprs.append(F.count_if(F.col("table") == index).alias(name))
    return union_all(tagged_dfs).groupBy(*keys).agg(*count_exprs)


def _aggregate_findings(df: DataFrame, **count_exprs: Column) -> DataFrame:
    totals = df.agg(
        *(F.zeroifnull(expr).alias(name) for name, expr in count_exprs.items())
    )
    return totals.unpivot([], list(count_exprs), "finding", "n")
