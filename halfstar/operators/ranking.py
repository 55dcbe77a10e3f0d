"""Top-k and ranking operators that never sort a large table or group in a single task."""

from collections.abc import Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.skew import Lookup
from halfstar.runtime.frames import create_literal_df
from halfstar.runtime.scratch import checkpoint

SortOrder = Sequence[Column | str]


def first_rows(rows: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first `k` rows in sort order, numbered from 1 in `place`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).withColumn("place", row_number)


def first_rows_per_group(
    rows: DataFrame, by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `place`.

    Spark also applies the limit before the shuffle, so each task sends at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(F.col("place") <= k)


def top_with_ties(
    rows: DataFrame, score: Column, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows per group by `score`, including ties, which share a rank in `place`.

    Ranks are computed on the top `k` distinct scores, so any number of tied rows stays distributed.
    `rows` is scanned twice.
    """
    scored = rows.withColumn("_score", score)
    order_by = [F.desc("_score")]
    score_counts = scored.groupBy(*by, "_score").agg(F.count("*").alias("_rows"))
    n_higher = F.sum("_rows").over(Window.partitionBy(*by).orderBy(*order_by)) - F.col(
        "_rows"
    )
    ranks = (
        first_rows_per_group(score_counts, by, order_by, k)
        .withColumn("place", n_higher + 1)
        .where(F.col("place") <= k)
        .select(*by, "_score", F.col("place").cast("int"))
    )
    if not by:
        return scored.join(F.broadcast(ranks), "_score").drop("_score")
    return Lookup.computed(ranks, *by, "_score").join(scored, "inner").drop("_score")


def with_position(
    rows: DataFrame, order_by: SortOrder, name: str, weight: str | None = None
) -> DataFrame:
    """Add column `name`: 1 plus the count or total `weight` of preceding rows. Requires no ties."""
    return with_prefix_sums(
        rows, order_by, {name: F.col(weight) if weight else F.lit(1)}, start=1
    )


def with_prefix_sums(
    rows: DataFrame,
    order_by: SortOrder,
    sum_exprs: Mapping[str, Column],
    start: int = 0,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum, offset by `start`, for each named integer expression.

    `order_by` must have no ties. Rows are range-partitioned and summed in parallel, with each
    partition offset by the totals of earlier ones. Only one row of totals per partition is
    collected to the driver. If `n_ranges` is omitted, Spark chooses the number of partitions.
    """
    partitioned = rows.repartitionByRange(*([n_ranges] if n_ranges else []), *order_by)
    with_range_id = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    totals = sorted(
        with_range_id.groupBy("_range").agg(*map(F.sum, sum_exprs.values())).collect()
    )
    offsets = []
    running_totals = [start] * len(sum_exprs)
    for range_id, *range_totals in totals:
        offsets.append((range_id, running_totals))
        running_totals = list(map(add, running_totals, range_totals))
    offsets_df = create_literal_df(
        rows.sparkSession, offsets, "_range INT, _starts ARRAY<BIGINT>"
    )
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = [
        (
            F.col("_starts")[index] + F.zeroifnull(F.sum(expr).over(preceding_window))
        ).alias(name)
        for index, (name, expr) in enumerate(sum_exprs.items())
    ]
    # Partition by id because hash partitioning would put several ranges in one task.
    repartitioned = with_range_id.repartitionById(
        totals[-1][0] + 1 if totals else 1, "_range"
    )
    return repartitioned.join(F.broadcast(offsets_df), "_range").select(
        *rows.columns, *prefix_sums
    )


def build_rank_lookup(rows: DataFrame, score: str, name: str) -> Lookup:
    """Map each value of `score` to its rank: 1 plus the number of rows with a greater value."""
    score_counts = rows.groupBy(score).agg(F.count("*").alias("_rows"))
    ranks = with_position(score_counts, [F.desc(score)], name, weight="_rows")
    return Lookup.computed(ranks.drop("_rows"), score)


def flag_lowest(rows: DataFrame, key: Column, name: str) -> DataFrame:
    """Flag the rows with the lowest non-null `key`.

    Use only on tables whose size is bounded by a setting or format, such as a tuning curve.
    """
    packed = rows.agg(
        F.collect_list(F.struct("*")).alias("_rows"), F.min(key).alias("_lowest")
    )
    is_lowest = F.coalesce(key == F.col("_lowest"), F.lit(False))
    return packed.select(F.inline("_rows"), "_lowest").select(
        *rows.columns, is_lowest.alias(name)
    )
