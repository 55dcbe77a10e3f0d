"""Exact distinct ID counts using bitmaps of one 64-bit word each.

Nearby IDs share a word, so dense IDs shuffle fewer rows than there are IDs. Sparse IDs take one row
each, as they would without bitmaps. Spark's built-in bitmaps would take 4 KB per sparse ID.

Rows are shuffled by word, so a skewed group still spreads across all tasks, and duplicates of a hot
ID are combined map-side. Set intersections are also computed per word, without a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.runtime.frames import quoted


def build_id_bitmaps(
    df: DataFrame, id_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a `bits` bitmap per `column` index and `word`, where bit k marks ID 64 * word + k.

    Bitmaps are built per group. The `group_cols` come first in the output, as k0, k1 and so on.
    """
    stack_args = ", ".join(
        f"{index}, bigint({quoted(name)})" for index, name in enumerate(id_cols)
    )
    stack_expr = f"stack({len(id_cols)}, {stack_args})"
    key_aliases = [f"k{index}" for index in range(len(group_cols))]
    return (
        df.selectExpr(*map(quoted, group_cols), stack_expr)
        .toDF(*key_aliases, "column", "id")
        .where("id IS NOT NULL")
        .groupBy(*key_aliases, "column", F.shiftright("id", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
    )


def count_distinct_ids(
    df: DataFrame, id_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct non-null IDs in each of `id_cols`.

    Returns a single row or, with `group_cols`, one row per group with at least one ID. A null
    grouping key forms its own group.
    """
    counts = [
        F.zeroifnull(F.sum(F.when(F.col("column") == index, F.bit_count("bits"))))
        for index in range(len(id_cols))
    ]
    bitmaps = build_id_bitmaps(df, id_cols, group_cols)
    return (
        bitmaps.groupBy(*bitmaps.columns[: len(group_cols)])
        .agg(*counts)
        .toDF(*group_cols, *id_cols)
    )


def compute_turnover(df: DataFrame, id_col: str, period_col: str) -> DataFrame:
    """Count the active IDs (`n_active`) in each non-empty `period`, split by retention status.

    An ID counts as `n_new` if it is in no earlier period, `n_retained` if it is in the previous
    one, and `n_returning` otherwise. Periods are consecutive integers. Rows with a null ID or
    period are ignored.
    """
    metric_masks = {
        "n_active": "bits",
        "n_new": "newcomers",
        "n_retained": "bits & previous",
        "n_returning": "bits & ~newcomers & ~previous",
    }
    counts = [
        F.sum(F.bit_count(F.expr(mask))).alias(name)
        for name, mask in metric_masks.items()
    ]
    return _build_period_bitmaps(df, id_col, period_col).groupBy("period").agg(*counts)


def compute_cohort_sizes(df: DataFrame, id_col: str, period_col: str) -> DataFrame:
    """Count active IDs (`n_active`) per `cohort` (first period seen) and `period`, omitting zeros.

    Each ID belongs to one cohort, so a word holds at most 64 cohorts for any number of periods.
    """
    cohort_entry = F.expr(
        "if(newcomers != 0, struct(period AS cohort, newcomers), NULL)"
    )
    cohorts_to_date = F.collect_list(cohort_entry).over(
        Window.partitionBy("word").orderBy("period")
    )
    return (
        _build_period_bitmaps(df, id_col, period_col)
        .withColumn("arrivals", cohorts_to_date)
        .select("period", "bits", F.inline("arrivals"))
        .where("bits & newcomers != 0")
        .groupBy("cohort", "period")
        .agg(F.expr("sum(bit_count(bits & newcomers)) AS n_active"))
    )


def _build_period_bitmaps(df: DataFrame, id_col: str, period_col: str) -> DataFrame:
    """Build activity bitmaps per word and period.

    `bits` holds the active IDs, `newcomers` the first-seen IDs and `previous` the IDs active in
    the preceding period.
    """
    bitmaps = build_id_bitmaps(df, [id_col], [period_col]).withColumnRenamed(
        "k0", "period"
    )
    window = Window.partitionBy("word").orderBy("period")
    seen_bits = F.bit_or("bits").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_consecutive = F.lag("period").over(window) + 1 == F.col("period")
    return bitmaps.where(F.isnotnull("period")).withColumns(
        {
            "newcomers": F.col("bits").bitwiseAND(
                F.bitwise_not(F.zeroifnull(seen_bits))
            ),
            "previous": F.when(is_consecutive, F.lag("bits").over(window)).otherwise(0),
        }
    )
