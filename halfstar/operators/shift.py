"""Whether two tables, such as a training set and its hold-out, have the same distributions.

The measure is the exact two-sample Kolmogorov-Smirnov distance: the widest gap between the shares
of the two tables that lie at or below some value. Distinct values are counted first and then summed
up range by range, so neither a continuous column nor one very common value overloads a task.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from halfstar.operators.quantiles import finite
from halfstar.operators.ranking import with_prefix_sums
from halfstar.runtime.frames import union_all, create_literal_df
from halfstar.runtime.parallel import estimate_task_count
from halfstar.runtime.scratch import stage

BATCHES_AT_ONCE = 50
LEVELS = "column INT, x DOUBLE, in_left BIGINT, in_right BIGINT"
EXTENTS = """
    column INT, column_name STRING,
    n_left BIGINT, n_right BIGINT, left_origin BIGINT, right_origin BIGINT
"""
# The gap times both sizes. As whole numbers, equal gaps tie exactly.
SCALED_GAP = """abs(
    cast(left_before + in_left - left_origin AS DECIMAL(19)) * n_right
    - cast(right_before + in_right - right_origin AS DECIMAL(19)) * n_left
)"""


def measure_distribution_shift(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    significance: float = 0.01,
) -> DataFrame:
    """Per numeric `column_name`, the `distance` between its `n_left` and `n_right` finite values.

    `widest_at` is the lowest value at which that gap is reached. A column has `shifted` if the
    distance exceeds the `threshold`. Many independent rows of one distribution do so with a chance
    of at most `significance`, and rows that come in clusters, such as a user's, more often. If a
    table has no finite value in the column, these four are null.

    Values are taken as doubles. However many columns there are, each table is read once.
    """
    if not columns or not 0 < significance < 1:
        raise ValueError(
            "Name at least one column, and a significance between 0 and 1."
        )
    sides = union_all(
        [
            _unpivot_finite_values(left, columns, True),
            _unpivot_finite_values(right, columns, False),
        ]
    )
    tallies = stage(_compute_partial_counts(sides))
    tasks = estimate_task_count(left.sparkSession, tallies.count())
    counts = (F.sum(name).alias(name) for name in ("in_left", "in_right"))
    levels = stage(
        tallies.repartition(tasks, "column", "x").groupBy("column", "x").agg(*counts)
    )
    sizes = {"left_before": F.col("in_left"), "right_before": F.col("in_right")}
    placed = with_prefix_sums(levels, ["column", "x"], sizes, n_ranges=tasks)

    extents = _compute_column_offsets(levels, columns)
    comparable = placed.join(
        F.broadcast(extents.where("n_left > 0 AND n_right > 0")), "column"
    )
    precedence = F.struct((-F.expr(SCALED_GAP)).alias("gap"), "x")
    widest = comparable.groupBy("column").agg(F.min(precedence).alias("widest"))
    n_pairs = F.col("n_left").cast("double") * F.col("n_right")
    distance = F.try_divide(F.abs("widest.gap"), n_pairs)
    variance = F.try_divide(F.col("n_left") + F.col("n_right"), n_pairs)
    threshold = F.sqrt(variance * math.log(2 / significance) / 2)
    return extents.join(widest, "column", "left").select(
        "column_name",
        "n_left",
        "n_right",
        distance.alias("distance"),
        F.col("widest.x").alias("widest_at"),
        threshold.alias("threshold"),
        (distance > threshold).alias("shifted"),
    )


def _unpivot_finite_values(
    table: DataFrame, columns: Sequence[str], is_left: bool
) -> DataFrame:
    """Every finite value `x`, with the number of its `column`."""
    for name in columns:
        if name not in table.columns or not isinstance(
            table.schema[name].dataType, NumericType
        ):
            raise ValueError(f"Both tables must have a numeric column called {name}.")
    listed = ", ".join(
        f"{number}, {finite(name)}" for number, name in enumerate(columns)
    )
    values = table.selectExpr(f"stack({len(columns)}, {listed}) AS (column, x)")
    return values.where(F.isnotnull("x")).withColumn("is_left", F.lit(is_left))


def _compute_partial_counts(sides: DataFrame) -> DataFrame:
    """Count the values of a few batches at a time. An aggregate would hold a whole scan's."""
    at_once = BATCHES_AT_ONCE

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(batches, at_once):
            groups = pa.Table.from_batches(some).group_by(
                ["column", "x"], use_threads=False
            )
            sums = groups.aggregate([("in_left", "sum"), ("in_right", "sum")])
            names = [name.removesuffix("_sum") for name in sums.column_names]
            yield from sums.rename_columns(names).select(
                some[0].column_names
            ).to_batches()

    ones = "tinyint(is_left) AS in_left", "tinyint(NOT is_left) AS in_right"
    return sides.selectExpr("column", "x", *ones).mapInArrow(tally, LEVELS)


def _compute_column_offsets(levels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many values each table has in it, and in the columns before it."""
    totals = levels.groupBy("column").sum("in_left", "in_right").collect()
    sizes = {number: own for number, *own in totals}
    rows, left_origin, right_origin = [], 0, 0
    for number, name in enumerate(columns):
        n_left, n_right = sizes.get(number, (0, 0))
        rows.append((number, name, n_left, n_right, left_origin, right_origin))
        left_origin = left_origin + n_left
        right_origin = right_origin + n_right
    return create_literal_df(levels.sparkSession, rows, EXTENTS)
