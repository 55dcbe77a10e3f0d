import math
import random
from unittest.mock import Mock

import numpy as np
import pytest

from halfstar.operators import ranking, shift
from halfstar.operators.shift import measure_distribution_shift
from halfstar.runtime import parallel
from halfstar.runtime.frames import create_literal_df
from tests.support import collect_sorted, session_settings

# These names collide with internal column names or need quoting.
MEASURES_SCHEMA = "x DOUBLE, lacking DOUBLE, `in.left` BIGINT, column DOUBLE"


@pytest.fixture
def many_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_measures(rng, n_rows, mean, constant_value):
    edge_values = [
        None,
        math.nan,
        math.inf,
        -0.0,
        0.0,
        1e308,
        -1e308,
        7.0,
        7.0,
        7.0,
        7.0,
    ]
    return [
        (rng.gauss(mean), constant_value, rng.randrange(5), rng.choice(edge_values))
        for _ in range(n_rows)
    ]


def reference_ks_statistic(*samples):
    left, right = (
        np.sort([x for x in sample if x is not None and np.isfinite(x)])
        for sample in samples
    )
    if not len(left) or not len(right):
        return len(left), len(right), None, None
    values = np.union1d(left, right)
    ranks = [sample.searchsorted(values, "right") for sample in (left, right)]
    gaps = abs(ranks[0] * len(right) - ranks[1] * len(left))
    return (
        len(left),
        len(right),
        gaps.max() / (len(left) * len(right)),
        values[gaps.argmax()],
    )


def test_ks_statistic_matches_numpy_reference(spark, many_ranges):
    rng = random.Random(1)
    samples = make_measures(rng, 3_000, 0, 1.0), make_measures(rng, 700, 0.5, None)
    left, right = (create_literal_df(spark, rows, MEASURES_SCHEMA) for rows in samples)
    stats_by_column = {
        row[0]: row
        for row in measure_distribution_shift(left, right, left.columns).collect()
    }
    for name, *column_samples in zip(left.columns, *(zip(*rows) for rows in samples)):
        assert stats_by_column[name][1:5] == reference_ks_statistic(*column_samples)
    assert [stats_by_column[name].shifted for name in left.columns] == [
        True,
        None,
        False,
        False,
    ]
    assert stats_by_column["x"].threshold == pytest.approx(
        1.628 * math.sqrt(1 / 3_000 + 1 / 700), 1e-3
    )


def test_max_cdf_gap_ties_resolve_to_lowest_value(spark):
    left, right = (
        create_literal_df(spark, zip(sample), "x INT")
        for sample in ([1, 3, 5], [2, 4, 6])
    )
    assert collect_sorted(
        measure_distribution_shift(left, right, ["x"])["distance", "widest_at"]
    ) == [(1 / 3, 1)]


def test_ks_statistic_is_null_for_empty_tables(spark):
    empty_df = spark.range(0)
    assert collect_sorted(measure_distribution_shift(empty_df, empty_df, ["id"])) == [
        ("id", 0, 0, None, None, None, None)
    ]


@pytest.mark.parametrize("columns", [[], ["name"], ["missing"]])
def test_distribution_shift_requires_numeric_columns(spark, columns):
    df = spark.range(1).selectExpr("'a' AS name")
    with pytest.raises(ValueError, match="column"):
        measure_distribution_shift(df, df, columns)


def test_range_partition_size_is_bounded_at_high_cardinality(spark, monkeypatch):
    monkeypatch.setattr(parallel, "MAX_ROWS_PER_TASK", 3_000)
    monkeypatch.setattr(shift, "BATCHES_AT_ONCE", 1)
    monkeypatch.setattr(
        ranking, "checkpoint", checkpoint_spy := Mock(wraps=ranking.checkpoint)
    )
    result_df = measure_distribution_shift(
        spark.range(24_000), spark.range(6_000, 30_000), ["id"]
    )
    assert collect_sorted(result_df["distance", "widest_at"]) == [(0.25, 5_999)]
    assert (
        max(
            n
            for _, n in collect_sorted(
                checkpoint_spy.call_args.args[0].groupBy("_range").count()
            )
        )
        < 4_000
    )
