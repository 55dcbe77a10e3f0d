from unittest.mock import Mock

import pytest

from halfstar.operators import matching
from halfstar.operators.bloom import WORD_BYTES, RowFilter
from halfstar.operators.matching import (
    filter_known_keys,
    natural_anti_join,
    natural_left_join,
)
from halfstar.runtime.frames import union_all, create_literal_df
from tests.support import (
    collect_sorted,
    get_physical_plan,
    make_ratings_df,
    session_settings,
)


def test_natural_left_join_matches_nulls_on_all_shared_columns(spark):
    left = create_literal_df(spark, [(1, None), (1, "x"), (2, "x")], "a INT, b STRING")
    right = create_literal_df(
        spark, [(None, 1, 5), ("x", 1, 6), ("x", 1, 7)], "b STRING, a INT, c INT"
    )
    expected = [(1, None, 5), (1, "x", 6), (1, "x", 7), (2, "x", None)]
    assert collect_sorted(natural_left_join(left, right)) == expected


def test_natural_join_raises_without_shared_columns(spark):
    with pytest.raises(ValueError, match="No column in common"):
        natural_left_join(spark.range(1), spark.range(1).toDF("other"))


def test_anti_join_keeps_or_drops_all_duplicates(spark):
    matched = (1, 1, 3.0, None)
    unmatched = (1, 1, 3.0, 5)
    left = make_ratings_df(spark, [matched, unmatched] * 3)
    assert (
        collect_sorted(natural_anti_join(left, make_ratings_df(spark, [matched])))
        == [unmatched] * 3
    )


@pytest.mark.parametrize("larger", [0, 1], ids=["left", "right"])
def test_anti_join_shuffle_size_scales_with_smaller_table(spark, monkeypatch, larger):
    large_df = spark.range(200_000).selectExpr(
        "id", "nullif(id % 3, 0) AS rest", "0D AS zero"
    )
    small_df = spark.range(-500, 500).selectExpr(
        "int(id)", "nullif(id % 3, 0) AS rest", "-0D AS zero"
    )
    monkeypatch.setattr(
        matching, "_stacked", stacked_spy := Mock(wraps=matching._stacked)
    )
    unmatched_df = natural_anti_join(
        *((small_df, large_df) if larger else (large_df, small_df))
    )
    expected = (500, -500) if larger else (199_500, 500)
    assert collect_sorted(unmatched_df.selectExpr("count(*)", "min(id)")) == [expected]
    shuffled_df = stacked_spy.call_args[0][larger]
    assert 500 <= shuffled_df.count() < 1_000
    assert "Python" not in get_physical_plan(
        shuffled_df
    ) and "SortMergeJoin" not in get_physical_plan(shuffled_df)


def test_anti_join_handles_matches_too_large_to_broadcast(spark):
    left = spark.range(30_000).selectExpr("id % 15000 AS key", "id")
    right = spark.range(0, 8_000, 2).toDF("key")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": f"{300 * WORD_BYTES}"}
    ):
        actual = collect_sorted(natural_anti_join(left, right))
    assert actual == [
        row for row in collect_sorted(left) if row[0] % 2 or row[0] >= 8_000
    ]


@pytest.mark.parametrize("limit", ["-1", "1k"])
def test_bloom_filter_is_skipped_above_broadcast_threshold(spark, limit):
    df = spark.range(5_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert RowFilter.of(df, 5_000, df.schema) is None


def test_filter_known_keys_checks_each_key_independently(spark):
    known_df = make_ratings_df(spark, [(1, 10, 3.0), (1, 10, 3.0), (2, 20, 3.0)])
    df = make_ratings_df(
        spark, [(1, 20, 1.0), (1, 20, 1.0), (3, 10, 2.0), (1, 30, 2.0), (10, 1, 2.0)]
    )
    assert collect_sorted(filter_known_keys(df, known_df)) == [(1, 20, 1.0, None)] * 2


def test_union_all_matches_columns_by_name_and_keeps_duplicates(spark):
    df = create_literal_df(spark, [(1, 2)], "a INT, b INT")
    assert collect_sorted(union_all([df, df.select("b", "a")])) == [(1, 2), (1, 2)]
