import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from halfstar.models.effects import fit_effects
from halfstar.models.recommend import user_genre_affinity
from halfstar.operators.skew import (
    Grouped,
    Lookup,
    get_broadcast_threshold,
    hot_key_test,
    measure_bytes,
)
from halfstar.runtime import parallel
from tests.support import collect_sorted, get_physical_plan, session_settings

N_ROWS = 24_000
SIXTEEN_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where key 7 and null each cover a third of the rows as duplicates."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(N_ROWS, numPartitions=16).selectExpr(key_expr, "1 AS amount")


@pytest.fixture
def table(spark):
    return spark.range(1000).selectExpr("nullif(id, 0) AS key", "id + 1 AS value")


def get_max_partition_rows(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("2048b", 2048), ("10MB", 10 << 20)]
)
def test_broadcast_threshold_is_parsed_from_session_config(spark, text, size):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_broadcast_threshold(spark) == size


def test_size_estimate_uses_uncompressed_string_length(spark):
    titles = spark.range(100).selectExpr("id", "repeat('x', 10000) AS title")
    assert 1_000_000 < measure_bytes(titles) < 1_010_000
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        assert not Lookup(titles, "id").fits_broadcast
        assert Lookup(titles.drop("title"), "id").fits_broadcast


def test_small_lookup_uses_broadcast_join_without_shuffle(facts, table):
    plan = get_physical_plan(Lookup(table, "key").join(facts))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_regular_join(
    facts, table, no_broadcasts, how, nulls_match
):
    condition = (
        facts.key.eqNullSafe(table.key) if nulls_match else facts.key == table.key
    )
    expected_df = facts.join(table, condition, how).drop(table.key)
    assert collect_sorted(
        Lookup(table, "key", nulls_match=nulls_match).join(facts, how)
    ) == collect_sorted(expected_df)


def test_salting_distributes_duplicate_rows_across_partitions(
    spark, facts, table, no_broadcasts
):
    with session_settings(spark, SIXTEEN_PARTITIONS_CONF):
        joined_df = Lookup(table, "key").join(facts)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert get_max_partition_rows(facts.join(table, "key", "left")) > N_ROWS / 3
        assert get_max_partition_rows(joined_df) < N_ROWS / 6


def totals(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("total"))


def test_group_aggregates_match_window_without_partition_skew(spark, facts):
    df = facts.fillna(8)
    expected = collect_sorted(
        df.withColumn("total", F.sum("amount").over(Window.partitionBy("key")))
    )
    with session_settings(spark, SIXTEEN_PARTITIONS_CONF):
        grouped = Grouped.by(df, "key", hot_key_test(df, ["key"]))
        assert collect_sorted(grouped.summaries(totals)) == collect_sorted(totals(df))
        assert collect_sorted(grouped.with_summaries(totals)) == expected
        assert get_max_partition_rows(grouped.with_summaries(totals)) < N_ROWS / 6


def test_cached_partitioning_avoids_reshuffle(facts):
    with Grouped.by(facts, "key", None, 3).cached() as grouped:
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(
            grouped.with_summaries(totals)
        )
    assert not grouped.cold.is_cached


def test_detects_all_hot_keys_with_many_shuffle_partitions(spark):
    df = spark.range(6_000_000).selectExpr("id % 1500 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        is_hot = hot_key_test(df, ["key"])
    assert spark.range(2_000).toDF("key").where(is_hot).count() == 1_500


def test_shuffle_join_partition_count_scales_with_row_count(
    facts, table, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(parallel, "MAX_ROWS_PER_TASK", 1_000)
    assert get_max_partition_rows(Lookup(table, "key").join(facts)) < 4_000


def test_genre_affinity_aggregation_has_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(parallel, "MAX_ROWS_PER_TASK", 2_000)
    ratings = spark.range(N_ROWS).selectExpr(
        "id AS user_id", "id % 5 AS movie_id", "3D AS rating"
    )
    movies = spark.range(5).selectExpr("id AS movie_id", "'Saga' AS genres")
    assert (
        get_max_partition_rows(
            user_genre_affinity(fit_effects(ratings), ratings, movies)
        )
        < 4_000
    )
