"""Force the large-table block layout on small inputs and check that results are unchanged."""

from unittest.mock import Mock

import numpy as np
import pytest

from halfstar.cli import get_named_queries
from halfstar.operators import rating_blocks
from halfstar.operators.skew import Lookup, attach
from tests.samples import LARGE_ID, make_edge_case_tables
from tests.support import (
    assert_same_table,
    collect_sorted,
    get_physical_plan,
    make_ratings_df,
    run_sql,
    write_data_folder,
)
from tests.test_queries import get_reference_sql

# One user has half of the ratings. Also includes duplicates, nulls and rarely rated movies.
SKEWED_RATINGS = [
    *((7, n % 50, 1.0 + n % 4) for n in range(1_500)),
    *(
        (LARGE_ID * (n % 3 - 1) + n % 200 * 37, n * n % 701 - 5, 0.5 + n % 5)
        for n in range(1_500)
    ),
    (None, 3, 4.0),
    (9, None, 2.0),
]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(rating_blocks, "BLOCKS_FROM", 0)
    monkeypatch.setattr(rating_blocks, "RATINGS_PER_CHUNK", 1_000)
    monkeypatch.setattr(rating_blocks, "RATINGS_PER_BLOCK", 2_000)


def test_block_join_matches_regular_join_without_shuffling_ratings(spark, small_blocks):
    ratings = make_ratings_df(spark, SKEWED_RATINGS)
    movies = spark.range(-5, 400).selectExpr(
        "nullif(id % 390, 1) movie_id", "array(string(id)) a"
    )
    users = spark.range(3_000).selectExpr("id AS user_id", "nullif(id, 37) / 2 AS b")
    lookups = Lookup(movies, "movie_id"), Lookup(users, "user_id")
    with rating_blocks.in_blocks(ratings, len(SKEWED_RATINGS)) as blocks:
        with rating_blocks.in_blocks(ratings, len(SKEWED_RATINGS)):
            pass
        assert blocks.chunks.storageLevel.useDisk
        joined_df = blocks.attach(*lookups)
        assert blocks.hot_ranges == [0] and blocks.n_blocks == 2
        assert collect_sorted(joined_df) == collect_sorted(attach(ratings, *lookups))
        assert (
            "Exchange" not in get_physical_plan(joined_df).split("InMemoryTableScan")[0]
        )


@pytest.fixture
def odd_folder(spark, tmp_path):
    return write_data_folder(tmp_path, **make_edge_case_tables())


@pytest.fixture
def run_in_blocks(spark, odd_folder, monkeypatch):
    """Return a query runner that forces blocks on the edge-case tables and checks the layout count."""

    def run_query(query_name, n_layouts=1):
        blocks_spy = Mock(wraps=rating_blocks.RatingBlocks)
        monkeypatch.setattr(rating_blocks, "RatingBlocks", blocks_spy)
        monkeypatch.setattr(rating_blocks, "BLOCKS_FROM", 0)
        monkeypatch.setattr(
            rating_blocks,
            "RATINGS_PER_BLOCK",
            len(make_edge_case_tables()["ratings"]) - 1,
        )
        result = get_named_queries()[query_name](spark, odd_folder).toArrow()
        assert blocks_spy.call_count == n_layouts
        return result

    return run_query


def test_extended_effect_scores_uses_one_block_layout(odd_folder, run_in_blocks):
    expected = run_sql(odd_folder, get_reference_sql("extended_effect_scores"))
    assert_same_table(run_in_blocks("extended_effect_scores"), expected)


def test_error_by_support_reuses_block_layout_across_shrinkage_values(
    odd_folder, run_in_blocks
):
    expected = run_sql(odd_folder, get_reference_sql("error_by_support"))
    assert_same_table(run_in_blocks("error_by_support"), expected)


def test_joint_effects_reuses_block_layout_across_iterations(
    spark, odd_folder, run_in_blocks
):
    expected = get_named_queries()["joint_effects"](spark, odd_folder).toArrow()
    assert_same_table(run_in_blocks("joint_effects"), expected, tolerance=1e-6)


def test_genre_audience_matches_reference_with_block_layout(odd_folder, run_in_blocks):
    expected = run_sql(odd_folder, get_reference_sql("genre_audience"))
    assert_same_table(run_in_blocks("genre_audience"), expected)


def test_effect_histograms_match_reference_with_block_layout(odd_folder, run_in_blocks):
    expected = run_sql(odd_folder, get_reference_sql("effect_histograms"))
    assert_same_table(run_in_blocks("effect_histograms"), expected)


def test_genre_effects_match_reference_with_block_layout(odd_folder, run_in_blocks):
    expected = run_sql(odd_folder, get_reference_sql("genre_effects"))
    assert_same_table(run_in_blocks("genre_effects"), expected)


def test_refresh_model_uses_block_layout_for_both_models(odd_folder, run_in_blocks):
    expected = run_sql(odd_folder, get_reference_sql("refresh_model"))
    assert_same_table(run_in_blocks("refresh_model", n_layouts=2), expected)
