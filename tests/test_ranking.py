import random

import pytest
from pyspark.sql import functions as F

from halfstar.operators import ranking
from halfstar.runtime.frames import create_literal_df
from tests.support import collect_sorted, get_physical_plan, session_settings

RNG = random.Random(3)
ROWS = [(row_id, RNG.choice("aaab"), RNG.randrange(40)) for row_id in range(200)]


@pytest.fixture
def rows(spark):
    return create_literal_df(spark, ROWS, "id INT, kind STRING, score INT")


def place(score, group_rows):
    return 1 + sum(other_score > score for _, _, other_score in group_rows)


def test_ties_share_a_rank_and_can_exceed_the_limit(rows):
    expected = [
        (*row, place(row[2], ROWS)) for row in ROWS if place(row[2], ROWS) <= 10
    ]
    assert len(expected) > 10
    assert collect_sorted(ranking.top_with_ties(rows, F.col("score"), 10)) == expected


def test_top_with_ties_ranks_within_each_group(rows):
    ranked_rows = [
        (*row, place(row[2], [other for other in ROWS if other[1] == row[1]]))
        for row in ROWS
    ]
    top_df = ranking.top_with_ties(rows, F.col("score"), 5, by=["kind"])
    assert collect_sorted(top_df) == [row for row in ranked_rows if row[3] <= 5]


def test_first_rows_applies_limit_before_shuffle(rows):
    assert "TakeOrderedAndProject" in get_physical_plan(
        ranking.first_rows(rows, ["score", "id"], 3)
    )
    assert ", 3, Partial" in get_physical_plan(
        ranking.first_rows_per_group(rows, ["kind"], ["id"], 3)
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, rows):
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ranking.with_position(rows, [F.desc("score"), "id"], "position")
        assert collect_sorted(numbered_df) == sorted(
            (*row, position) for position, row in enumerate(sorted_rows, 1)
        )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_rank_is_one_plus_count_of_greater_scores(rows):
    ranked_df = ranking.build_rank_lookup(rows, "score", "place").join(rows)
    assert collect_sorted(ranked_df) == [(*row, place(row[2], ROWS)) for row in ROWS]


def test_flag_lowest_ignores_null_keys(spark):
    df = create_literal_df(spark, [(None,), (2,), (3,)], "key INT")
    flagged_df = ranking.flag_lowest(df, F.col("key"), "flag")
    assert collect_sorted(flagged_df) == [(None, False), (2, True), (3, False)]
