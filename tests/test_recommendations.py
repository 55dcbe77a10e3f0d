import random

import numpy as np
import pytest
from halfstar.operators import unrated
from tests.support import collect_sorted, make_ratings_df

MOVIE_IDS = range(60)
RNG = random.Random(4)
# From a user without ratings to one who has rated every movie.
HISTORY_SIZES = [0, 1, 5, 20, 40, 58, 60]
SEEN_MOVIES_BY_USER = {
    **{
        user: set(RNG.sample(MOVIE_IDS, size))
        for user, size in enumerate(HISTORY_SIZES)
    },
    7: set(range(30)),
    8: {*range(0, 30, 2), 999},
}


@pytest.fixture
def ratings(spark):
    return make_ratings_df(
        spark,
        2
        * [
            (user, movie, 3.0)
            for user in SEEN_MOVIES_BY_USER
            for movie in SEEN_MOVIES_BY_USER[user]
        ],
    )


@pytest.mark.parametrize("slack", [3, 1_000])
def test_find_top_unrated_matches_linear_scan_of_ranking(
    spark, ratings, monkeypatch, slack
):
    monkeypatch.setattr(unrated, "HEAD_SLACK", slack)
    users = spark.range(len(SEEN_MOVIES_BY_USER)).toDF("user_id")
    movies = spark.range(60).toDF("movie_id")
    expected = [
        (user, rank, movie)
        for user, seen_movies in SEEN_MOVIES_BY_USER.items()
        for rank, movie in enumerate(
            [candidate for candidate in MOVIE_IDS if candidate not in seen_movies][:4],
            1,
        )
    ]
    assert (
        collect_sorted(
            unrated.find_top_unrated(users, ratings, movies, ["movie_id"], 4)
        )
        == expected
    )
