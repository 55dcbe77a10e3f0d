"""Small synthetic test tables covering edge cases."""

import math
import random
from datetime import UTC, datetime, timedelta

LARGE_ID = 2**40
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
NEW_YEAR_TS = int(NEW_YEAR.timestamp())

# Eight training ratings whose expected effects were calculated by hand as exact fractions.
SAMPLE_MOVIES = [
    (10, "Alpha (1995)", "Action|Drama"),
    (20, "Beta (2000)", "Drama"),
    (30, "Gamma (1995)", "Drama"),
    (40, "Delta (1968)", "(no genres listed)"),
]
SAMPLE_RATINGS = [
    *[(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0)],
    *[(2, 10, 4.0), (2, 20, 2.0)],
    *[(3, 10, 3.0), (3, 30, 2.0), (3, 40, 5.0)],
]
SAMPLE_TEST_RATINGS = [(1, 40, 4.5), (2, 30, 3.0), (3, 20, 1.5)]

TITLES = [
    *[
        "Alpha (1995)",
        "Slash /1999/",
        "Mixed (1999/",
        "Two (1980) (1981)",
        "Pad (1995) ",
    ],
    *['"Quoted" (2001)', "Tab\there (2001)", "Café 映画 (0007)", "No Year", "", None],
]
GENRE_LISTS = [
    *[
        "Saga",
        "Space-Saga",
        "Saga|Farce",
        "Farce|Saga",
        "Saga|Saga",
        "saga",
        "Saga ",
        "Exp.|Farce",
    ],
    *["Expo", "Farce||Gloom", "Gloom|", "(unsorted)", "Féerie|𝒳", "", None],
]


def make_edge_case_tables(seed=7):
    """Generate all tables, skewed toward one movie, one user and one heavily duplicated row."""
    rng = random.Random(seed)
    movie_ids = [*range(1, 34), LARGE_ID + 1, LARGE_ID + 2]
    user_ids = [*range(1, 60), LARGE_ID + 1]
    movies = [
        (movie, TITLES[i % len(TITLES)], GENRE_LISTS[i % len(GENRE_LISTS)])
        for i, movie in enumerate([*movie_ids[2:], 900, 901])
    ]

    def make_rating(extra_ids=()):
        user = 1 if rng.random() < 0.2 else rng.choice([*user_ids, *extra_ids])
        movie = 3 if rng.random() < 0.2 else rng.choice([*movie_ids, *extra_ids])
        half_stars = min(10, max(1, 3 + movie % 5 + user % 3 + rng.randint(-3, 3)))
        rated_ts = (
            None if rng.random() < 0.05 else NEW_YEAR_TS - rng.randrange(40) * 3_153_600
        )
        return user, movie, half_stars / 2, rated_ts

    ratings = [make_rating() for _ in range(1300)] + [
        (2, 4, 3.5, NEW_YEAR_TS - 1)
    ] * 500
    ratings += [(700 + i, 800 + i // 2, 4.0, 0) for i in range(30)] + [
        (-5, -9, 1.0, -1)
    ]
    probe = (
        [make_rating(extra_ids=range(899, 904)) for _ in range(300)]
        + ratings[:20]
        + ratings[:10]
    )

    feed = []
    for event_index in range(300):
        user, movie, stars, _ = make_rating(extra_ids=range(899, 904))
        arrival_time = NEW_YEAR + timedelta(
            hours=event_index // 4, microseconds=rng.choice([0, 1])
        )
        delay = rng.choice([0, 60, 86_400, 86_401, 3_000_000])
        rated_ts = rng.choice([int(arrival_time.timestamp()) - delay, NEW_YEAR_TS])
        values = [
            None if rng.random() < 0.04 else value
            for value in (user, movie, stars, rated_ts)
        ]
        feed.append((LARGE_ID - event_index, *values, arrival_time))
    feed += feed[:30] + feed[40:41] * 100

    def format_line(row):
        return "::".join("" if value is None else str(value) for value in row)

    rating_lines = [*map(format_line, ratings), "1\t 2 \t03.50\t"]
    rating_lines += ["", "a::b::c::d", "1::2::3.3::4", "1::2"]
    movie_lines = [
        *map(format_line, movies),
        "",
        "x::y::z",
        " 05 ::A::B",
        "77",
        "78:::Odd::A::B",
        "3::Z",
    ]
    for rows in (ratings, probe, feed, rating_lines, movie_lines):
        rng.shuffle(rows)
    return {
        "lineitem": make_edge_case_order_lines(rng),
        "ratings": ratings,
        "movies": movies,
        "probe_ratings": probe,
        "rating_feed": feed,
        "rating_lines": list(enumerate(rating_lines)),
        "movie_lines": list(enumerate(movie_lines)),
    }


def make_edge_case_order_lines(rng):
    """Generate order lines with null keys, invalid prices, signed zeros and one heavily duplicated row."""

    def make_order_line():
        order_key, part_key = (rng.choice([None, *range(count)]) for count in (500, 90))
        valid_price = round(rng.lognormvariate(5, 2), 2)
        price = rng.choice(
            [
                *[valid_price] * 30,
                -valid_price,
                -0.0,
                None,
                math.nan,
                math.inf,
                -math.inf,
            ]
        )
        ship_date = rng.choice([None, datetime(1995, 3, 26, 2, 30)])
        return (
            order_key,
            part_key,
            1,
            1,
            2.0,
            price,
            rng.choice([0.0, -0.0]),
            None,
            "R",
            "",
            ship_date,
        )

    return [make_order_line() for _ in range(900)] + [
        (1, 1, 1, 1, 1.0, 99.5, 0.0, 0.0, "N", "O", None)
    ] * 400


def make_minimal_tables():
    """Return tables with one rating and no rows eligible for holdout, scoring or feed ingestion."""
    return {
        "ratings": [(1, 10, 4.0, None)],
        "movies": [(11, None, None)],
        "probe_ratings": [(2, 12, 3.0, None)],
        "rating_feed": [(1, None, 10, 4.0, None, NEW_YEAR)],
        "rating_lines": [(1, "1::10::4::")],
        "movie_lines": [(1, "header")],
    }
