import random
from collections import Counter, defaultdict

from halfstar.operators.bitmaps import (
    compute_cohort_sizes,
    count_distinct_ids,
    compute_turnover,
)
from halfstar.reports.audiences import compute_monthly_audience
from halfstar.runtime.frames import create_literal_df
from tests.samples import NEW_YEAR_TS
from tests.support import collect_sorted, get_physical_plan, make_ratings_df, sort_rows

# These column names deliberately collide with internal columns or require quoting.
VISITS_SCHEMA = "bits BIGINT, `the.word` BIGINT, period BIGINT"


def make_visits():
    """Generate visits with dense, sparse and extreme IDs over non-contiguous periods.

    Duplicates of a single row make up a third of the table.
    """
    rng = random.Random(1)
    ids = [None, -(2**63), 2**63 - 1, *range(-70, 200), *(n << 40 for n in range(30))]
    periods = [None, -2, -1, 0, 1, 3, 4, 9, *range(100, 180)]
    rows = [
        (rng.choice(ids), rng.choice(periods), rng.choice(ids)) for _ in range(3_000)
    ]
    return rows + [(63, 4, None)] * 1_500 + [(None, 50, None)]


def members(rows, id_index=0):
    ids_by_period = defaultdict(set)
    for row in rows:
        if row[id_index] is not None:
            ids_by_period[row[1]].add(row[id_index])
    return ids_by_period


def test_grouped_distinct_counts_match_set_sizes(spark):
    rows = make_visits()
    first_ids = members(rows)
    second_ids = members(rows, 2)
    expected = [
        (key, len(first_ids[key]), len(second_ids[key]))
        for key in {*first_ids, *second_ids}
    ]
    visits_df = create_literal_df(spark, rows, VISITS_SCHEMA)
    assert collect_sorted(
        count_distinct_ids(visits_df, ["bits", "period"], ["the.word"])
    ) == sort_rows(expected)


def test_turnover_matches_set_operations(spark):
    rows = make_visits()
    ids_by_period = members(rows)
    seen = set()
    expected = []
    for period in sorted(ids_by_period.keys() - {None}):
        current = ids_by_period[period]
        previous = ids_by_period[period - 1]
        expected.append(
            (
                period,
                *map(
                    len,
                    (
                        current,
                        current - seen,
                        current & previous,
                        current & seen - previous,
                    ),
                ),
            )
        )
        seen |= current
    turnover_df = compute_turnover(
        create_literal_df(spark, rows, VISITS_SCHEMA), "bits", "the.word"
    )
    assert get_physical_plan(turnover_df).count(
        "Exchange"
    ) == 3 and "Join" not in get_physical_plan(turnover_df)
    assert collect_sorted(turnover_df) == expected


def test_cohort_sizes_match_counts_by_first_period(spark):
    rows = make_visits()
    ids_by_period = members(rows)
    first_periods = {}
    expected = Counter()
    for period in sorted(ids_by_period.keys() - {None}):
        expected.update(
            (first_periods.setdefault(member, period), period)
            for member in ids_by_period[period]
        )
    cohorts_df = compute_cohort_sizes(
        create_literal_df(spark, rows, VISITS_SCHEMA), "bits", "the.word"
    )
    assert collect_sorted(cohorts_df) == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_empty_input_returns_no_groups(spark):
    empty_df = create_literal_df(spark, [], VISITS_SCHEMA)
    assert collect_sorted(count_distinct_ids(empty_df, ["bits"], ["period"])) == []
    assert collect_sorted(compute_turnover(empty_df, "bits", "period")) == []
    assert collect_sorted(compute_cohort_sizes(empty_df, "bits", "period")) == []


def test_monthly_audience_handles_year_boundary(spark):
    november = NEW_YEAR_TS - 40 * 86_400
    december = NEW_YEAR_TS - 1
    january = NEW_YEAR_TS
    timestamps_by_user = {
        1: [december, january],
        2: [november, january],
        3: [None, january, january],
    }
    rows = [
        (user, 10, 3.0, ts)
        for user, timestamps in timestamps_by_user.items()
        for ts in timestamps
    ]
    expected = [(202311, 1, 1, 0, 0), (202312, 1, 1, 0, 0), (202401, 3, 1, 1, 1)]
    assert (
        collect_sorted(compute_monthly_audience(make_ratings_df(spark, rows)))
        == expected
    )
