"""Test streaming jobs across micro-batches and restarts, including a crash before commit."""

from datetime import timedelta

import pytest

from halfstar.models.effects import fit_effects
from halfstar.queries import updating_sql
from halfstar.sources.outputs import Version
from halfstar.sources.schemas import FEED
from halfstar.sources.tables import read_tables
from halfstar.streaming import loading, popularity, scoring, users
from halfstar.streaming.feed import Schedule, read_text_stream, read_event_stream
from tests.samples import NEW_YEAR, make_edge_case_tables
from tests.support import (
    assert_same_table,
    collect_sorted,
    run_sql,
    write_data_folder,
    write_parquet,
)

TABLES = make_edge_case_tables()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), **TABLES)


@pytest.fixture(scope="module")
def fixed_inputs(spark, data_dir):
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return {"movies": movies, "model": fit_effects(ratings, movies)}


def simulate_crash_before_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    latest_commit.unlink()
    (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)


def run_three_batches_with_replay(rows, write_batch, start_query, output_dir):
    for batch_id in range(3):
        write_batch(batch_id, rows[batch_id::3])
        start_query().awaitTermination()
        if batch_id == 1:
            simulate_crash_before_commit(output_dir)


@pytest.mark.parametrize(
    ("job", "needs", "read"),
    [
        (popularity.stream_top_movies, ["movies"], popularity.read_top_movies),
        (
            popularity.stream_daily_genre_counts,
            ["movies"],
            popularity.read_daily_genre_counts,
        ),
        (scoring.stream_score_ratings, ["model"], scoring.read_scored_events),
        (scoring.stream_daily_rmse, ["model"], scoring.read_daily_rmse),
        (users.stream_latest_ratings, [], users.read_latest_ratings),
        (users.stream_user_effects, ["model"], users.read_user_effects),
    ],
)
def test_events_are_processed_exactly_once_across_restarts(
    spark, data_dir, fixed_inputs, tmp_path, job, needs, read
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    run_three_batches_with_replay(
        TABLES["rating_feed"],
        lambda batch_id, rows: write_parquet(
            landing_dir / f"{batch_id}.parquet", rows, FEED
        ),
        lambda: job(
            read_event_stream(spark, str(landing_dir)),
            *map(fixed_inputs.get, needs),
            str(output_dir),
        ),
        output_dir,
    )
    expected = run_sql(data_dir, getattr(updating_sql, job.__name__.upper()))
    assert_same_table(read(spark, str(output_dir)).toArrow(), expected)


def test_user_effects_micro_batch_reads_only_new_events(
    spark, data_dir, tmp_path, monkeypatch, no_broadcasts
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    for batch_id in range(5):
        write_parquet(
            landing_dir / f"{batch_id}.parquet",
            TABLES["rating_feed"][batch_id::5],
            FEED,
        )
    model = fit_effects(*read_tables(spark, data_dir, "ratings"))
    with monkeypatch.context() as patch:
        patch.delattr(Version, "read")
        query = users.stream_user_effects(
            read_event_stream(spark, str(landing_dir), 1), model, output_dir
        )
        query.awaitTermination()
    input_row_counts = [progress.numInputRows for progress in query.recentProgress]
    assert (
        len(input_row_counts) == 5
        and max(input_row_counts[1:]) <= len(TABLES["rating_feed"]) / 5
    )
    expected = run_sql(data_dir, updating_sql.STREAM_USER_EFFECTS)
    assert_same_table(users.read_user_effects(spark, output_dir).toArrow(), expected)


def test_lines_are_loaded_exactly_once_across_restarts(spark, data_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    run_three_batches_with_replay(
        [f"{line}\n" for _, line in TABLES["rating_lines"]],
        lambda batch_id, lines: (landing_dir / f"{batch_id}.dat").write_text(
            "".join(lines), "utf-8"
        ),
        lambda: loading.stream_load_ratings(
            read_text_stream(spark, str(landing_dir)), str(output_dir)
        ),
        output_dir,
    )
    loaded_ratings = loading.read_loaded_ratings(spark, str(output_dir)).toArrow()
    assert_same_table(
        loaded_ratings, run_sql(data_dir, updating_sql.STREAM_LOAD_RATINGS)
    )
    quarantined_lines = [
        line
        for line, _ in collect_sorted(loading.read_quarantine(spark, str(output_dir)))
    ]
    assert quarantined_lines == [
        "",
        "-5::-9::1.0::-1",
        "1::2",
        "1::2::3.3::4",
        "a::b::c::d",
    ]


def test_watermark_bounds_deduplication_state(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    events = [
        (day, 1, day, 3.0, None, NEW_YEAR + timedelta(days=day)) for day in (0, 10, 20)
    ]
    config = Schedule(every="100 milliseconds", horizon="2 days")
    query = users.stream_latest_ratings(
        read_event_stream(spark, str(landing_dir)), output_dir, config
    )
    try:
        for batch_id, batch in enumerate([events[:2], events[1:]]):
            write_parquet(tmp_path / "draft", batch, FEED)
            (tmp_path / "draft").rename(landing_dir / f"{batch_id}.parquet")
            query.processAllAvailable()
        state_row_counts = {
            operator.operatorName: operator.numRowsTotal
            for operator in query.lastProgress.stateOperators
        }
    finally:
        query.stop()
    assert state_row_counts["dedupeWithinWatermark"] == 1
    event_counts_df = users.read_latest_ratings(spark, output_dir).select(
        "event_id", "n_events"
    )
    assert collect_sorted(event_counts_df) == [(0, 1), (10, 1), (20, 1)]
