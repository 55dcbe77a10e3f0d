import pytest
from halfstar.plans import upkeep
from halfstar.queries.updating_sql import MERGE_RATING_FEED, REFRESH_MODEL
from halfstar.runtime.files import Folder
from halfstar.sources.outputs import Output
from halfstar.sources.tables import read_tables
from tests.samples import make_edge_case_tables
from tests.support import assert_same_table, collect_sorted, run_sql, write_data_folder


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_data_folder(tmp_path / "data", **make_edge_case_tables())


@pytest.fixture
def run_but_stop_before_commit(monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "write_text", raise_interrupted)
            job(*args)

    return run


def test_merge_feed_is_atomic_and_idempotent(
    spark, data_dir, tmp_path, run_but_stop_before_commit
):
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    table_path = str(tmp_path / "table")
    upkeep.store_ratings(ratings, table_path)
    initial_rows = collect_sorted(upkeep.read_stored_ratings(spark, table_path))
    run_but_stop_before_commit(upkeep.merge_feed, feed, table_path)
    assert collect_sorted(upkeep.read_stored_ratings(spark, table_path)) == initial_rows

    for batch_filter in ("event_id % 3 > 0", "event_id % 3 < 2", "true"):
        upkeep.merge_feed(feed.where(batch_filter), table_path)
    merged_df = upkeep.read_stored_ratings(spark, table_path)
    assert_same_table(merged_df.toArrow(), run_sql(data_dir, MERGE_RATING_FEED))
    assert Output(spark, table_path).current().read("changes").isEmpty()
