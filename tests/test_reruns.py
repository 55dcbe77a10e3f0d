"""Idempotency tests for queries rerun against the same output folder."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from halfstar.sources.outputs import Output
from halfstar.streaming.loading import read_quarantine
from tests.samples import make_edge_case_tables
from tests.support import assert_same_table, collect_sorted, run_sql, write_data_folder
from tests.test_queries import QUERIES, get_reference_sql

LOADERS = "load_ratings load_movies stream_load_ratings prepare_datasets run_full_study".split()
WRITERS = [
    name for name, query in QUERIES.items() if "output" in signature(query).parameters
]


@pytest.fixture(scope="module")
def reruns(request, spark, tmp_path_factory):
    """Yield futures of each query's working folder and its results from two consecutive runs.

    Loaders get an extra initial run on half of the input rows to exercise incremental loading.
    """

    def run_twice(name, folder):
        def run_query():
            return QUERIES[name](
                spark, str(folder / "data"), str(folder / "out")
            ).toArrow()

        if name in LOADERS:
            write_data_folder(
                folder / "data",
                **{table_name: rows[::2] for table_name, rows in tables.items()}
            )
            run_query()
        write_data_folder(folder / "data", **tables)
        return folder, run_query(), run_query()

    tables = make_edge_case_tables()
    pool = ThreadPoolExecutor(6)
    dependent_tests = [
        item for item in request.session.items if "reruns" in item.fixturenames
    ]
    query_names = dict.fromkeys(
        item.callspec.params["name"] for item in dependent_tests
    )
    yield {
        name: pool.submit(run_twice, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", LOADERS)
def test_loader_ingests_new_lines_on_rerun(reruns, name):
    folder, result, _ = reruns[name].result()
    assert_same_table(result, run_sql(folder / "data", get_reference_sql(name)))


@pytest.mark.parametrize("name", WRITERS)
def test_rerun_returns_same_result(reruns, name):
    assert_same_table(*reruns[name].result()[1:])


@pytest.mark.parametrize("name", ["run_full_study"])
def test_rerun_skips_stages_when_input_is_unchanged(spark, reruns, name):
    folder = reruns[name].result()[0]
    for stage in ("ratings", "movies", "sets", "exploration", "diagnostics", "model"):
        assert len(list(Output(spark, folder / "out" / stage).history())) == 2


@pytest.mark.parametrize("order", [1, -1], ids=["first", "last"])
def test_line_with_byte_order_mark_is_quarantined_at_any_position(
    spark, tmp_path, order
):
    # This malformed line is synthetic test data.
    bom_line = "\ufeff1::10::4::5"
    lines = list(enumerate([bom_line, "2::10::3::5"][::order]))
    data_dir = write_data_folder(
        tmp_path / "data", rating_lines=lines, movie_lines=lines
    )
    for name in LOADERS[:3]:
        output_dir = str(tmp_path / name)
        assert [
            row[0] for row in collect_sorted(QUERIES[name](spark, data_dir, output_dir))
        ] == [2]
        version = Output(spark, output_dir).latest()
        quarantine_df = (
            version.read("quarantine")
            if version
            else read_quarantine(spark, output_dir)
        )
        assert collect_sorted(quarantine_df.select("line")) == [(bom_line,)]
