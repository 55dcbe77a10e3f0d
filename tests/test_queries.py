"""Check that queries with reference SQL return the same results as DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.cli import get_named_queries
from tests.samples import make_minimal_tables, make_edge_case_tables
from tests.support import run_sql, write_data_folder

QUERIES = get_named_queries()
# Queries without reference SQL, mapped to their expected row counts on the minimal tables.
QUERIES_TESTED_SEPARATELY = {
    "approx_activity_quantiles": 12,
    "approx_genre_audience": 1,
    "approx_heavy_movies": 1,
    "approx_residual_quantiles": 7,
    "bootstrap_rmse_interval": 1,
    "fold_any_table": 0,
    "joint_effects": 3,
    "select_final_model": 4,
    "split_any_table": 0,
}


def get_reference_sql(query_name):
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
    )


@pytest.fixture(scope="module")
def results(request, spark, data_root, tmp_path_factory):
    """Yield futures of the selected queries' results, run concurrently as they mostly block.

    The edge-case tables are read with broadcast joins disabled to simulate very large inputs.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = {
        "sample": (spark, str(data_root / "sf0.001")),
        "odd": (
            no_broadcast_session,
            write_data_folder(
                tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
            ),
        ),
        "barren": (
            spark,
            write_data_folder(
                tmp_path_factory.mktemp("barren"), **make_minimal_tables()
            ),
        ),
    }

    def run_query(name, tables):
        session, data_dir = inputs[tables]
        result_df = QUERIES[name](session, data_dir)
        expected = (
            None
            if name in QUERIES_TESTED_SEPARATELY
            else run_sql(data_dir, get_reference_sql(name))
        )
        return result_df, result_df.toArrow(), expected

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_TESTED_SEPARATELY)
@pytest.mark.parametrize("tables", ["barren"])
def test_queries_without_reference_sql_handle_minimal_input(results, name, tables):
    _, arrow_table, _ = results[name, tables].result()
    assert arrow_table.num_rows == QUERIES_TESTED_SEPARATELY[name]
