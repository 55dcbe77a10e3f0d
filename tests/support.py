"""Helpers for building test tables and comparing results."""

import contextlib
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.runtime.frames import create_literal_df
from halfstar.sources import schemas
from halfstar.sources.tables import TABLE_SCHEMAS

TOLERANCE = 1e-9


def make_ratings_df(spark, rows):
    """Create a ratings DataFrame from (user, movie, rating[, timestamp]) tuples."""
    return create_literal_df(spark, rows, schemas.RATINGS)


def make_movies_df(spark, rows):
    return create_literal_df(spark, rows, schemas.MOVIES)


def write_parquet(path, rows, schema):
    """Write tuples to one Parquet file. Parsing the DDL schema requires an active SparkSession."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_data_folder(data_dir, **tables):
    """Write every table to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(Path(data_dir) / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def collect_sorted(df):
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def solve_ridge(design, target, penalty):
    """Solve for the ridge regression coefficients using the full design matrix."""
    return np.linalg.solve(
        design.T @ design + penalty * np.eye(design.shape[1]), design.T @ target
    )


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return conn.sql(statement).to_arrow_table()


def assert_same_table(actual, expected, tolerance=TOLERANCE):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: {mismatch[0]} is not {mismatch[1]}"
            )


def _sort_table(table):
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_cols
    }
    sort_keys |= {name: pc.round(table[name], 6) for name in float_cols}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


@contextlib.contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
