"""Tests for train/holdout splits of tables with any schema, stratified by a numeric column."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.functions.encoding import row_hash
from halfstar.operators.copies import number_rows_per_key
from halfstar.queries.splitting import split_any_table
from halfstar.sources.outputs import Output
from halfstar.sources.schemas import ORDER_LINES
from tests.samples import make_edge_case_order_lines
from tests.support import collect_sorted, session_settings

LINES = make_edge_case_order_lines(random.Random(5))
TARGET = "l_extendedprice"
KEYS = ["l_orderkey", "l_partkey"]
# Distinct values that would collide under a naive hash or when cast to string.
NEAR_DUPLICATE_EXPRS = [
    "struct(1 a, NULL b), struct(NULL a, 1 b), struct(NULL a, NULL b), NULL",
    "array('ab', 'c'), array('a', 'bc'), array('ab, c'), array(NULL), array('null'), array(), NULL",
    "array(array(1), array()), array(array(), array(1)), array(array(1)), array(NULL, array(1))",
    "map('a', 0D), map('a', -0D), map('a', NULL), map('a', double('nan')), map(), NULL",
    "'a' COLLATE UTF8_LCASE, 'A' COLLATE UTF8_LCASE",
    "parse_json('1'), parse_json('\"1\"'), parse_json('null'), NULL",
]


def assert_valid_split(split_rows, input_rows, target, keys):
    assert Counter(repr(row[:-3]) for row in split_rows) == Counter(
        map(repr, input_rows)
    )
    finite_values = [
        row[target]
        for row in input_rows
        if row[target] is not None and math.isfinite(row[target])
    ]
    quartiles = set(np.quantile(finite_values, [0.25, 0.5, 0.75]).tolist()) - {
        min(finite_values)
    }
    train_key_sets = [{row[key] for row in split_rows if not row[-2]} for key in keys]
    for *row, stratum, is_sampled, split in split_rows:
        value = math.nan if row[target] is None else row[target]
        assert stratum == (
            sum(q < value for q in quartiles) if math.isfinite(value) else None
        )
        is_holdout = is_sampled and all(
            row[key] in train_keys for key, train_keys in zip(keys, train_key_sets)
        )
        assert is_sampled is not None and split == (
            "holdout" if is_holdout else "train"
        )
    stratum_sizes = Counter(row[-3] for row in split_rows)
    expected_sample_sizes = {
        stratum: -(-size // 10) for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[-3] for row in split_rows if row[-2]) == expected_sample_sizes


def test_written_splits_are_sampled_without_bias_across_columns(
    spark, data_root, tmp_path
):
    split_pdf = (
        split_any_table(spark, str(data_root / "sf0.01"), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    for _, stratum in split_pdf.groupby("stratum"):
        assert stratum.drawn.sum() == math.ceil(len(stratum) / 10)
        for _, column in stratum.select_dtypes(["number", "datetime"]).items():
            lower_half_flags = stratum.drawn[column < column.median()]
            assert (
                len(lower_half_flags) < 3_000 or 0.08 < lower_half_flags.mean() < 0.12
            )
    written_tables = Output(spark, str(tmp_path)).current().tables()
    assert {name: df.count() for name, df in written_tables.items()} == Counter(
        split_pdf.split
    )


def test_row_numbering_distributes_hot_key_across_partitions(spark):
    df = spark.range(24_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id % 9001) AS key"
    )
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        actual = collect_sorted(
            number_rows_per_key(df, ["key"], "copy").select("*", F.spark_partition_id())
        )
    key_counts = sorted(Counter(key for key, in collect_sorted(df)).items())
    assert [row[:2] for row in actual] == [
        (key, n + 1) for key, count in key_counts for n in range(count)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 4_000


@pytest.mark.parametrize("values", NEAR_DUPLICATE_EXPRS)
def test_distinct_values_have_distinct_hashes(spark, values):
    df = spark.sql(f"SELECT explode(array({values})) AS value")
    hashes = collect_sorted(df.select(row_hash(df, ["value"])))
    assert len(set(hashes)) == len(hashes)


def test_row_hash_ignores_map_entry_order(spark):
    df = spark.sql(
        "SELECT explode(array(map(1, 'a', 2, 'b'), map(2, 'b', 1, 'a'))) AS value"
    )
    assert len(set(collect_sorted(df.select(row_hash(df, ["value"]))))) == 1
