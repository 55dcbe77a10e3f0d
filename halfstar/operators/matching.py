"""Null-safe row and key matching between two tables. Duplicate rows are preserved."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.bloom import RowFilter
from halfstar.operators.skew import Lookup, attach
from halfstar.runtime.parallel import run_concurrently
from halfstar.sources.schemas import RATING_KEY_COLUMNS


def get_common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the columns present in both tables. Raise `ValueError` if there are none."""
    common_columns = [name for name in left.columns if name in right.columns]
    if not common_columns:
        raise ValueError(f"No column in common: {left.columns} and {right.columns}")
    return common_columns


def natural_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on all common columns."""
    return Lookup(right, *get_common_columns(left, right), nulls_match=True).join(left)


def natural_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left anti join on all common columns.

    If a Bloom filter of the smaller table can be broadcast, only the rows of the larger table that
    pass the filter are shuffled.
    """
    columns = get_common_columns(left, right)
    n_left, n_right = run_concurrently(left.sparkSession, left.count, right.count)
    key_schema = _stacked(left, right, columns).drop("_left").schema
    bloom_filter = RowFilter.of(
        left if n_left <= n_right else right, min(n_left, n_right), key_schema
    )
    left_candidates = (
        bloom_filter.passed(left) if bloom_filter and n_left > n_right else left
    )
    right_candidates = (
        bloom_filter.passed(right) if bloom_filter and n_left <= n_right else right
    )

    grouped = _stacked(left_candidates, right_candidates, columns).groupBy(*columns)
    common_keys = grouped.agg((F.min("_left") < F.max("_left")).alias("_both")).where(
        "_both"
    )
    matched = Lookup.computed(common_keys.drop("_both"), *columns, nulls_match=True)
    if left_candidates is left or matched.fits_broadcast:
        return matched.join(left, "left_anti")
    return matched.join(left_candidates, "left_anti").unionByName(
        bloom_filter.rejected(left)
    )


def flag_known_keys(
    rows: DataFrame, reference: DataFrame, keys: Sequence[str] = RATING_KEY_COLUMNS
) -> DataFrame:
    """Add a `known` flag: whether every key value, checked independently, occurs in `reference`."""
    flagged = with_common_bits(
        rows, _stacked(rows, reference, keys), "_left", keys, "_unseen"
    )
    return flagged.select(*rows.columns, (F.col("_unseen") == 0).alias("known"))


def filter_known_keys(
    rows: DataFrame, reference: DataFrame, keys: Sequence[str] = RATING_KEY_COLUMNS
) -> DataFrame:
    """Keep rows whose key values all occur in `reference`, not necessarily in the same row."""
    return flag_known_keys(rows, reference, keys).where("known").drop("known")


def with_common_bits(
    rows: DataFrame,
    population: DataFrame,
    bitmask_col: str,
    keys: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column `name`: the AND of `bitmask_col` per key value in `population`, ORed over `keys`.

    For example, if a bit means 'held out', this flags rows whose user or movie is entirely held
    out. Only the small minority of key values with a non-zero mask are joined. Key columns of the
    same data type are aggregated in a single pass.
    """
    keys_by_type = defaultdict(list)
    for index, key in enumerate(keys):
        keys_by_type[population.schema[key].dataType.json()].append((index, key))
    lookups = []
    for key_group in keys_by_type.values():
        stack_args = ", ".join(f"{index}, `{key}`" for index, key in key_group)
        common_bits = (
            population.selectExpr(
                f"stack({len(key_group)}, {stack_args}) AS (_kind, _key)", bitmask_col
            )
            .groupBy("_kind", "_key")
            .agg(F.bit_and(bitmask_col).alias("_bits"))
            .where("_bits != 0")
        )
        lookup = Lookup.computed(common_bits, "_key", nulls_match=True)
        for index, key in key_group:
            key_bits = lookup.rows.where(f"_kind = {index}").drop("_kind")
            lookups.append(lookup.variant(key_bits.toDF(key, f"_bits_{index}"), key))
    bitmask_expr = " | ".join(
        f"zeroifnull(_bits_{index})" for index in range(len(keys))
    )
    return attach(rows, *lookups).select(
        *rows.columns, F.expr(bitmask_expr or "0").alias(name)
    )


def _stacked(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union `columns` from both tables, setting `_left` to 1 for `left` rows and 0 otherwise."""
    return left.select(*columns, F.lit(1).alias("_left")).unionByName(
        right.select(*columns, F.lit(0).alias("_left"))
    )
