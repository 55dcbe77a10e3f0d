"""Skew-resistant joins for tables dominated by a single movie, user or duplicated row."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.runtime.parallel import get_shuffle_partitions, estimate_task_count
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.schemas import RATING_KEY_COLUMNS

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Higher than Spark's default, which has to allow for severely underestimated table sizes.
DEFAULT_BROADCAST_BYTES = 64 << 20
HOT_KEY_SAMPLE_FRACTION = 0.01

# Aggregates a DataFrame to at most one row per key.
Aggregator = Callable[[DataFrame], DataFrame]


class LoadEstimate(NamedTuple):
    """The estimated task count for a DataFrame and a predicate matching its hot keys, if any."""

    tasks: int
    is_hot: Column | None


# Iterative fits join the same DataFrame repeatedly, so cache estimates to sample it only once.
_load_estimate_cache: WeakKeyDictionary[DataFrame, dict[tuple, LoadEstimate]] = (
    WeakKeyDictionary()
)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get(BROADCAST_SETTING, None)
    if setting is None:
        return DEFAULT_BROADCAST_BYTES
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def measure_bytes(rows: DataFrame) -> int:
    """Return the uncompressed size in bytes, measuring variable-length values as strings."""
    return rows.agg(_total_bytes(rows)).first()[0]


def _total_bytes(rows: DataFrame) -> Column:
    size_exprs = [f"{8 * (len(rows.columns) + 1)}L"]
    for name, data_type in rows.dtypes:
        if data_type.startswith("array"):
            size_exprs.append(f"zeroifnull(8 * array_size(`{name}`) + 16)")
        if re.search("string|binary|struct|map|<array", data_type):
            size_exprs.append(f"zeroifnull(octet_length(string(`{name}`)) + 8)")
    return F.expr(f"zeroifnull(sum({' + '.join(size_exprs)}))")


def estimate_load(rows: DataFrame, keys: Sequence[str]) -> LoadEstimate:
    """Estimate the task count and hot keys from a sample.

    The estimate affects only partitioning, never query results.
    """
    estimates = _load_estimate_cache.setdefault(rows, {})
    if tuple(keys) not in estimates:
        spark = rows.sparkSession
        hash_sql = _build_key_hash_sql(keys)
        sample_args = (
            rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=0),
            F.expr(hash_sql),
            F.lit(1),
        )
        total, hot_keys = _collect_total_and_hot_keys(
            *sample_args, get_shuffle_partitions(spark)
        )
        tasks = estimate_task_count(spark, round(total / HOT_KEY_SAMPLE_FRACTION))
        if tasks > get_shuffle_partitions(spark):
            _, hot_keys = _collect_total_and_hot_keys(*sample_args, tasks)
        estimates[tuple(keys)] = LoadEstimate(
            tasks, is_in_values(hash_sql, hot_keys) if hot_keys else None
        )
    return estimates[tuple(keys)]


def hot_key_test(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys that would fill over half a partition, or None if none would."""
    return estimate_load(rows, keys).is_hot


def heavy_key_test(counts: DataFrame, keys: Sequence[str], n: Column) -> Column | None:
    """Like `hot_key_test`, but for pre-aggregated data where each row represents `n` rows."""
    hot_keys = find_hot_keys(counts, F.expr(_build_key_hash_sql(keys)), n)
    return is_in_values(_build_key_hash_sql(keys), hot_keys) if hot_keys else None


def find_hot_keys(counts: DataFrame, key_col: Column, n: Column) -> list[int]:
    """Return the non-null keys whose rows would fill over half a shuffle partition.

    Fewer than two keys per partition can exceed this threshold, so the result is complete.
    """
    return _collect_total_and_hot_keys(
        counts, key_col, n, get_shuffle_partitions(counts.sparkSession)
    )[1]


def _collect_total_and_hot_keys(
    counts: DataFrame, key_col: Column, n: Column, num_partitions: int
) -> tuple[int, list[int]]:
    key_counts = counts.select(key_col.alias("key"), n.alias("n"))
    counts_with_total = key_counts.rollup("key").agg(F.sum("n").alias("n"))
    top_counts = dict(
        counts_with_total.orderBy(F.desc("n"), "key").take(2 * num_partitions + 1)
    )
    total = top_counts.pop(None, 0)
    return total, [
        key
        for key, count in top_counts.items()
        if count > max(1, total / num_partitions / 2)
    ]


def _build_key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def is_in_values(expression: str, values: Sequence[int]) -> Column:
    """Build an IN predicate over integers, using SQL text to send them to the JVM in one call."""
    literals = ", ".join(f"{value}L" for value in values)
    return F.expr(f"{expression} IN ({literals})" if values else "false")


def compute_row_salt(facts: DataFrame) -> Column:
    """Return a salt that distributes the rows of a hot key across partitions.

    Hashing the ids separates a hot movie's users, and the input partition id separates exact
    duplicates. Unlike a random salt, both are stable across task retries.
    """
    return F.hash(
        F.spark_partition_id(),
        *(name for name in RATING_KEY_COLUMNS if name in facts.columns),
    )


class Lookup:
    """A lookup table, such as the movie catalogue or the user effects, to join to a fact table.

    The table's size is measured on first use. If it is within `get_broadcast_threshold`, the table
    is broadcast. Otherwise both sides are shuffled into partitions of bounded size, and hot keys
    are salted across all partitions.
    """

    def __init__(self, rows: DataFrame, *keys: str, nulls_match: bool = False):
        self.rows = rows
        self.keys = list(keys)
        self.nulls_match = nulls_match

    @classmethod
    def computed(
        cls, rows: DataFrame, *keys: str, nulls_match: bool = False
    ) -> "Lookup":
        """Create a lookup from derived rows, checkpointed to avoid recomputing them per join."""
        return cls(checkpoint(rows), *keys, nulls_match=nulls_match)

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table's measured size is within the broadcast threshold."""
        return measure_bytes(self.rows) <= get_broadcast_threshold(
            self.rows.sparkSession
        )

    def measure_with(self, *aggregates: Column) -> list:
        """Return the values of `aggregates`, measuring the table's size in the same pass."""
        size_bytes, *values = self.rows.agg(
            _total_bytes(self.rows), *aggregates
        ).first()
        self.fits_broadcast = size_bytes <= get_broadcast_threshold(
            self.rows.sparkSession
        )
        return values

    def variant(self, rows: DataFrame, *keys: str) -> "Lookup":
        """Create a lookup from `rows`, which must be no larger than this table.

        If this lookup can be broadcast, the new one skips the size check.
        """
        derived = Lookup(rows, *(keys or self.keys), nulls_match=self.nulls_match)
        if self.fits_broadcast:
            derived.fits_broadcast = True
        return derived

    def only(self, *columns: str) -> "Lookup":
        """Return a lookup with only the join keys and `columns`."""
        return self.variant(self.rows.select(*self.keys, *columns))

    def renamed(self, column_mapping: dict[str, str]) -> "Lookup":
        """Return a lookup with renamed columns so that the table can be joined a second time."""
        keys = [column_mapping.get(key, key) for key in self.keys]
        return self.variant(self.rows.withColumnsRenamed(column_mapping), *keys)

    def join(
        self, facts: DataFrame, how: str = "left", like: DataFrame | None = None
    ) -> DataFrame:
        """Join `facts` (left side) to the lookup. Lookup columns replace same-named fact columns.

        `like` is a proxy with the same keys as `facts` that is cheaper to sample for hot keys.
        """
        if self.fits_broadcast:
            return self._join(facts, F.broadcast(self.rows), self.keys, how)
        load = estimate_load(facts if like is None else like, self.keys)
        return self._merge(facts, load, how)

    def join_expecting(
        self,
        facts: DataFrame,
        get_hot_key_predicate: Callable[[], Column | None],
        how: str = "left",
    ) -> DataFrame:
        """Join facts that cannot be sampled, such as a stream, using a given hot-key predicate."""
        if self.fits_broadcast:
            return self._join(facts, F.broadcast(self.rows), self.keys, how)
        return self._merge(facts, LoadEstimate(1, get_hot_key_predicate()), how)

    def _merge(self, facts: DataFrame, load: LoadEstimate, how: str) -> DataFrame:
        lookup_df, keys = self.rows, self.keys
        num_partitions = max(get_shuffle_partitions(facts.sparkSession), load.tasks)
        if load.is_hot is not None:
            num_salts, keys = F.when(load.is_hot, num_partitions).otherwise(1), [
                *keys,
                "_salt",
            ]
            facts = facts.withColumn(
                "_salt", F.pmod(compute_row_salt(facts), num_salts)
            )
            lookup_df = lookup_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
        # Spark would use the session's shuffle partition count regardless of the rows to sort.
        # Null-safe joins partition on different expressions, so leave their partitioning to Spark.
        if (
            load.tasks > facts.sparkSession.sparkContext.defaultParallelism
            and not self.nulls_match
        ):
            facts, lookup_df = (
                df.repartition(num_partitions, *keys) for df in (facts, lookup_df)
            )
        return self._join(facts, lookup_df.hint("merge"), keys, how).drop("_salt")

    def _join(
        self, facts: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if how in ("left", "inner"):
            facts = facts.drop(
                *(name for name in lookup_df.columns if name not in keys)
            )
        aliases = {key: f"_lookup_{key}" for key in keys}
        operator = "<=>" if self.nulls_match else "="
        condition = F.expr(
            " AND ".join(f"`{key}` {operator} `{aliases[key]}`" for key in keys)
        )
        return facts.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
            *aliases.values()
        )


def attach(facts: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join `facts` to each lookup in order. Unmatched rows get null lookup columns."""
    joined = facts
    for lookup in lookups:
        has_join_keys = set(lookup.keys) <= set(facts.columns)
        joined = lookup.join(joined, like=facts if has_join_keys else None)
    return joined


@dataclass(frozen=True)
class Grouped:
    """Rows partitioned so that per-key aggregates are computed and joined back without a shuffle.

    Useful when aggregates are much wider than an input row or are computed repeatedly. The `cold`
    rows are partitioned by key. The `hot` rows keep their existing partitioning, and only their
    aggregates (fewer than two keys per shuffle partition) are broadcast.
    """

    key: str
    cold: DataFrame
    hot: DataFrame | None

    @classmethod
    def by(
        cls,
        rows: DataFrame,
        key: str,
        is_hot: Column | None,
        num_partitions: int | None = None,
    ) -> "Grouped":
        """Split rows on a `hot_key_test` predicate and repartition the cold rows by `key`."""
        cold, hot = (
            (rows, None)
            if is_hot is None
            else (rows.where(~is_hot), rows.where(is_hot))
        )
        cold = (
            cold.repartition(num_partitions, key)
            if num_partitions
            else cold.repartition(key)
        )
        return cls(key, cold, hot)

    @classmethod
    def sized(
        cls, rows: DataFrame, key: str, like: DataFrame | None = None
    ) -> "Grouped":
        """Group rows into partitions of bounded size. See `Lookup.join` for `like`."""
        load = estimate_load(rows if like is None else like, [key])
        return cls.by(rows, key, load.is_hot, load.tasks)

    @contextmanager
    def cached(self) -> Iterator["Grouped"]:
        """Persist the partitioned rows within a `with` block. Spark recomputes lost partitions."""
        cold = self.cold.sortWithinPartitions(self.key).persist()
        hot = None if self.hot is None else self.hot.persist()
        try:
            # Spark only knows a cached DataFrame's partitioning once it is materialized.
            cold.count()
            yield Grouped(self.key, cold, hot)
        finally:
            cold.unpersist()
            if hot is not None:
                hot.unpersist()

    def summaries(self, aggregate: Aggregator) -> DataFrame:
        """Return the per-key aggregates for both cold and hot keys."""
        cold = aggregate(self.cold)
        return cold if self.hot is None else cold.unionByName(aggregate(self.hot))

    def with_summaries(self, aggregate: Aggregator) -> DataFrame:
        """Join each row to its key's aggregate, dropping rows whose key has no aggregate."""
        cold = self.cold.join(aggregate(self.cold).hint("merge"), self.key)
        if self.hot is None:
            return cold
        return cold.unionByName(
            self.hot.join(F.broadcast(aggregate(self.hot)), self.key)
        )
