"""Parallelism helpers for when a single action or input file would underutilize the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 6
MAX_CONCURRENT_ROWS = 5_000_000
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 2_000_000


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Any], Any],
    items: Iterable,
    rows_each: int = 0,
) -> list:
    """Apply a function that runs Spark actions to each item concurrently, preserving order.

    Concurrency decreases as `rows_each` grows, to limit combined disk and memory usage.
    """
    max_workers = max(
        1, min(MAX_CONCURRENT_ACTIONS, MAX_CONCURRENT_ROWS // max(rows_each, 1))
    )
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap the action once per item so each thread gets its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def ship_module_to_executors(module: ModuleType) -> None:
    """Pickle a module by value. It must not import this package, which executors may lack."""
    cloudpickle.register_pickle_by_value(module)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a task count for `n_rows` narrow rows that keeps cores busy and caps task size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, 1 + n_rows // MIN_ROWS_PER_TASK
    )
    return max(parallelism, -(-n_rows // MAX_ROWS_PER_TASK))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input that already has at least one partition per core is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows
