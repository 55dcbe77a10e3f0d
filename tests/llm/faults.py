"""Fault injection helpers that simulate executor loss in a local Spark session."""

from contextlib import contextmanager
from unittest.mock import patch

from halfstar.runtime import scratch


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached partitions."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def repeated_losses(spark):
    """Simulate executor loss after each table is staged within this context."""
    original_write_and_read = scratch._write_and_read

    def stage_with_executor_loss(df, path):
        staged_df = original_write_and_read(df, path)
        simulate_executor_loss(spark)
        return staged_df

    with patch.object(scratch, "_write_and_read", stage_with_executor_loss):
        yield
