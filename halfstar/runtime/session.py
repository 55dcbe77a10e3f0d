"""SparkSession builders for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative fits and long-running streams would otherwise keep every checkpoint.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state tracks event ids, so store it on disk instead of on the heap.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A study compiles several hundred stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Applications are single-user, so generated code does not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster specified by `spark-submit`."""
    builder = SparkSession.builder.appName("halfstar")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, tuned to use all cores even on small files."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.buffer.pageSize": "4m",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})
