"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from halfstar.runtime.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder.

    It may be unset only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="halfstar-")
    if current_folder is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return the given output folder, defaulting to a unique path on shared storage."""
    return chosen or f"{get_checkpoint_folder(spark)}/halfstar-output-{uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_folder(spark)).make_temporary()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate its lineage. Use for per-key tables that are read in full."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but writes Parquet. Use for ratings-sized tables to allow column pruning.

    Iterative jobs also need this. A checkpoint inherits its plan's size estimate, and repeated
    joins of checkpointed tables grow those estimates to millions of digits.
    """
    return _write_and_read(rows, f"{create_temp_folder(rows.sparkSession)}/rows")


class IterationCheckpointer:
    """Stages each iteration's state and deletes the previous one once the write completes."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, create_temp_folder(spark))
        self._number = 0

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage the next state. It may derive from the previous one, which becomes unreadable."""
        self._number += 1
        state = _write_and_read(rows, f"{self._folder.path}/{self._number}")
        self._folder.remove(str(self._number - 1))
        return state


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
