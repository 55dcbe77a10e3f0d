from types import SimpleNamespace

import pytest

from halfstar.runtime.files import Folder
from halfstar.runtime.parallel import map_concurrently, ensure_min_partitions
from halfstar.runtime.scratch import IterationCheckpointer, get_checkpoint_folder, stage


def make_fake_session(master, checkpoint_dir=None):
    """Return a stub session and a list that records the paths passed to setCheckpointDir."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    settings = {"spark.checkpoint.dir": checkpoint_dir}
    return SimpleNamespace(sparkContext=context, conf=settings), recorded_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_fake_session("yarn", "hdfs:///shared")
    assert [get_checkpoint_folder(session)] == recorded_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_session("yarn")[0])


def test_local_mode_uses_temporary_checkpoint_dir():
    session, recorded_dirs = make_fake_session("local[2]")
    assert [get_checkpoint_folder(session)] == recorded_dirs


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(5))
    assert staged_df.count() == 5
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "second")
    assert folder.read_text("note") == "première"


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 1, 2]
    ) == [30, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_ensure_min_partitions_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        ensure_min_partitions(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    state_df = spark.range(1)
    for _ in range(3):
        state_df = checkpointer.stage(state_df.selectExpr("id + 1 AS id"))
    assert state_df.first().id == 3
    assert Folder(spark, state_df.inputFiles()[0].rsplit("/", 2)[0]).names() == ["3"]
