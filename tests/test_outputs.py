from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from halfstar.runtime.frames import create_literal_df
from halfstar.sources import keyed
from halfstar.sources.outputs import Output
from tests.support import collect_sorted


def test_empty_output_has_no_version(spark, tmp_path):
    assert Output(spark, tmp_path / "missing").latest() is None
    with pytest.raises(FileNotFoundError):
        Output(spark, tmp_path).current()


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = Output(spark, tmp_path)
    first_version = output.publish(
        {"a": spark.range(1), "b": spark.range(2)}, run="first"
    )
    with pytest.raises(PySparkException):
        output.publish(
            {"a": spark.range(5), "b": spark.range(5).selectExpr("1 / id AS id")}
        )
    assert output.current().notes == {"run": "first"}
    assert output.current().read("a").count() == 1

    output.publish({"a": spark.range(3), "b": spark.range(0)})
    assert [df.count() for df in output.current().tables().values()] == [3, 0]
    assert first_version.read("b").count() == 2


def test_read_appended_uses_one_manifest_and_skips_uncommitted_versions(
    spark, tmp_path
):
    output = Output(spark, tmp_path)
    for version in range(1, 13):
        df = spark.range(version, version + 1)
        if version % 4:
            output.append({"a": df})
        else:
            df.write.parquet(str(tmp_path / f"v{version:08}" / "table=a"))
    output.folder.read_text = Mock(wraps=output.folder.read_text)
    assert collect_sorted(output.read_appended("a")) == [
        (version,) for version in range(13) if version % 4
    ]
    assert output.folder.read_text.call_count == 1


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    Output(spark, tmp_path).publish({"a": spark.range(1)})
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_empty_routed_table_is_readable(spark, tmp_path):
    df = spark.range(3).selectExpr("'a' AS table", "id", "string(NULL) AS note")
    version = Output(spark, tmp_path).publish_routed(df, {"a": ["id"], "b": ["note"]})
    assert collect_sorted(version.read("a")) == [(0,), (1,), (2,)]
    assert collect_sorted(version.read("b")) == []


def test_keyed_table_preserves_upserts_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_PENDING_UPDATES", 2)
    table = keyed.KeyedTable(spark, tmp_path, ["key"])
    expected = {}
    for step in range(5):
        changes = {0: step, step: None, step + 1: -step}
        table.upsert(
            create_literal_df(spark, changes.items(), "key BIGINT, value BIGINT")
        )
        expected |= changes
        assert collect_sorted(table.read()) == sorted(expected.items())
    table_names = [
        name for version in table.output.history() for name in version.schemas
    ]
    assert table_names == ["changes", "rows", "changes", "changes", "rows"]
