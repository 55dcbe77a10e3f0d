import pytest

from halfstar import cli
from halfstar.sources.outputs import Output
from halfstar.streaming.loading import read_loaded_ratings
from tests.samples import SAMPLE_RATINGS
from tests.support import collect_sorted, write_data_folder


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.get_named_queries().keys()


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--data", "anywhere"])


def test_query_publishes_result(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", ratings=SAMPLE_RATINGS)
    cli.main(
        ["query", "distinct_counts", "--data", data_dir, "--output", f"{tmp_path}/out"]
    )
    assert collect_sorted(
        Output(spark, tmp_path / "out").current().read("distinct_counts")
    ) == [(3, 4)]


def test_split_accepts_arbitrary_parquet_table(spark, tmp_path, capsys):
    spark.range(200).selectExpr("id", "sqrt(id) AS y").write.parquet(
        f"{tmp_path}/table"
    )
    options = ["--target", "y", "--ids", "id", "--share", "0.25", "--groups", "5"]
    cli.main(
        [
            "split",
            "--table",
            f"{tmp_path}/table",
            *options,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    split_dfs = map(spark.read.parquet, capsys.readouterr().out.split())
    assert [df.count() for df in split_dfs] == [150, 50]


def test_split_assigns_stratified_folds(spark, tmp_path, capsys):
    spark.range(30).write.parquet(f"{tmp_path}/table")
    options = ["--target", "id", "--groups", "2", "--folds", "3"]
    cli.main(
        [
            "split",
            "--table",
            f"{tmp_path}/table",
            *options,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    folds_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert [n for _, _, n in folds_df.groupBy("stratum", "fold").count().collect()] == [
        5
    ] * 6


def test_compare_reports_statistics_for_two_parquet_tables(spark, tmp_path, capsys):
    left_path = f"{tmp_path}/left"
    right_path = f"{tmp_path}/right"
    spark.range(100).write.parquet(left_path)
    spark.range(50, 150).write.parquet(right_path)
    cli.main(["compare", "--left", left_path, "--right", right_path, "--columns", "id"])
    assert "|id|100|100|0.5|49.0|" in capsys.readouterr().out.replace(" ", "")


def test_watch_ingests_existing_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.dat").write_text("1::2::3::4\n")
    cli.main(
        ["watch", "--landing", f"{tmp_path}/landing", "--output", f"{tmp_path}/out"]
    )
    assert collect_sorted(read_loaded_ratings(spark, f"{tmp_path}/out")) == [
        (1, 2, 3.0, 4)
    ]
