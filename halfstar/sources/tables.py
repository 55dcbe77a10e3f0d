"""Parquet tables in a data directory, each stored as a file or directory named NAME.parquet."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.runtime.files import Folder
from halfstar.sources import schemas
from halfstar.sources.lines import fingerprint_files

TABLE_SCHEMAS = {
    "ratings": schemas.RATINGS,
    "probe_ratings": schemas.RATINGS,
    "movies": schemas.MOVIES,
    "rating_feed": schemas.FEED,
    "rating_lines": schemas.LINES,
    "movie_lines": schemas.LINES,
    "lineitem": schemas.ORDER_LINES,
}
EXPORT_TABLES = ("rating_lines", "movie_lines")
BYTE_ORDER_MARK = "\ufeff"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def export_table_as_text(
    spark: SparkSession, data_dir: str, name: str, output: str
) -> str:
    """Export a table of raw lines as text files and return their directory.

    Each snapshot of the table is exported once, under the job's output directory. A restart
    therefore reuses the same files, while a run after the table has changed gets new ones.
    """
    folder = Folder(spark, f"{output}/{name}")
    export_name = f"export-{fingerprint_files(spark, f'{data_dir}/{name}.parquet')}"
    if not folder.has(export_name):
        folder.create(
            export_name, partial(_write_lines, read_table(spark, data_dir, name))
        )
    return f"{folder.path}/{export_name}"


def export_new_lines_as_text(
    spark: SparkSession, data_dir: str, name: str, output: str
) -> str:
    """Export only lines with a new `line_no`, as an incremental `export_table_as_text` for streams.

    Returns a glob pattern matching the files of all incremental exports so far.
    """
    folder = Folder(spark, f"{output}/{name}")
    export_name = f"delivery-{fingerprint_files(spark, f'{data_dir}/{name}.parquet')}"

    def write_new_lines(path: str) -> None:
        lines = read_table(spark, data_dir, name)
        if any(entry.startswith("delivery-") for entry in folder.names()):
            exported_line_numbers = spark.read.parquet(
                f"{folder.path}/delivery-*/numbers"
            )
            lines = lines.join(exported_line_numbers, "line_no", "anti")
        lines.select("line_no").write.parquet(f"{path}/numbers")
        _write_lines(lines, f"{path}/text")

    if not folder.has(export_name):
        folder.create(export_name, write_new_lines)
    return f"{folder.path}/delivery-*/text"


def _write_lines(lines: DataFrame, path: str) -> None:
    """Write lines as text, doubling any BOM at the start of a file because readers strip one."""
    line = F.col("line")
    is_first_line = F.monotonically_increasing_id() % 2**33 == 0
    prefix = F.when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(F.concat(prefix, line)).write.option("maxRecordsPerFile", 0).text(path)
