"""Read and write bucketed Parquet tables without a metastore.

Spark supports bucketing only through its catalog, so an external table is registered temporarily
for each read or write. Dropping the table leaves the data files intact.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.runtime.files import Folder


class BucketLayout(NamedTuple):
    """A table's bucket spec, plus its uncompressed size so readers do not have to compute it."""

    key: str
    n_buckets: int
    n_bytes: int


class Bucketed(NamedTuple):
    """A DataFrame and the bucket layout to write it with."""

    rows: DataFrame
    layout: BucketLayout


def write_buckets(table: Bucketed, path: str) -> None:
    """Write one file per bucket, sorted by the bucket key, to a new folder."""
    spark, (key, n_buckets, _) = table.rows.sparkSession, table.layout
    writer = (
        table.rows.repartition(n_buckets, key)
        .write.bucketBy(n_buckets, key)
        .sortBy(key)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=Folder(spark, path).qualified())


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, layout: BucketLayout
) -> DataFrame:
    """Read a bucketed table. Joins on its key avoid shuffling it, and key filters prune buckets."""
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet CLUSTERED BY (`{layout.key}`)"
            f" SORTED BY (`{layout.key}`) INTO {layout.n_buckets} BUCKETS LOCATION {{path}}",
            path=Folder(spark, path).qualified(),
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"halfstar_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
