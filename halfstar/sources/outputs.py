"""Versioned output directories that commit multiple tables atomically.

Each write goes to a new numbered subdirectory of plain Parquet tables and is committed only once
its manifest exists:

    <output>/v00000001/table=<name>/*.parquet
    <output>/v00000001/_manifest.json

Nothing is overwritten or deleted, so concurrent readers are unaffected and an interrupted job is
safe to rerun. Each output supports only one writer at a time.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.runtime.files import Folder
from halfstar.runtime.parallel import map_concurrently
from halfstar.sources.buckets import Bucketed, BucketLayout, read_buckets, write_buckets

MANIFEST_FILENAME = "_manifest.json"
VERSION_NAME_PATTERN = re.compile(r"v\d{8}")


@dataclass(frozen=True)
class Version:
    """A committed write: its table schemas, writer metadata (`notes`) and bucket `layouts`."""

    spark: SparkSession
    path: str
    schemas: Mapping[str, StructType]
    notes: Mapping[str, Any]
    layouts: Mapping[str, BucketLayout]

    @property
    def name(self) -> str:
        """The version's directory name within its output."""
        return self.path.rpartition("/")[2]

    def location(self, table: str) -> str:
        """Return the path of a table's Parquet directory."""
        return f"{self.path}/table={table}"

    def read(self, table: str) -> DataFrame:
        """Read a table from this version."""
        return self.spark.read.schema(self.schemas[table]).parquet(self.location(table))

    def read_buckets(self, table: str) -> DataFrame:
        """Read a bucketed table, exposing its bucket layout to Spark."""
        path = self.location(table)
        return read_buckets(self.spark, path, self.schemas[table], self.layouts[table])

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by name."""
        return {table: self.read(table) for table in self.schemas}


class Output:
    """A job's versioned output directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._listed: list[str] = []

    def version(self, name: str) -> Version:
        """Load the committed version with the given name."""
        manifest = json.loads(self.folder.read_text(f"{name}/{MANIFEST_FILENAME}"))
        schemas = {
            table: StructType.fromJson(spec)
            for table, spec in manifest["tables"].items()
        }
        layouts = {
            table: BucketLayout(**spec)
            for table, spec in manifest.get("layouts", {}).items()
        }
        path = f"{self.folder.path}/{name}"
        return Version(self.spark, path, schemas, manifest["notes"], layouts)

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._names()):
            if self.folder.has(f"{name}/{MANIFEST_FILENAME}"):
                yield self.version(name)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.history(), None)

    def current(self) -> Version:
        """Return the latest committed version, raising FileNotFoundError if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published to {self.folder.path}")
        return version

    def append(self, tables: Mapping[str, DataFrame], **notes: Any) -> Version:
        """Publish additional rows, recording which earlier versions were never committed."""
        previous = self.latest()
        previous_name, uncommitted = (
            (previous.name, previous.notes["unfinished"]) if previous else ("", [])
        )
        new_uncommitted = takewhile(
            lambda name: name > previous_name, reversed(self._names())
        )
        return self.publish(
            tables, unfinished=[*uncommitted, *new_uncommitted], **notes
        )

    def read_appended(self, table: str) -> DataFrame:
        """Read all rows added to a table by `append`, opening only the latest manifest."""
        latest = self.current()
        names = {name for name in self._names() if name <= latest.name} - {
            *latest.notes["unfinished"]
        }
        locations = [
            f"{self.folder.path}/{name}/table={table}" for name in sorted(names)
        ]
        return self.spark.read.schema(latest.schemas[table]).parquet(*locations)

    def publish(
        self, tables: Mapping[str, DataFrame | Bucketed], **notes: Any
    ) -> Version:
        """Write tables concurrently and commit them as the next version."""
        name = _next_version_name(self._names())
        layouts = {
            table: data.layout
            for table, data in tables.items()
            if isinstance(data, Bucketed)
        }

        def write_table(table: str) -> StructType:
            path = f"{self.folder.path}/{name}/table={table}"
            if table in layouts:
                write_buckets(tables[table], path)
                return tables[table].rows.schema
            tables[table].write.parquet(path)
            return tables[table].schema

        schemas = dict(zip(tables, map_concurrently(self.spark, write_table, tables)))
        return self._commit(name, schemas, notes, layouts)

    def publish_routed(
        self, rows: DataFrame, columns: Mapping[str, Sequence[str]], **notes: Any
    ) -> Version:
        """Publish multiple tables in one pass by partitioning `rows` on the `table` column."""
        name = _next_version_name(self._names())
        rows.write.partitionBy("table").parquet(f"{self.folder.path}/{name}")
        for table in columns:
            self.folder.make(f"{name}/table={table}")
        schemas = {
            table: rows.select(*names).schema for table, names in columns.items()
        }
        return self._commit(name, schemas, notes, {})

    def _names(self) -> list[str]:
        """Return the names of all version directories, committed or not.

        Streams call this in every micro-batch, so the listing is cached and newer versions are
        found by probing successive version numbers.
        """
        if not self._listed or not self.folder.has(self._listed[-1]):
            self._listed = [
                name
                for name in self.folder.names()
                if VERSION_NAME_PATTERN.fullmatch(name)
            ]
        while self.folder.has(name := _next_version_name(self._listed)):
            self._listed.append(name)
        return self._listed

    def _commit(
        self,
        name: str,
        schemas: dict[str, StructType],
        notes: dict[str, Any],
        layouts: dict[str, BucketLayout],
    ) -> Version:
        manifest = {
            "tables": {table: schema.jsonValue() for table, schema in schemas.items()},
            "notes": notes,
            "layouts": {table: layout._asdict() for table, layout in layouts.items()},
        }
        self.folder.write_text(f"{name}/{MANIFEST_FILENAME}", json.dumps(manifest))
        return Version(
            self.spark, f"{self.folder.path}/{name}", schemas, notes, layouts
        )


def _next_version_name(names: Sequence[str]) -> str:
    return f"v{int(names[-1][1:]) + 1 if names else 1:08d}"
