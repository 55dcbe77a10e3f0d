"""A merge-on-read table with one row per key that avoids a full rewrite on every upsert."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.runtime.frames import union_all
from halfstar.sources.outputs import Output, Version

MAX_PENDING_UPDATES = 16


class KeyedTable:
    """A table whose versions are either full snapshots (`rows`) or deltas (`changes`).

    Reads merge the deltas into the latest snapshot. After `MAX_PENDING_UPDATES` deltas, the next
    upsert compacts them into a new snapshot to keep reads cheap. Keys must not be null.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.output = Output(spark, path)
        self.keys = list(keys)

    def exists(self) -> bool:
        """Return whether any version has been written."""
        return self.output.latest() is not None

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot, deltas = self._versions()
        if snapshot is None:
            raise FileNotFoundError(f"No table at {self.output.folder.path}")
        return self._overlay(
            snapshot.read("rows"), [delta.read("changes") for delta in deltas]
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table by publishing `rows` as a new snapshot."""
        self.output.publish({"rows": rows}, **notes)

    def upsert(self, changes: DataFrame, **notes: Any) -> None:
        """Insert or replace rows by key. `changes` must have one row per key."""
        snapshot, deltas = self._versions()
        if snapshot is None:
            self.replace(changes, **notes)
        elif len(deltas) < MAX_PENDING_UPDATES:
            self.output.publish({"changes": changes}, **notes)
        else:
            delta_dfs = [delta.read("changes") for delta in deltas]
            self.replace(
                self._overlay(snapshot.read("rows"), [changes, *delta_dfs]), **notes
            )

    def _versions(self) -> tuple[Version | None, list[Version]]:
        """Return the latest snapshot and the deltas written after it, newest first."""
        deltas = []
        for version in self.output.history():
            if "rows" in version.schemas:
                return version, deltas
            deltas.append(version)
        return None, deltas

    def _overlay(
        self, rows: DataFrame, deltas_newest_first: list[DataFrame]
    ) -> DataFrame:
        if not deltas_newest_first:
            return rows
        all_changes = union_all(
            changes.withColumn("_age", F.lit(age))
            for age, changes in enumerate(deltas_newest_first)
        )
        latest_row = F.min_by(F.struct(*rows.columns), "_age").alias("_row")
        latest_changes = (
            all_changes.groupBy(*self.keys).agg(latest_row).select("_row.*")
        )
        return latest_changes.unionByName(
            rows.join(all_changes.select(*self.keys), self.keys, "left_anti")
        )
