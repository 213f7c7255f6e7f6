"""A Parquet table that supports upserts by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.expressions import named
from kerbline.operators.joins import LookupTable
from kerbline.sources.folders import size_bytes
from kerbline.sources.versions import VersionStore


class KeyedTable:
    """A merge-on-read table, stored as a base snapshot plus deltas.

    An upsert writes only the changed rows, so its cost scales with the batch rather than the table. After
    ``fold_after`` upserts the deltas are compacted: into a single delta, or into a new snapshot once they reach a
    quarter of the current snapshot's size. A key may have several rows, but must not be null. Concurrent writers are
    not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *key: str, fold_after: int = 16
    ) -> None:
        self._spark = spark
        self._versions = VersionStore(spark, folder)
        self._key = list(key)
        self._fold_after = fold_after

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.latest() is not None

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        with self._versions.publish("full") as path:
            df.write.parquet(path)

    def upsert(self, df: DataFrame, cleared: DataFrame | None = None) -> None:
        """Replace the stored rows for every key in ``df``. Keys found only in ``cleared`` are deleted."""
        parts = self._parts()
        if not parts:
            self.replace(df)
            return
        delta_df = df.selectExpr("*", "false AS _cleared")
        if cleared is not None:
            delta_df = delta_df.unionByName(
                cleared.selectExpr(*self._key, "true AS _cleared"),
                allowMissingColumns=True,
            )
        with self._versions.publish("changes") as path:
            delta_df.write.parquet(path)
        if len(parts) >= self._fold_after:
            self._fold(parts[0], [*parts[1:], path])

    def read(self, predicate: str = "true") -> DataFrame:
        """Return the current rows matching ``predicate``, which is pushed down to the scan. Later writes are not visible."""
        parts = self._parts()
        if not parts:
            raise FileNotFoundError(
                f"No table has been written to {self._versions.folder}."
            )
        snapshot_df = self._spark.read.parquet(parts[0])
        if len(parts) == 1:
            return snapshot_df.filter(predicate)
        return (
            self._overlaid(snapshot_df, parts[1:], predicate)
            .filter("NOT _cleared")
            .drop("_cleared")
        )

    def _fold(self, snapshot_path: str, delta_paths: list[str]) -> None:
        if 4 * sum(size_bytes(self._spark, path) for path in delta_paths) >= size_bytes(
            self._spark, snapshot_path
        ):
            self.replace(self.read())
            return
        with self._versions.publish("folded") as path:
            self._overlaid(
                self._spark.read.parquet(snapshot_path).limit(0), delta_paths, "true"
            ).write.parquet(path)

    def _overlaid(
        self, snapshot_df: DataFrame, delta_paths: list[str], predicate: str
    ) -> DataFrame:
        """Return each key's rows from the latest snapshot or delta containing it, with the ``_cleared`` tombstone flag."""
        base_df = snapshot_df.selectExpr("*", "false AS _cleared")
        reader = self._spark.read.schema(base_df.schema)
        deltas_df = reduce(
            DataFrame.union,
            (
                reader.parquet(path).selectExpr("*", f"{index} AS _part")
                for index, path in enumerate(delta_paths, 1)
            ),
        )
        latest_part_by_key = LookupTable.of(
            deltas_df.groupBy(*self._key).agg(*named(_last_part="max(_part)"))
        )
        combined_df = latest_part_by_key.join(
            base_df.selectExpr("*", "0 AS _part").union(deltas_df).filter(predicate),
            self._key,
        )
        return combined_df.filter("_part = coalesce(_last_part, 0)").select(
            *base_df.columns
        )

    def _parts(self) -> list[str]:
        """Return the paths of the latest snapshot and later deltas not superseded by compaction, oldest first."""
        parts = []
        for path in self._versions.newest_first():
            if path.endswith("-full"):
                return [path, *parts[::-1]]
            if not parts or not parts[-1].endswith("-folded"):
                parts.append(path)
        return []
