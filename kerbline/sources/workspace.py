"""Access to a job's input tables and outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline import __version__
from kerbline.schema import TABLES
from kerbline.sources import folders
from kerbline.sources.csv_files import (
    read_written_csv,
    read_csv_with_rejects,
    write_csv,
)
from kerbline.sources.keyed_table import KeyedTable
from kerbline.sources.scratch import new_scratch_path, get_scratch_root
from kerbline.sources.tables import find_table, read_table, require_table_path
from kerbline.sources.versions import COMPLETE_MARKER, VersionStore

INGESTED_EVENTS = "ingested_events"


def digest(*parts: object) -> str:
    """Return a short, stable hash of the given values and the library version."""
    return hashlib.sha256(repr((__version__, *parts)).encode()).hexdigest()[:20]


class Workspace:
    """A job's input and output folders. Each output is a named subfolder of the output folder.

    If no output folder is given, each job gets a new one under the shared checkpoint folder.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir or new_scratch_path(spark, "outputs")
        self.has_lasting_outputs = bool(output_dir)
        self._sorted_out: set[str] = set()

    def table(self, name: str) -> DataFrame:
        """Read an input table, saving any rejected CSV rows as ``quarantine_<name>``.

        If the input folder has no event history, fall back to the exports ingested into the output folder.
        """
        path = find_table(self.spark, self.input_dir, name)
        ingested = self.keyed_table(INGESTED_EVENTS, "file_id")
        if not path and name == "road_events" and ingested.exists():
            return (
                ingested.read()
                .drop("record_id", "file_id")
                .selectExpr("*", "NULL::TIMESTAMP_NTZ AS logged_at")
            )
        if path and path.endswith(".csv") and name not in self._sorted_out:
            self.save_csv(
                f"quarantine_{name}",
                read_csv_with_rejects(self.spark, path, TABLES[name])[1],
            )
            self._sorted_out.add(name)
        return read_table(self.spark, self.input_dir, name)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output_dir}/{name}"

    def is_saved(self, name: str) -> bool:
        """Return whether ``save_table`` or ``save_csv`` has finished writing this output."""
        return folders.exists(self.spark, self._marker(name))

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet output and return a DataFrame backed by the saved files."""
        df.write.parquet(self.path(name), mode="overwrite")
        folders.touch(self.spark, self._marker(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def load_table(self, name: str) -> DataFrame:
        """Read a Parquet output written by an earlier job."""
        return self.spark.read.parquet(self.path(name))

    def load_parts(self, name: str, schema: StructType | str) -> DataFrame:
        """Read all Parquet outputs saved under ``name/...`` as a single DataFrame."""
        folders.make_folder(self.spark, self.path(name))
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(self.path(name))
        )

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a CSV output and return ``df`` unchanged."""
        write_csv(df, self.path(name), replace=True)
        folders.touch(self.spark, self._marker(name))
        return df

    def load_csv(self, name: str, schema: str | None = None) -> DataFrame:
        """Read an earlier job's CSV output exactly as saved. All columns are strings unless a schema is given."""
        return read_written_csv(self.spark, self.path(name), schema)

    def keyed_table(self, name: str, *key: str) -> KeyedTable:
        """Return the named output as a table that supports upserts by key."""
        return KeyedTable(self.spark, self.path(name), *key)

    def versions(self, name: str) -> VersionStore:
        """Return the version store for the named output."""
        return VersionStore(self.spark, self.path(name))

    def reusable_versions(self, name: str, *settings: object) -> VersionStore:
        """Like ``versions``, but for an expensive artifact that is built from the event history and reused by other jobs.

        Jobs without an output folder share it through the checkpoint folder. The cache key covers the history's
        files and the settings, so a stale artifact is never reused after the input changes.
        """
        if self.has_lasting_outputs:
            return self.versions(name)
        fingerprint = folders.fingerprint_files(
            self.spark, require_table_path(self.spark, self.input_dir, "road_events")
        )
        return VersionStore(
            self.spark,
            f"{get_scratch_root(self.spark)}/kerbline/saved/{name}-{digest(fingerprint, *settings)}",
        )

    def _marker(self, name: str) -> str:
        return f"{self.path(name)}/{COMPLETE_MARKER}"
