"""Streaming sources for incoming Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbline.schema import TABLES, to_ddl
from kerbline.sources import folders
from kerbline.sources.batches import split_by_arrival
from kerbline.sources.tables import require_table_path
from kerbline.sources.workspace import Workspace

BYTES_PER_BATCH = 64 * 2**30
NUM_REPLAY_BATCHES = 3

_BYTES_PER_PARTITION = 8 * 2**20
_MIN_PARTITIONS = 4


def read_file_stream(
    spark: SparkSession, path: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the table's declared schema, regardless of file age."""
    options = {
        "maxBytesPerTrigger": bytes_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(to_ddl(TABLES[table])).options(**options).parquet(path)
    )


class Feed:
    """A streaming source for one input table.

    If the input directory has a subdirectory named after the table, it is read directly as a live source. Otherwise
    the stored table is backfilled: its rows are written, unchanged and in arrival order, in ``NUM_REPLAY_BATCHES``
    batches to a landing directory under the output directory. Each batch is written only once, even across reruns.
    """

    def __init__(self, work: Workspace, table: str) -> None:
        self._work, self._table = work, table
        self.is_live = folders.exists(work.spark, f"{work.input_dir}/{table}")
        self._inbox = (
            f"{work.input_dir}/{table}"
            if self.is_live
            else work.path(f"backfill/{table}")
        )

    def stream(self) -> DataFrame:
        """Stream the full feed. A backfill is written up front, and each trigger is capped at the mean batch size."""
        if self.is_live:
            return self.stream_as_delivered()
        for batch_index in range(NUM_REPLAY_BATCHES):
            self.deliver(batch_index)
        avg_batch_bytes = (
            folders.size_bytes(self._work.spark, self._inbox) // NUM_REPLAY_BATCHES
        )
        return read_file_stream(
            self._work.spark,
            self._inbox,
            self._table,
            min(avg_batch_bytes, BYTES_PER_BATCH),
        )

    def stream_as_delivered(self) -> DataFrame:
        """Stream the feed, leaving the caller to write each backfill batch with ``deliver``."""
        if not self.is_live:
            folders.make_folder(self._work.spark, self._inbox)
        return read_file_stream(self._work.spark, self._inbox, self._table)

    def deliver(self, batch_index: int) -> None:
        """Write one backfill batch to the landing directory, unless it already exists or the feed is live."""
        name = f"backfill/{self._table}/delivery-{batch_index}"
        if not self.is_live and not self._work.is_saved(name):
            self._work.save_table(name, self._parts[batch_index])

    def stored_bytes(self) -> int:
        """Return the size in bytes of the backfill's source table."""
        return folders.size_bytes(
            self._work.spark,
            require_table_path(self._work.spark, self._work.input_dir, self._table),
        )

    @cached_property
    def _parts(self) -> list[DataFrame]:
        return split_by_arrival(
            self._work.table(self._table), self._table, NUM_REPLAY_BATCHES
        )


def estimate_state_partitions(*feeds: Feed) -> int | None:
    """Estimate the state partition count for backfills. Return None if any feed is live, as its size is unknown."""
    if any(feed.is_live for feed in feeds):
        return None
    return max(
        sum(feed.stored_bytes() for feed in feeds) // _BYTES_PER_PARTITION,
        _MIN_PARTITIONS,
    )
