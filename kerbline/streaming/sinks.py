"""Streaming sinks that neither lose nor duplicate rows on restart."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.session import temporary_settings
from kerbline.sources.workspace import Workspace

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A query copies the session config when it starts, so starts are serialised to keep their overrides isolated.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a function that reads its output table."""

    work: Workspace
    name: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, every: str | None = None, most_partitions: int | None = None
    ) -> StreamingQuery:
        """Start from the last checkpoint. ``every`` is the trigger interval; if unset, process available data and stop.

        The first run fixes the number of state partitions at the session's shuffle partition count. Spark never
        coalesces them, so a stream that is known to stay small can cap the count with ``most_partitions``.
        """
        spark = self.work.spark
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), most_partitions or math.inf
        )
        writer = (
            self.writer.trigger(processingTime=every)
            if every
            else self.writer.trigger(availableNow=True)
        )
        with _start_lock, temporary_settings(
            spark,
            {**_STATE_STORE_SETTINGS, _SHUFFLE_PARTITIONS_KEY: str(num_partitions)},
        ):
            return writer.start(
                checkpointLocation=self.work.path(f"stream_checkpoints/{self.name}")
            )


def create_append_sink(df: DataFrame, work: Workspace, name: str) -> LiveTable:
    """Append a stream's rows to a Parquet table. Spark's file sink commits each micro-batch exactly once."""
    writer = df.writeStream.format("parquet").option("path", work.path(name))
    return LiveTable(
        work,
        name,
        writer,
        lambda: work.spark.read.schema(df.schema).parquet(work.path(name)),
    )


def create_upsert_sink(
    df: DataFrame, work: Workspace, name: str, *key_columns: str
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregate. The rows are running totals, so writes are idempotent."""
    table = work.keyed_table(name, *key_columns)
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.upsert(batch)
    )
    return LiveTable(
        work,
        name,
        writer,
        lambda: (
            table.read()
            if table.exists()
            else work.spark.createDataFrame([], df.schema)
        ),
    )


def create_batch_append_sink(
    df: DataFrame,
    work: Workspace,
    name: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
) -> LiveTable:
    """Append the result of a batch-only ``transform`` on each micro-batch. A retry overwrites its own directory."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        work.save_table(f"{name}/batch-{batch_id}", transform(batch))

    return LiveTable(
        work,
        name,
        df.writeStream.foreachBatch(write_batch),
        lambda: work.load_parts(name, schema),
    )
