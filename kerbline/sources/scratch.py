"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from kerbline.functions.expressions import named
from kerbline.sources.folders import remove_at_exit

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# A task buffers a whole row group on the heap when reading or writing it. Parquet's default is 128 MB.
ROW_GROUP_BYTES = 16 * 2**20


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the warehouse, which executors share as well."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if (
            not root
            and warehouse.startswith("file:")
            and sc.master.partition("[")[0] != "local"
        ):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(root or f"{warehouse}/checkpoints")
    return (root or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root. Paths from the same Spark application share a parent."""
    return f"{get_scratch_root(spark)}/kerbline/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to compute it once and truncate its lineage, preserving partitions and their row order.

    Columns are re-aliased to avoid ambiguous references when the result is joined back to its source.
    """
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint().toDF(*rows.columns)


def spill(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to Parquet so that downstream steps benefit from column pruning.

    Iterative algorithms also need this: a checkpoint inherits its plan's size estimate, which compounds with every
    iteration, whereas a Parquet table is planned using its actual size.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    remove_at_exit(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_totals(
    rows: DataFrame, /, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``materialize`` and collect global aggregates in the same pass."""
    observation = Observation()
    return materialize(rows.observe(observation, *named(**totals))), observation.get


def spill_with_totals(
    rows: DataFrame, /, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``spill`` and collect global aggregates in the same pass."""
    observation = Observation()
    return spill(rows.observe(observation, *named(**totals))), observation.get
