"""Size-bounded sharding with extendible hashing (Fagin et al., 1979).

Every row has a hash address, and a shard is the set of addresses with a given prefix. Starting from the empty prefix,
a bucket splits on its next bit only if it exceeds the size limit. When rows are added, every shard still within the
limit therefore keeps its id and its rows, and a key can be looked up without scanning other shards.

The leading bits of an address come from the row's key and the rest from its text. Rows with the same key therefore
stay in one shard, unless they alone exceed the limit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, shiftrightunsigned, xxhash64

from kerbline.functions.expressions import named, quoted, unique_column_name
from kerbline.operators.joins import LookupTable
from kerbline.operators.ordering import add_row_numbers
from kerbline.sources.scratch import spill_with_totals

ADDRESS_BITS, KEY_BITS = 62, 40
TEXT_BYTES = "CAST(coalesce(octet_length(text), 0) AS BIGINT)"


def _address(key: str) -> str:
    key_bits = f"shiftrightunsigned(xxhash64({key}), {64 - KEY_BITS})"
    text_bits = f"shiftrightunsigned(xxhash64(text), {64 - ADDRESS_BITS + KEY_BITS})"
    return f"(shiftleft({key_bits}, {ADDRESS_BITS - KEY_BITS}) | {text_bits})"


@dataclass(frozen=True)
class Directory:
    """Maps hash addresses to shards. A shard id is the shard's prefix with a 1 bit prepended.

    Each level is indexed by a number of leading bits and maps each ``cell`` to its ``shard``. A cell that is still
    too large is resolved in the next level, so one deep shard does not inflate the whole directory.
    """

    key: str
    levels: dict[int, LookupTable]

    def shards(self) -> DataFrame:
        """Return each non-empty shard's ``shard_id``, ``depth`` in bits, ``shard_bytes`` and ``oversized`` flag."""
        cells = reduce(DataFrame.union, (level.table for level in self.levels.values()))
        return cells.filter("shard IS NOT NULL").select("shard.*").distinct()

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a ``shard_id`` column to the documents this directory was built from."""
        cell_col, match_col, shard_col = (
            unique_column_name(docs, name) for name in ("_cell", "_found", "_shard")
        )
        df = docs.withColumn(shard_col, lit(None).cast("long"))
        for bits, level in self.levels.items():
            df = df.withColumn(
                cell_col,
                expr(
                    f"shiftright({_address(quoted(self.key))}, {ADDRESS_BITS - bits})"
                ),
            )
            df = level.select(
                f"cell AS {cell_col}", f"shard.shard_id AS {match_col}"
            ).join(df, cell_col)
            df = df.withColumn(shard_col, coalesce(shard_col, match_col)).drop(
                cell_col, match_col
            )
        return df.withColumn("shard_id", col(shard_col)).drop(shard_col)


def build_directory(docs: DataFrame, max_bytes: int, key: str = "doc_id") -> Directory:
    """Build the shard directory by splitting buckets until each holds at most ``max_bytes`` of UTF-8 text.

    Null keys are hashed like any other value, null text counts as zero bytes, and an empty table has no shards. Rows
    with the same key and text cannot be split. If such rows, or a single text, exceed the limit, they get their own
    shard, flagged as ``oversized``.
    """
    if max_bytes < 1:
        raise ValueError("A shard must hold at least one byte.")
    df = docs.selectExpr(
        f"{_address(quoted(key))} AS address", f"{TEXT_BYTES} AS bytes"
    )
    depth = 0
    levels = {}
    while True:
        df, totals = spill_with_totals(df, bytes="coalesce(sum(bytes), 0)")
        # Resolve several bits per pass: enough for uniform data, and more once a bucket turns out to be skewed.
        stride = math.ceil(math.log2(1 + totals["bytes"] / max_bytes)) + (
            12 if levels else 2
        )
        bits = min(ADDRESS_BITS, depth + stride)
        bucketed_df = df.selectExpr(
            "*", f"shiftright(address, {ADDRESS_BITS - bits}) AS cell"
        )
        levels[bits] = LookupTable.spilled(
            _split_buckets(bucketed_df, depth, bits, max_bytes)
        )
        if levels[bits].table.filter("shard IS NULL").isEmpty():
            return Directory(key, levels)
        df = (
            levels[bits]
            .join(bucketed_df, "cell")
            .filter("shard IS NULL")
            .select("address", "bytes")
        )
        depth = bits


def _split_buckets(
    df: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each cell to its shortest prefix whose bucket needs no further split, or null if this level has none."""
    cells = df.groupBy("cell").agg(
        *named(bytes="sum(bytes)", low="min(address)", high="max(address)")
    )
    prefixes = cells.selectExpr(
        "*", f"explode(sequence({min_depth}, {bits})) AS depth"
    ).selectExpr(
        "*", f"shiftright(cell | shiftleft(1L, {bits}), {bits} - depth) AS shard_id"
    )
    buckets = prefixes.groupBy("shard_id").agg(
        *named(shard_bytes="sum(bytes)", is_divisible="min(low) < max(high)")
    )
    eligible = LookupTable.spilled(
        buckets.filter(f"shard_bytes <= {max_bytes} OR NOT is_divisible")
    )
    shard = (
        f"struct(shard_id, depth, shard_bytes, shard_bytes > {max_bytes} AS oversized)"
    )
    return (
        eligible.join(prefixes, "shard_id")
        .groupBy("cell")
        .agg(*named(shard=f"min(nvl2(shard_bytes, {shard}, NULL))"))
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard under ``shards`` and the shard metadata under ``directory`` in a new ``path``.

    Returns the written rows with their ``shard_id``. The metadata is written last and acts as a completion marker.
    """
    directory = build_directory(docs, max_bytes, key)
    assigned_df = directory.assign(docs)
    shards = directory.shards()
    task_col = unique_column_name(assigned_df, "_task")
    shard_tasks, totals = add_row_numbers(
        shards.select("shard_id"), ["shard_id"], task_col
    )
    output_df = LookupTable.of_stored(shard_tasks).join(assigned_df, "shard_id")
    output_df = output_df.repartitionById(
        max(1, totals["rows"]), col(task_col).cast("int") - 1
    ).drop(task_col)
    output_df.write.partitionBy("shard_id").parquet(
        f"{path}/shards", compression="zstd"
    )
    shards.withColumn("key", lit(key)).write.parquet(f"{path}/directory")
    return docs.sparkSession.read.schema(assigned_df.schema).parquet(f"{path}/shards")


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the metadata written by ``write_shards``: the ``Directory.shards`` columns and the shard ``key`` name."""
    return spark.read.parquet(f"{path}/directory")


def read_by_key(spark: SparkSession, path: str, value: object) -> DataFrame:
    """Read the rows whose key equals ``value``, pruning shards by hash prefix. The dataset must not be empty."""
    shards = spark.read.parquet(f"{path}/shards")
    directory = read_directory(spark, path)
    key = directory.first().key
    key_hash = shiftrightunsigned(
        xxhash64(lit(value).cast(shards.schema[key].dataType)), 64 - KEY_BITS
    )
    prefix_bits = f"least(depth, {KEY_BITS})"
    matching_shards = directory.withColumn("hashed", key_hash + 2**KEY_BITS).filter(
        f"shiftright(hashed, {KEY_BITS} - {prefix_bits}) = shiftright(shard_id, depth - {prefix_bits})"
    )
    partition_filter = col("shard_id").isin(
        [row.shard_id for row in matching_shards.collect()]
    )
    return shards.filter(partition_filter & col(quoted(key)).eqNullSafe(value))
