"""Sequence packing with hierarchical best-fit decreasing, without further splitting of pieces (Ding et al., 2024).

Pieces are hashed into partitions of bounded size, and each partition is packed independently, longest piece first.
Nearly full bins are final. Underfull bins become the items of the next level, which merges several partitions and
repacks them, recursively. Only ids and lengths are shuffled between levels.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from kerbline.functions.expressions import named, quoted, unique_column_name
from kerbline.functions.hashing import content_hash
from kerbline.operators.joins import LookupTable
from kerbline.sources.scratch import spill_with_totals

FAN_IN = 16

# ``lot`` is the item's partition key, and ``fill`` is the total length packed into its bin.
_LEVEL_SCHEMA = "item long, lot long, bin long, offset long, fill long"


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the bin where it leaves the least free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    open_bins, bins, offsets = [], [], []
    for item, length in enumerate(lengths):
        best_idx = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_idx) if best_idx < len(open_bins) else (capacity, item)
        )
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    partition_items: int = 8192,
    fill_threshold: float = 0.99,
) -> DataFrame:
    """Pack pieces into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Sequences are contiguous from offset 0 and at most ``capacity`` long. Every row, including duplicates, is placed once,
    and empty input stays empty. A null length counts as 0; a negative one or one above ``capacity`` raises ValueError.
    """
    pieces = pieces.drop("sequence_id", "offset")
    item_col = unique_column_name(pieces, "_item")
    length_expr = "CAST(coalesce(length, 0) AS BIGINT)"
    spilled, totals = spill_with_totals(
        pieces.withColumn(item_col, monotonically_increasing_id()),
        rows="count(1)",
        unfit=f"count_if({length_expr} NOT BETWEEN 0 AND {capacity})",
    )
    if totals["unfit"]:
        raise ValueError(
            f"{totals['unfit']} pieces do not have a length from 0 to {capacity}."
        )
    partition_key = f"xxhash64({content_hash(pieces)}, {item_col})"
    items = spilled.select(*named(item=item_col, length=length_expr, lot=partition_key))
    placements = _place(
        items,
        math.ceil(totals["rows"] / partition_items),
        capacity,
        partition_items,
        fill_threshold,
    )
    placements = LookupTable.spilled(
        placements.selectExpr(f"item AS {item_col}", "bin AS sequence_id", "offset")
    )
    return placements.join(spilled, item_col).select(
        *map(quoted, pieces.columns), "sequence_id", "offset"
    )


def _place(
    items: DataFrame,
    num_partitions: int,
    capacity: int,
    partition_items: int,
    fill_threshold: float,
) -> DataFrame:
    """Return each item's final ``bin`` and ``offset``, packing this level and recursively repacking underfull bins."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("lot", "ascending"), ("item", "ascending")]
        )
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit(lengths.tolist(), capacity)
        fills = np.bincount(bins, lengths).astype(np.int64)[bins]
        columns = [
            table["item"],
            table["lot"],
            table["item"].take(bins),
            offsets,
            fills,
        ]
        return pa.table(columns, ["item", "lot", "bin", "offset", "fill"])

    num_partitions = max(num_partitions, 1)
    num_tasks = min(
        num_partitions,
        max(items.sparkSession.sparkContext.defaultParallelism, num_partitions // 64),
    )
    partitioned = items.withColumn(
        "partition", pmod("lot", lit(num_partitions))
    ).repartition(num_tasks, "partition")
    packed = partitioned.groupBy("partition").applyInArrow(
        pack_partition, _LEVEL_SCHEMA
    )
    is_underfull = f"item = bin AND fill < {fill_threshold * capacity}"
    level, totals = spill_with_totals(
        packed, underfull=f"count_if({is_underfull})", emptiest="min(fill)"
    )

    # Reduce the partition count for the next level, but keep enough to respect the per-partition item limit.
    next_partitions = max(
        math.ceil(num_partitions / FAN_IN),
        math.ceil(totals["underfull"] / partition_items),
    )
    if (
        next_partitions >= num_partitions
        or totals["underfull"] < 2
        or 2 * totals["emptiest"] > capacity
    ):
        return level.select("item", "bin", "offset")
    bins = level.filter(is_underfull).selectExpr(
        "item", "fill AS length", f"pmod(lot, {num_partitions}) AS lot"
    )
    merges = _place(
        bins, next_partitions, capacity, partition_items, fill_threshold
    ).filter("item <> bin")
    merged = LookupTable.spilled(
        merges.selectExpr("item AS bin", "bin AS into", "offset AS shift")
    ).join(level, "bin")
    return merged.selectExpr(
        "item", "coalesce(into, bin) AS bin", "offset + coalesce(shift, 0) AS offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed ``token_pieces`` into sequences with ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    parts = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return (
        packed.groupBy("sequence_id")
        .agg(*named(length="sum(length)", parts=parts))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
