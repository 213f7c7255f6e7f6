"""Exact nearest-neighbour search for data with too many dimensions for bounding-box pruning alone.

Spark sorts the points into equal-sized cells. Each point first finds its nearest neighbours in its own cell, giving a
tight search radius, and then probes the other cells within that radius. Distances are computed in each cell's task and
only the nearest neighbours are emitted, so candidate pairs are never shuffled, sorted or written. The module is
pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.expressions import double, named, with_columns
from kerbline.operators.joins import LookupTable, total_bytes_expr
from kerbline.operators.nearest import (
    BOX_BITS,
    SQUARED_MISMATCH,
    SearchSpace,
    build_box_levels,
)
from kerbline.operators.ordering import first_per_group, add_row_numbers
from kerbline.sources.scratch import materialize, materialize_with_totals, spill

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CELL = 16_384
# Cells with more probes than this are replicated across several tasks.
VISITORS_PER_COPY = 100_000

_POINTS_PER_BLOCK = 128
_PROBE_BATCH_SIZE = 512
_GROUPS_PER_TASK = 4

_Columns = dict[str, np.ndarray]


def nearest_pairs(
    points: DataFrame, key: str, space: SearchSpace, k: int, exact_share: float = 1.0
) -> DataFrame:
    """Pair each point with its ``k`` nearest neighbours in the same scope (or all of them, if there are fewer).

    ``key`` must be an integer column that is unique within a scope, and no column may contain nulls. Each pair has the
    scope columns, both points' columns outside the search space (the neighbour's prefixed with ``other_``) and
    ``squared_distance``. Ties are broken by point values and keys, independent of input order and partitioning.

    If ``exact_share`` is below 1, the points with the largest radii, which cost the most, search only their own cell.
    """
    payload_cols = tuple(name for name in points.columns if name not in space.columns)
    search = _CellSearch(key, space.scope, space.codes, space.numbers, payload_cols, k)
    sorted_points, totals = add_row_numbers(
        points, [*map(F.expr, space.order), key], "_place"
    )
    cells = with_columns(sorted_points, _cell=f"(_place - 1) DIV {POINTS_PER_CELL}")
    cell_count = math.ceil(totals["rows"] / POINTS_PER_CELL)

    neighbour_fields = ", ".join(f"{name} AS other_{name}" for name in payload_cols)
    schema_df = with_columns(
        cells, _nearest=f"array(struct(0D AS squared_distance, {neighbour_fields}))"
    )
    local_knn = _repartition_and_group(cells, cell_count, "_cell").applyInArrow(
        lambda cell: search.within(cell), _schema(schema_df)
    )
    pair_exprs = [*space.scope, *payload_cols, "inline(_nearest)"]
    if cell_count <= 1:
        return local_knn.selectExpr(*pair_exprs)

    radius = f"coalesce(get(_nearest, {k - 1}).squared_distance, {double(math.inf)})"
    local_knn = spill(with_columns(local_knn, _radius=radius))
    probes = local_knn.drop("_place", "_nearest").filter("_radius > 0")
    if exact_share < 1:
        is_finite = f"_radius < {double(math.inf)}"
        [max_radius] = local_knn.selectExpr(
            f"percentile_approx(IF({is_finite}, _radius, 0D), {exact_share})"
        ).first()
        probes = probes.filter(f"NOT {is_finite} OR _radius <= {double(max_radius)}")

    probe_groups, cell_groups = _group_by_salted_cell(
        _replicate_to_nearby_cells(probes, cells, space, cell_count), cells
    )
    local_results = local_knn.select(*space.scope, *payload_cols, "_nearest")
    remote_results = probe_groups.cogroup(cell_groups).applyInArrow(
        lambda cell_probes, cell: search.for_visitors(cell_probes, cell),
        _schema(local_results),
    )
    pairs = (
        local_results.union(remote_results)
        .repartition(_tasks(cells, cell_count), key)
        .selectExpr(*pair_exprs)
    )
    order = ["squared_distance", f"other_{key}"]
    return first_per_group(pairs, [key, *space.scope], order, k, "_rank").drop("_rank")


def _replicate_to_nearby_cells(
    probes: DataFrame, cells: DataFrame, space: SearchSpace, cell_count: int
) -> DataFrame:
    """Replicate each probe to every other ``_cell`` whose bounding box is strictly closer than its ``_radius``."""
    bounds = {
        name: f"{agg_func}({expr})" for name, (expr, agg_func) in space.box().items()
    }
    levels = build_box_levels(
        materialize(cells.groupBy(*named(_child="_cell")).agg(*named(**bounds))),
        space,
        cell_count,
    )
    candidates = with_columns(
        probes, _box=f"shiftright(_cell, {BOX_BITS * len(levels)})"
    )
    for boxes in reversed(levels):
        within_radius = candidates.join(boxes, "_box").filter(
            f"{space.squared_distance_to_box()} < _radius"
        )
        # The coalesce moves no rows, but stops whole-stage codegen fusing the joins into a method too large to compile.
        candidates = within_radius.selectExpr(
            *probes.columns, "_child AS _box"
        ).coalesce(_tasks(cells, cell_count))
    return with_columns(candidates.filter("_box <> _cell"), _cell="_box").drop("_box")


def _group_by_salted_cell(probes: DataFrame, cells: DataFrame) -> list[GroupedData]:
    """Group probes and cell points by the same salted cell key to limit skew."""
    replicas = probes.groupBy("_cell").agg(
        *named(_copies=f"ceil(count(1) / {VISITORS_PER_COPY})")
    )
    replicas, totals = materialize_with_totals(
        replicas, groups="coalesce(sum(_copies), 1)", size=total_bytes_expr(replicas)
    )
    replica_lookup = LookupTable(replicas, totals["size"])
    sides = (
        with_columns(
            replica_lookup.join(probes, "_cell", "inner"),
            _copy="pmod(xxhash64(*), _copies)",
        ),
        with_columns(
            replica_lookup.join(cells, "_cell", "inner"),
            _copy="explode(sequence(0L, _copies - 1))",
        ),
    )
    return [
        _repartition_and_group(side.drop("_copies"), totals["groups"], "_cell", "_copy")
        for side in sides
    ]


def _tasks(rows: DataFrame, groups: int) -> int:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(2 * min(groups, cores), groups // _GROUPS_PER_TASK, 1)


def _repartition_and_group(rows: DataFrame, groups: int, *keys: str) -> GroupedData:
    """Repartition before grouping, so Spark does not coalesce the small but expensive groups into too few tasks."""
    return (
        rows.toDF(*rows.columns).repartition(_tasks(rows, groups), *keys).groupBy(*keys)
    )


def _schema(rows: DataFrame) -> StructType:
    return rows.schema.toNullable()


@dataclass(frozen=True)
class _CellSearch:
    """Executor-side nearest-neighbour search over a single cell."""

    key: str
    scope: tuple[str, ...]
    codes: tuple[str, ...]
    numbers: tuple[str, ...]
    carried: tuple[str, ...]
    count: int

    def within(self, cell: pa.Table) -> pa.Table:
        """Add a ``_nearest`` column with each point's nearest neighbours in the same cell."""
        cell = cell.sort_by("_place")
        return cell.append_column(
            "_nearest", self._nearest(cell, cell, np.full(len(cell), np.inf))
        )

    def for_visitors(self, probes: pa.Table, cell: pa.Table) -> pa.Table:
        """Return each probe's ``_nearest`` cell points within its ``_radius``, dropping probes that have none."""
        nearest = self._nearest(
            probes, cell.sort_by("_place"), probes["_radius"].to_numpy()
        )
        results = probes.select([*self.scope, *self.carried]).append_column(
            "_nearest", nearest
        )
        return results.filter(pa.array(np.diff(nearest.offsets) > 0))

    def _nearest(
        self, probes: pa.Table, cell: pa.Table, radius: np.ndarray
    ) -> pa.ListArray:
        """Find nearest neighbours one block of sorted points at a time, pruning by each probe's shrinking radius."""
        names = (*self.scope, *self.codes, *self.numbers)
        probe_cols, cell_cols = (
            {name: table[name].to_numpy() for name in names} for table in (probes, cell)
        )
        for name in (*self.scope, *self.codes):
            values, cell_cols[name] = np.unique(cell_cols[name], return_inverse=True)
            indices = np.searchsorted(values, probe_cols[name])
            probe_cols[name] = np.where(
                values[indices % len(values)] == probe_cols[name], indices, len(cell)
            )
        key_order = np.argsort(cell[self.key].to_numpy())
        ranks = np.argsort(key_order)
        top_k = _TopK(
            np.tile(radius[:, None], self.count),
            np.full((len(probes), self.count), len(cell)),
        )
        blocks = [
            key_order[np.sort(ranks[i : i + _POINTS_PER_BLOCK])]
            for i in range(0, len(cell), _POINTS_PER_BLOCK)
        ]

        if probes is cell:
            for block in blocks:
                top_k.start(
                    block,
                    self._squared(probe_cols, block, cell_cols, block),
                    ranks[block],
                )
        for block in blocks:
            within_radius = (
                self._squared_to_block(probe_cols, cell_cols, block)
                <= top_k.squared[:, -1]
            )
            if probes is cell:
                within_radius[block] = False
            probe_indices = np.flatnonzero(within_radius)
            for offset in range(0, len(probe_indices), _PROBE_BATCH_SIZE):
                rows = probe_indices[offset : offset + _PROBE_BATCH_SIZE]
                top_k.offer(
                    rows,
                    self._squared(probe_cols, rows, cell_cols, block),
                    ranks[block],
                )

        is_filled = top_k.ranks < len(cell)
        neighbours = cell.select(self.carried).take(key_order[top_k.ranks[is_filled]])
        fields = [
            pa.array(top_k.squared[is_filled]),
            *(column.combine_chunks() for column in neighbours.columns),
        ]
        entries = pa.StructArray.from_arrays(
            fields, ["squared_distance", *(f"other_{name}" for name in self.carried)]
        )
        return pa.ListArray.from_arrays(
            np.append(0, is_filled.sum(axis=1).cumsum()).astype(np.int32), entries
        )

    def _squared(
        self,
        probe_cols: _Columns,
        rows: np.ndarray,
        cell_cols: _Columns,
        block: np.ndarray,
    ) -> np.ndarray:
        """Return squared distances from the probe rows to the block's points. Only out-of-scope pairs get infinity."""

        def get_operands(name: str) -> tuple[np.ndarray, np.ndarray]:
            values = cell_cols[name][block]
            return probe_cols[name][rows, None], (
                values[:1] if (values == values[0]).all() else values
            )

        mismatches = np.zeros((len(rows), len(block)), np.uint8)
        for name in self.codes:
            mismatches += np.not_equal(
                *(operand.astype(np.int32) for operand in get_operands(name))
            ).view(np.uint8)
        sq_dists = mismatches * SQUARED_MISMATCH
        for name in self.numbers:
            diff = np.subtract(*get_operands(name))
            sq_dists += np.square(diff, out=diff)
        np.fmin(sq_dists, sys.float_info.max, out=sq_dists)
        for name in self.scope:
            if (out_of_scope := np.not_equal(*get_operands(name))).any():
                np.copyto(sq_dists, np.inf, where=out_of_scope)
        return sq_dists

    def _squared_to_block(
        self, probe_cols: _Columns, cell_cols: _Columns, block: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each probe's squared distance to the block, or NaN if the block is out of scope."""

        def penalty_if_absent(name: str, cost: float) -> np.ndarray:
            costs = np.full(len(cell_cols[name]) + 1, cost)
            costs[cell_cols[name][block]] = 0
            return costs[probe_cols[name]]

        lower_bound = sum(penalty_if_absent(name, np.nan) for name in self.scope)
        for name in self.codes:
            lower_bound += penalty_if_absent(name, SQUARED_MISMATCH)
        for name in self.numbers:
            values = cell_cols[name][block]
            lower_bound += (
                np.fmax(
                    np.fmax(
                        values.min() - probe_cols[name], probe_cols[name] - values.max()
                    ),
                    0,
                )
                ** 2
            )
        return lower_bound


@dataclass(frozen=True)
class _TopK:
    """Running top-k neighbours per probe, nearest first, stored as squared distances and key ranks within the cell."""

    squared: np.ndarray
    ranks: np.ndarray

    def start(self, block: np.ndarray, sq_dists: np.ndarray, ranks: np.ndarray) -> None:
        """Initialize the top-k from the pairwise distances within one block, excluding self-matches."""
        np.fill_diagonal(sq_dists, np.inf)
        self.offer(block, sq_dists, ranks)

    def offer(self, rows: np.ndarray, sq_dists: np.ndarray, ranks: np.ndarray) -> None:
        """Merge candidates into the given probes' top-k. ``ranks`` must be ascending; the lower rank wins ties."""
        while rows.size:
            column = sq_dists.argmin(axis=1)
            best = sq_dists[np.arange(len(rows)), column]
            rank = ranks[column]
            worst = self.squared[rows, -1]
            is_better = (best < worst) | (
                (best == worst) & (best < np.inf) & (rank < self.ranks[rows, -1])
            )
            rows = rows[is_better]
            sq_dists = sq_dists[is_better]
            sq_dists[np.arange(len(rows)), column[is_better]] = np.inf
            self.squared[rows, -1], self.ranks[rows, -1] = (
                best[is_better],
                rank[is_better],
            )
            order = rows[:, None], np.lexsort((self.ranks[rows], self.squared[rows]))
            self.squared[rows], self.ranks[rows] = (
                self.squared[order],
                self.ranks[order],
            )
