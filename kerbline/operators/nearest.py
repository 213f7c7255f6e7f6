"""Exact nearest-neighbour search using equi-joins instead of a cross join.

Points are sorted for locality, and consecutive points are grouped into a tree of bounding boxes. Each point gets an
upper bound on its search radius from a small window of adjacent leaf boxes. It is then joined, one level at a time,
only to the boxes within that radius. Because boxes hold equal numbers of points, dense areas cause no skew, and
isolated points need no extra passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbline.functions.expressions import double, named, with_columns
from kerbline.operators.joins import (
    LookupTable,
    broadcast_if_small,
    broadcast_if_tiny,
    total_bytes_expr,
)
from kerbline.operators.ordering import (
    first_per_group,
    add_row_numbers,
    with_running_sums,
)

# Squared distance between two distinct one-hot vectors, which differ in exactly two positions.
SQUARED_MISMATCH = 2.0

# Tree fan-out: each leaf box holds 2**4 points, and each internal box holds 2**4 child boxes.
BOX_BITS = 4
_SHARING_LEVEL = 2
_POINTS_PER_TASK = 100_000


@dataclass(frozen=True)
class SearchSpace:
    """The distance metric and sort order for a nearest-neighbour search.

    ``numbers`` are numeric columns, compared by difference. ``codes`` are hash columns, compared by equality. Only
    points with equal ``scope`` columns can be neighbours. ``order`` holds the sort expressions, which only affect
    performance.
    """

    numbers: tuple[str, ...]
    order: tuple[str, ...]
    codes: tuple[str, ...] = ()
    scope: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.scope, *self.codes, *self.numbers]

    def squared_distance(self) -> str:
        """Return SQL for the squared distance to the point in the ``other_`` columns, or null if it is out of scope."""
        return _squared_distance_expr(
            in_scope=(f"{name} = other_{name}" for name in self.scope),
            agreements=(f"{name} = other_{name}" for name in self.codes),
            gaps=(f"{name} - other_{name}" for name in self.numbers),
        )

    def box(self) -> dict[str, tuple[str, str]]:
        """Map each bounding box column to its per-point expression and aggregate function.

        Numeric columns get min/max bounds. Hash codes have no useful order, so they get a 64-bit membership mask.
        """
        bound_aggs = (("low", "min"), ("high", "max"))
        ranges = {
            f"{prefix}_{name}": (name, agg)
            for name in (*self.scope, *self.numbers)
            for prefix, agg in bound_aggs
        }
        return ranges | {
            f"any_{name}": (_bitmask_expr(name), "bit_or") for name in self.codes
        }

    def squared_distance_to_box(self) -> str:
        """Return SQL for a lower bound on the squared distance to any point in a ``box``.

        The expression is null if the whole box is out of scope.
        """
        return _squared_distance_expr(
            in_scope=(
                f"{name} >= low_{name} AND {name} <= high_{name}" for name in self.scope
            ),
            agreements=(
                f"any_{name} & {_bitmask_expr(name)} <> 0" for name in self.codes
            ),
            gaps=(
                f"greatest(low_{name} - {name}, {name} - high_{name}, 0D)"
                for name in self.numbers
            ),
        )


def _bitmask_expr(hash_col: str) -> str:
    return f"shiftleft(1L, int({hash_col} & 63))"


def _squared_distance_expr(
    in_scope: Iterable[str], agreements: Iterable[str], gaps: Iterable[str]
) -> str:
    mismatches = [
        f"IF({is_match}, 0D, {double(SQUARED_MISMATCH)})" for is_match in agreements
    ]
    terms = [*mismatches, *(f"pow({diff}, 2)" for diff in gaps)]
    return f"IF({' AND '.join(in_scope) or 'true'}, {' + '.join(terms) or '0D'}, NULL)"


def find_candidate_pairs(
    points_df: DataFrame,
    key: str,
    space: SearchSpace,
    k: int,
    bound_expr: str = "_radius",
) -> DataFrame:
    """Return candidate pairs that include each point's ``k`` nearest neighbours, or all of them if there are fewer.

    Each row has the point's columns, the candidate's columns prefixed with ``other_``, and ``squared_distance``.
    ``points_df`` should be materialized, as it may be read twice. Each point is paired with the neighbours that
    determine its squared ``_radius`` and with all points strictly closer than ``bound_expr``; increase that bound to
    include every tie. Points with identical coordinates are represented by those with the smallest keys.
    """
    capped_df = first_per_group(points_df, space.columns, [key], k + 1, "_copy")
    order_by = [*map(expr, space.order), key]
    sorted_df, totals = add_row_numbers(
        capped_df,
        order_by,
        "_place",
        copies="max(_copy)",
        size=total_bytes_expr(capped_df),
    )
    leaves_per_side = (k >> BOX_BITS) + 1
    index = _SpatialIndex(
        sorted_df.drop("_copy"),
        space,
        totals["rows"],
        totals["size"],
        leaves_per_side,
        for_join=broadcast_if_tiny,
    )

    probes_df = index.with_radius(k, index.line)
    pairs_df = index.pairs_within_reach(
        with_columns(probes_df, _reach=bound_expr)
    ).selectExpr(
        *points_df.columns,
        *(f"other_{name}" for name in points_df.columns),
        f"{space.squared_distance()} AS squared_distance",
    )
    if (totals["copies"] or 0) <= k:
        return pairs_df

    cutoff_lookup = LookupTable.of(
        sorted_df.filter(f"_copy > {k}").selectExpr(
            *space.columns, f"{key} AS _last_kept"
        )
    )
    representatives_df = cutoff_lookup.join(
        sorted_df.filter(f"_copy <= {k}"), space.columns, "inner"
    ).selectExpr(
        *space.columns,
        "_last_kept",
        *(f"{name} AS other_{name}" for name in points_df.columns),
        "0D AS squared_distance",
    )
    overflow_pairs_df = (
        LookupTable.of(representatives_df)
        .join(points_df, space.columns, "inner")
        .filter(f"{key} > _last_kept")
    )
    return pairs_df.union(overflow_pairs_df.select(*pairs_df.columns))


def find_probe_candidates(
    probes_df: DataFrame,
    points_df: DataFrame,
    key: str,
    space: SearchSpace,
    bound_expr: str,
) -> DataFrame:
    """Return candidate pairs that include the nearest point to each probe, as in ``find_candidate_pairs``.

    Probes must be distinct and in the same search space as the points.
    """
    order_by = [*map(expr, space.order)]
    deduplicated_df = first_per_group(points_df, space.columns, [key], 1, "_copy").drop(
        "_copy"
    )
    sorted_df, totals = add_row_numbers(
        deduplicated_df, order_by, "_place", size=total_bytes_expr(deduplicated_df)
    )
    index = _SpatialIndex(
        sorted_df,
        space,
        totals["rows"],
        totals["size"],
        sight=1,
        for_join=broadcast_if_small,
    )
    combined_df = with_columns(probes_df, _points="0").union(
        sorted_df.selectExpr(*probes_df.columns, "1")
    )
    positioned_df = with_running_sums(
        combined_df, [], [*order_by, "_points"], _place="_points"
    ).filter("_points = 0")
    bounded_df = index.with_radius(
        0, positioned_df.selectExpr(*probes_df.columns, "greatest(_place, 1) AS _place")
    )
    pairs_df = index.pairs_within_reach(
        with_columns(bounded_df, _reach=bound_expr, _place="0L")
    )
    return pairs_df.select(
        *probes_df.columns, *(f"other_{name}" for name in points_df.columns)
    )


@dataclass(frozen=True)
class _SpatialIndex:
    """A bounding box tree over ``line``, the sorted points numbered by ``_place``.

    A point's initial search window covers its own leaf box and ``sight`` leaf boxes on each side.
    """

    line: DataFrame
    space: SearchSpace
    size: int
    size_bytes: int
    sight: int
    for_join: Callable[[DataFrame, int], DataFrame]

    def with_radius(self, k: int, points_df: DataFrame) -> DataFrame:
        """Add ``_radius``, the squared distance to the ``k``-th nearest point (zero-based) in the search window.

        The radius is infinite if the window has too few points.
        """
        points_df = with_columns(
            points_df, _leaf=_parent_box_expr("_place - 1")
        ).repartition(self._tasks, "_leaf")
        window_boxes = f"explode(sequence(_leaf - {self.sight}, _leaf + {self.sight}))"
        pairs_df = self._with_leaf_points(with_columns(points_df, _box=window_boxes))
        distances_df = pairs_df.selectExpr(
            *points_df.columns, f"{self.space.squared_distance()} AS _apart"
        )
        radius = (
            f"coalesce(get(sort_array(collect_list(_apart)), {k}), {double(math.inf)})"
        )
        return distances_df.groupBy("_place", *points_df.drop("_place").columns).agg(
            *named(_radius=radius)
        )

    def pairs_within_reach(self, probes_df: DataFrame) -> DataFrame:
        """Traverse the tree top-down to join probes to candidate points. Requires ``_radius`` and ``_reach``."""
        levels = self._levels()
        columns = probes_df.columns
        probes_df = with_columns(probes_df, _box=_parent_box_expr("_leaf", len(levels)))
        for level, boxes_df in reversed(list(enumerate(levels))):
            first_box, last_box = (
                _parent_box_expr(f"_leaf {sign} {self.sight}", level) for sign in "-+"
            )
            box_filter = f"{self.space.squared_distance_to_box()} < _reach OR (_child >= {first_box} AND _child <= {last_box})"
            matched_df = (
                probes_df.join(boxes_df, "_box")
                .filter(box_filter)
                .selectExpr(*columns, "_child AS _box")
            )
            probes_df = self._between_levels(matched_df, level)
        padded_radius = "_radius * 1.000000000001D + 1e-300D"
        distance_limit = f"IF(abs(_leaf - _box) <= {self.sight}, greatest({padded_radius}, _reach), _reach)"
        pairs_df = self._with_leaf_points(
            with_columns(probes_df, _limit=distance_limit)
        )
        return pairs_df.filter(
            f"{self.space.squared_distance()} < _limit AND _place <> other__place"
        )

    @property
    def _tasks(self) -> int:
        return max(
            self.line.sparkSession.sparkContext.defaultParallelism,
            self.size // _POINTS_PER_TASK,
        )

    def _between_levels(self, probes_df: DataFrame, level: int) -> DataFrame:
        """Repartition at ``_SHARING_LEVEL`` to reduce skew from isolated points, which may match every box.

        At other levels, coalesce without a shuffle to stop whole-stage codegen from fusing the joins into a method
        too large to compile.
        """
        if level == _SHARING_LEVEL:
            return probes_df.repartition(self._tasks, "_box", "_leaf")
        return probes_df.coalesce(self._tasks)

    def _with_leaf_points(self, probes_df: DataFrame) -> DataFrame:
        prefixed_cols = (f"{name} AS other_{name}" for name in self.line.columns)
        leaf_points_df = self.line.selectExpr(
            f"{_parent_box_expr('_place - 1')} AS _box", *prefixed_cols
        )
        return probes_df.join(self.for_join(leaf_points_df, self.size_bytes), "_box")

    def _levels(self) -> list[DataFrame]:
        bounds = {
            name: f"{agg}({value})" for name, (value, agg) in self.space.box().items()
        }
        leaf_boxes_df = self.line.groupBy(
            *named(_child=_parent_box_expr("_place - 1"))
        ).agg(*named(**bounds))
        return build_box_levels(
            leaf_boxes_df, self.space, math.ceil(self.size / 2**BOX_BITS)
        )


def build_box_levels(
    boxes_df: DataFrame, space: SearchSpace, num_boxes: int
) -> list[DataFrame]:
    """Build the tree bottom-up, one DataFrame per level. ``_child`` is a box's ID and ``_box`` is its parent's."""
    box_cols, levels = space.box(), []
    agg_exprs = named(**{name: f"{agg}({name})" for name, (_, agg) in box_cols.items()})
    while True:
        levels.append(
            broadcast_if_small(
                with_columns(boxes_df, _box=_parent_box_expr("_child")),
                num_boxes * 8 * (len(box_cols) + 4),
            )
        )
        if num_boxes <= 2**BOX_BITS:
            return levels
        num_boxes = math.ceil(num_boxes / 2**BOX_BITS)
        boxes_df = boxes_df.groupBy(*named(_child=_parent_box_expr("_child"))).agg(
            *agg_exprs
        )


def _parent_box_expr(index_expr: str, levels_up: int = 1) -> str:
    return f"shiftright({index_expr}, {BOX_BITS * levels_up})"
