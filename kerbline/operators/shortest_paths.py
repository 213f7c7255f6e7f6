"""Batch shortest paths for tables of junction pairs.

A *search* expands from one origin to all of its goals, and a *label* is one candidate path to a junction. In each
superstep, Spark cogroups the labels with the edges of the regions they have entered, tasks propagate them within those
regions, and labels that reach a border junction are sent to the other regions that share it. The number of supersteps
therefore depends on the regions a route crosses rather than its junctions (Tian et al., 2013), and no task holds more
than one region at a time.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.functions.expressions import double, named, text, with_columns
from kerbline.functions.geodesy import cartesian_km
from kerbline.operators.joins import LookupTable, broadcast_if_small, total_bytes_expr
from kerbline.operators.network import WEIGHT_PER_KM, Network
from kerbline.operators.region_tasks import (
    COST_TOLERANCE,
    LABEL_SCHEMA,
    advance_searches,
)
from kerbline.sources.scratch import materialize_with_totals, spill, spill_with_totals

# A region gets one replica for this many searches and n replicas for n squared times as many, or more if needed to
# limit the labels held in task memory. Replication for parallelism is capped at a few per core across all regions.
_SEARCHES_PER_REPLICA = 16
_REPLICAS_PER_CORE = 4
_LABELS_PER_REPLICA = 50_000

# The initial cost budget is a multiple of the straight-line cost, plus an allowance for short trips.
# Unreached goals are retried with increasing budgets, so these values affect only performance.
_DETOUR_FACTOR = 1.6
_DETOUR_ALLOWANCE = 1.5
_BUDGET_FACTORS = (1, 4, 16, 256, math.inf)

_SEARCH_KEYS = ["origin", "backwards"]
_GOAL_KEYS = [*_SEARCH_KEYS, "junction"]
_POSITION_EXPR = cartesian_km("latitude", "longitude")
# Lower bound on a route's cost per km of straight-line distance between its endpoints.
_MIN_WEIGHT_PER_KM = double(0.999 * WEIGHT_PER_KM)


def find_cheapest_routes(network: Network, requests: DataFrame) -> LookupTable:
    """Return ``path``, ``cost`` and ``distance`` for each distinct connected (``blocked_junction``, ``destination``).

    Costs within ``COST_TOLERANCE`` are equal. Ties are broken by fewest junctions, then lexicographically by path.
    """
    pending = spill(_build_goals(network, requests))
    links = _build_region_links(network)
    resolved, size_bytes = [], 0
    for factor in _BUDGET_FACTORS:
        goal_labels = _propagate_labels(
            links, with_columns(pending, budget=f"budget * {double(factor)}")
        )
        results = pending.join(
            _select_best_goal_labels(goal_labels), _GOAL_KEYS, "left"
        )
        results, totals = spill_with_totals(
            results, missed="count_if(cost IS NULL)", size=total_bytes_expr(results)
        )
        resolved.append(results.where("cost IS NOT NULL"))
        size_bytes += totals["size"]
        if not totals["missed"]:
            break
        pending = results.where("cost IS NULL").select(*pending.columns)
    endpoints = [
        "IF(backwards, junction, origin) AS blocked_junction",
        "IF(backwards, origin, junction) AS destination",
    ]
    return LookupTable(
        reduce(DataFrame.union, resolved).selectExpr(
            *endpoints, "path", "cost", "distance"
        ),
        size_bytes,
    )


def compute_single_source_costs(network: Network, source: str) -> DataFrame:
    """Return every junction with its minimum ``route_cost`` from ``source``, or null if it is unreachable.

    Each iteration joins the frontier (junctions whose cost just improved) to its edges, until the frontier is empty.
    """
    arcs = network.edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (junction, onward)", "weight"
    )
    is_source = f"junction <=> {text(source)}"
    costs = network.nodes.selectExpr(
        "junction", f"IF({is_source}, 0D, NULL) AS route_cost", f"{is_source} AS is_new"
    )
    while True:
        costs, totals = spill_with_totals(
            costs, frontier_bytes="sum(IF(is_new, 40L + octet_length(junction), 0))"
        )
        if not totals["frontier_bytes"]:
            return costs.drop("is_new")
        frontier = broadcast_if_small(costs.where("is_new"), totals["frontier_bytes"])
        candidates = arcs.join(frontier, "junction").selectExpr(
            "onward AS junction", "route_cost + weight AS offer"
        )
        combined = costs.unionByName(candidates, allowMissingColumns=True)
        best = combined.groupBy("junction").agg(
            *named(known="min(route_cost)", route_cost="min(least(route_cost, offer))")
        )
        costs = best.selectExpr(
            "junction", "route_cost", "NOT (route_cost <=> known) AS is_new"
        )


def _build_goals(network: Network, requests: DataFrame) -> DataFrame:
    """Build one goal per distinct connected pair, using the endpoint shared by more pairs as the search origin."""
    pairs = requests.select("blocked_junction", "destination").dropna().distinct()
    endpoints = pairs.selectExpr(
        "stack(2, blocked_junction, 1, destination, 0) AS (junction, starts)"
    )
    counts = endpoints.groupBy("junction").agg(
        *named(starts="sum(starts)", ends="sum(1 - starts)")
    )
    nodes = with_columns(network.nodes, **_POSITION_EXPR)
    junctions = LookupTable.of(
        counts.join(
            nodes.select("junction", "region", "component", "x", "y", "z"), "junction"
        )
    )
    for join_key, alias in (("blocked_junction", "a"), ("destination", "b")):
        pairs = junctions.select(
            f"junction AS {join_key}", f"struct(*) AS {alias}"
        ).join(pairs, join_key, "inner")
    straight_line_cost = (
        f"{double(WEIGHT_PER_KM)} * hypot(hypot(a.x - b.x, a.y - b.y), a.z - b.z)"
    )
    return with_columns(
        pairs.where("a.component = b.component"), backwards="b.ends > a.starts"
    ).selectExpr(
        "IF(backwards, b.junction, a.junction) AS origin",
        "backwards",
        "IF(backwards, a.junction, b.junction) AS junction",
        "IF(backwards, a.region, b.region) AS region",
        "IF(backwards, b.region, a.region) AS origin_region",
        *(f"IF(backwards, a.{axis}, b.{axis}) AS {axis}" for axis in _POSITION_EXPR),
        f"{straight_line_cost} * {double(_DETOUR_FACTOR)} + {double(_DETOUR_ALLOWANCE)} AS budget",
    )


def _build_region_links(network: Network) -> DataFrame:
    """Return each region's edges, plus its border junctions with their ``position`` and ``regions``."""
    border_regions = network.borders.groupBy("junction").agg(
        *named(regions="collect_list(region)")
    )
    position = ", ".join(
        f"{_MIN_WEIGHT_PER_KM} * {km}" for km in _POSITION_EXPR.values()
    )
    borders = border_regions.join(network.nodes.hint("merge"), "junction").selectExpr(
        "explode(regions) AS region",
        "junction AS src",
        "regions",
        f"array({position}) AS position",
    )
    edges = network.edges.selectExpr(
        "explode(regions) AS region", "src", "dst", "weight", "distance"
    )
    return edges.unionByName(spill(borders), allowMissingColumns=True)


def _propagate_labels(links: DataFrame, goals: DataFrame) -> DataFrame:
    """Run supersteps until convergence and return all labels that reach a goal within budget."""
    bounds = ", ".join(
        f"{_MIN_WEIGHT_PER_KM} * {agg}({axis})"
        for agg in ("min", "max")
        for axis in _POSITION_EXPR
    )
    searches = goals.groupBy(*_SEARCH_KEYS).agg(
        *named(
            region="max(origin_region)",
            goals="count(1)",
            budget="max(budget)",
            goal_box=f"array({bounds})",
        )
    )
    with_region = searches.where("region IS NOT NULL")
    initial_labels = with_columns(
        with_region, junction="origin", cost="0D", distance="0D", path="array(origin)"
    )
    goal_markers = goals.select(*_GOAL_KEYS, "region")
    frontier = spill(initial_labels)
    labels = with_columns(frontier, is_new="true").unionByName(
        goal_markers, allowMissingColumns=True
    )
    history, goal_labels = labels, []
    while True:
        new_labels, totals = spill_with_totals(
            _run_superstep(labels, links), at_border="count_if(at_border)"
        )
        goal_labels.append(new_labels.where("at_goal"))
        if not totals["at_border"]:
            return reduce(DataFrame.union, goal_labels)
        border_labels = with_columns(
            new_labels.where("at_border"),
            region="explode(array_remove(regions, region))",
        )
        frontier = border_labels.select(*frontier.columns)
        # Only active searches need their earlier entry labels, so the history shrinks as searches finish.
        all_labels = with_columns(frontier, is_new="true").unionByName(
            with_columns(history, is_new="false")
        )
        entered_regions = f"collect_set(IF(is_new, region, NULL)) OVER (PARTITION BY {', '.join(_SEARCH_KEYS)})"
        active_labels = with_columns(all_labels, entered=entered_regions).where(
            "size(entered) > 0"
        )
        current = spill(
            with_columns(active_labels, entered="array_contains(entered, region)")
        )
        history = current.drop("entered")
        labels = current.where("entered").drop("entered")


def _run_superstep(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Run one superstep, replicating regions with many searches across tasks and skipping regions with none."""
    agg_exprs = named(
        searches="approx_count_distinct(origin) FILTER (WHERE is_new)",
        labels="count(1)",
    )
    region_load = labels.groupBy("region").agg(*agg_exprs).where("searches > 0")
    min_shards = f"ceil(labels / {_LABELS_PER_REPLICA})"
    target_shards = f"ceil(sqrt(searches / {_SEARCHES_PER_REPLICA}))"
    metrics = {
        "searches": "searches",
        "needed": min_shards,
        "most": f"greatest({min_shards}, {target_shards})",
    }
    sum_exprs = {name: f"coalesce(sum({expr}), 1)" for name, expr in metrics.items()}
    region_load, totals = materialize_with_totals(
        region_load, **sum_exprs, size=total_bytes_expr(region_load)
    )
    num_cores = labels.sparkSession.sparkContext.defaultParallelism
    shard_quota = (
        f"ceil(searches * {_REPLICAS_PER_CORE * num_cores} / {totals['searches']})"
    )
    shards_expr = (
        f"greatest({min_shards}, least({target_shards}, {shard_quota})) AS shards"
    )
    active_regions = LookupTable(region_load, totals["size"]).select(
        "region", shards_expr
    )
    inputs = (
        with_columns(
            active_regions.join(labels, "region", "inner"),
            shard="pmod(xxhash64(origin), shards)",
        ),
        with_columns(
            active_regions.join(links, "region", "inner"),
            shard="explode(sequence(0L, shards - 1))",
        ),
    )
    # Repartition explicitly: the groups are small but expensive, and Spark would coalesce them into too few tasks.
    num_groups = min(totals["most"], totals["needed"] + _REPLICAS_PER_CORE * num_cores)
    num_partitions = max(2 * min(num_groups, num_cores), num_groups // 2)
    group_keys = ("region", "shard")
    left, right = (
        df.drop("shards").repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in inputs
    )
    return left.cogroup(right).applyInArrow(
        advance_searches, from_arrow_schema(LABEL_SCHEMA)
    )


def _select_best_goal_labels(goal_labels: DataFrame) -> DataFrame:
    """Select the best label for each goal, omitting goals where the budget could have pruned a tied label."""
    tie_limit = f"min(cost) OVER (PARTITION BY {', '.join(_GOAL_KEYS)}) + {double(COST_TOLERANCE)}"
    tied = with_columns(goal_labels, tie_limit=tie_limit).where(
        "cost <= tie_limit AND tie_limit <= budget"
    )
    best = tied.groupBy(*_GOAL_KEYS).agg(
        *named(best="min(struct(size(path), path, cost, distance))")
    )
    return best.select(*_GOAL_KEYS, "best.path", "best.cost", "best.distance")
