"""Connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.expressions import named
from kerbline.operators.joins import LookupTable
from kerbline.sources.scratch import spill_with_totals


def connected_components(edges: DataFrame, merge_links: bool = False) -> LookupTable:
    """Given (``a``, ``b``) edges, map each ``node`` to its ``component``, identified by the component's smallest node.

    The smallest node itself is omitted. In each iteration, every node takes its smallest neighbour as its parent. The
    edge to the parent is redirected to the grandparent, and every other edge to the parents of its endpoints (Liu and
    Tarjan, 2019). The edge count never grows, and long paths halve in length with each iteration.

    ``merge_links`` deduplicates edges that end up connecting the same two nodes. This adds a shuffle per iteration but
    pays off for high-degree graphs, which quickly shrink to about one edge per node.
    """
    oriented = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges, totals = spill_with_totals(oriented, links="count(1)")
    while True:
        parents = LookupTable.spilled(
            edges.groupBy("high").agg(*named(parent="min(low)"))
        )
        with_parent = parents.join_in_loop(edges, "high", totals["links"])
        joined = parents.select("high AS low", "parent AS above").join_in_loop(
            with_parent, "low", totals["links"]
        )
        redirected = joined.selectExpr(
            "IF(low = parent, high, parent) AS a",
            "coalesce(above, low) AS b",
            "low <> parent OR above IS NOT NULL AS has_moved",
        )
        oriented = redirected.filter("a <> b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low", "has_moved"
        )
        if merge_links:
            oriented = oriented.groupBy("high", "low").agg(
                *named(has_moved="bool_or(has_moved)")
            )
        edges, totals = spill_with_totals(
            oriented, links="count(1)", moves="count_if(has_moved)"
        )
        if not totals["moves"]:
            return parents.select("high AS node", "parent AS component")
