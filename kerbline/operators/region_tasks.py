"""The executor-side step of the shortest-path search, run on one region of the junction graph at a time.

The number of edges per region is capped, so each call uses bounded memory. The module is pickled by value, so the
package does not need to be installed on executors.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Route costs within this tolerance are treated as equal.
COST_TOLERANCE = 1e-9

LABEL_SCHEMA = pa.schema(
    {
        "region": pa.int64(),
        "origin": pa.string(),
        "backwards": pa.bool_(),
        "goals": pa.int64(),
        "budget": pa.float64(),
        "goal_box": pa.list_(pa.float64()),
        "junction": pa.string(),
        "cost": pa.float64(),
        "distance": pa.float64(),
        "path": pa.list_(pa.string()),
        "at_goal": pa.bool_(),
        "at_border": pa.bool_(),
        "regions": pa.list_(pa.int64()),
    }
)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return (
        pa.table(list(map(list, zip(*rows))), schema=schema)
        if rows
        else schema.empty_table()
    )


def advance_searches(key: tuple, labels: pa.Table, links: pa.Table) -> pa.Table:
    """Expand each search within the region and return its new labels at goals and border junctions.

    ``labels`` holds each search's entry labels for the region, plus its goals there as rows with a null cost.
    ``links`` holds the region's edges, plus its border junctions as rows with a null ``dst``. A label at a border
    inherits the ``regions`` of that row.

    A search may have a ``goal_box``: the bounding box of its goals (minimum, then maximum coordinates) in a space where
    straight-line distance is a lower bound on route cost. Borders whose ``position`` is too far from it are pruned.
    """
    graph = _RegionGraph(links, labels["junction"])
    entries_by_search = defaultdict(list)
    goals_by_search = defaultdict(set)
    for label, node in zip(
        labels.to_pylist(), graph.numbers(labels["junction"]).tolist()
    ):
        search_key = label["origin"], label["backwards"]
        if label["cost"] is None:
            goals_by_search[search_key].add(node)
        else:
            entries_by_search[search_key].append({**label, "node": node})

    rows = []
    for search_key, entries in entries_by_search.items():
        state = graph.explore(entries, goals_by_search[search_key])
        new_labels = _find_best_labels(
            graph, entries, goals_by_search[search_key], state
        )
        common_fields = (
            key[0].as_py(),
            *search_key,
            entries[0]["goals"],
            state.budget,
            entries[0]["goal_box"],
        )
        rows += [(*common_fields, *label) for label in new_labels]
    return _table(rows, LABEL_SCHEMA)


@dataclass(frozen=True)
class _SearchState:
    """Per-junction state of a search within its ``budget``, which is tightened if all its goals are in the region.

    ``least`` is the minimum cost, ``enough`` is the junction count of a path with that cost, and ``fewest`` is a lower
    bound on the junction count of any path.
    """

    least: np.ndarray
    fewest: np.ndarray
    enough: np.ndarray
    budget: float


class _RegionGraph:
    """A region's subgraph, with integer-indexed junctions and edges in both directions, sorted by source node."""

    def __init__(self, links: pa.Table, label_junctions: pa.ChunkedArray) -> None:
        edges = links.filter(links["dst"].is_valid())
        name_chunks = [
            *edges["src"].chunks,
            *edges["dst"].chunks,
            *label_junctions.chunks,
        ]
        self._names = pa.chunked_array(name_chunks, label_junctions.type).unique()
        self.names = self._names.to_numpy(zero_copy_only=False)
        borders = links.filter(links["dst"].is_null())
        self._borders = self.numbers(borders["src"])
        border_rows = borders.to_pylist()
        self._positions = np.array([border.get("position") for border in border_rows])
        self.regions_at = dict(
            zip(
                self._borders.tolist(),
                (border.get("regions") for border in border_rows),
            )
        )
        src = self.numbers(edges["src"])
        dst = self.numbers(edges["dst"])
        order = np.argsort(np.concatenate([src, dst]))
        self._tails = np.concatenate([src, dst])[order]
        self._heads = np.concatenate([dst, src])[order]
        self._weights, self._km = (
            np.tile(edges[name].to_numpy(), 2)[order] for name in ("weight", "distance")
        )
        self._first_arc = np.searchsorted(self._tails, np.arange(len(self.names) + 1))

    def numbers(self, junctions: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(junctions, self._names).to_numpy().astype(np.intp)

    def hopeful_borders(
        self, state: _SearchState, goal_box: list[float] | None
    ) -> set[int]:
        """Return the border nodes within budget, pruned by their straight-line distance to ``goal_box``."""
        min_costs = state.least[self._borders]
        feasible = min_costs <= min(state.budget, sys.float_info.max)
        if goal_box and feasible.any():
            deltas = self._positions - self._positions.clip(
                *np.reshape(goal_box, (2, -1))
            )
            feasible &= (
                min_costs + np.linalg.norm(deltas, axis=1)
                <= state.budget + COST_TOLERANCE
            )
        return set(self._borders[feasible].tolist())

    def explore(self, entries: list[dict], goals: set[int]) -> _SearchState:
        """Relax edges outward from the entry labels, one hop per iteration, until no cost improves."""
        min_costs, min_lengths, best_lengths = np.full((3, len(self.names)), np.inf)
        targets = np.array(list(goals))
        budget = min(entry["budget"] for entry in entries)
        heads, costs = (
            np.array([entry[field] for entry in entries]) for field in ("node", "cost")
        )
        # Path length is irrelevant to a search that does not track paths.
        lengths = np.array([len(entry["path"]) or np.inf for entry in entries])
        depth = min(len(entry["path"]) for entry in entries)
        while heads.size:
            np.minimum.at(min_costs, heads, costs)
            is_best = costs == min_costs[heads]
            heads = heads[is_best]
            best_lengths[heads], min_lengths[heads] = lengths[is_best], np.minimum(
                min_lengths[heads], depth
            )
            if len(goals) == entries[0]["goals"]:
                budget = min(budget, min_costs[targets].max() + COST_TOLERANCE)
            arcs = self._arcs_from(heads)
            tails = self._tails[arcs]
            heads = self._heads[arcs]
            costs = min_costs[tails] + self._weights[arcs]
            improved = np.flatnonzero((costs < min_costs[heads]) & (costs <= budget))
            heads = heads[improved]
            costs = costs[improved]
            lengths = best_lengths[tails[improved]] + 1
            depth = depth + 1
        return _SearchState(min_costs, min_lengths, best_lengths, budget)

    def cheapest_roads(
        self, state: _SearchState, targets: set[int]
    ) -> dict[int, list[tuple]]:
        """Return an adjacency list, keyed by source node, of the edges on candidate best paths to the targets.

        A candidate ties with the cheapest path on cost and has no more junctions. When thousands of junctions share
        the same coordinates, nearly all edges tie on cost, and only the length bound prunes them.
        """

        def find_predecessor_arcs(nodes: np.ndarray) -> np.ndarray:
            arcs = self._arcs_from(nodes)
            current = self._tails[arcs]
            predecessors = self._heads[arcs]
            is_tight = (
                state.least[predecessors] + self._weights[arcs]
                <= state.least[current] + COST_TOLERANCE
            )
            return arcs[is_tight & (state.fewest[predecessors] < max_lengths[current])]

        nodes, max_lengths = np.array(list(targets), np.intp), np.full(
            len(self.names), -1.0
        )
        max_lengths[nodes] = state.enough[nodes]
        while nodes.size:
            back_arcs = find_predecessor_arcs(nodes)
            back_arcs = back_arcs[
                max_lengths[self._tails[back_arcs]] - 1
                > max_lengths[self._heads[back_arcs]]
            ]
            nodes = self._heads[back_arcs]
            np.maximum.at(max_lengths, nodes, max_lengths[self._tails[back_arcs]] - 1)
        adjacency, back_arcs = defaultdict(list), find_predecessor_arcs(
            np.flatnonzero(max_lengths >= 0)
        )
        sources, *edge_cols = (
            arr[back_arcs].tolist()
            for arr in (self._heads, self._tails, self._weights, self._km)
        )
        for source, edge in zip(sources, zip(*edge_cols)):
            adjacency[source].append(edge)
        return adjacency

    def _arcs_from(self, nodes: np.ndarray) -> np.ndarray:
        """Return the distinct indexes of the nodes' outgoing arcs."""
        (nodes,) = (np.bincount(nodes) > 0).nonzero()
        starts = self._first_arc[nodes]
        degrees = self._first_arc[nodes + 1] - starts
        offsets = (starts - degrees.cumsum() + degrees).repeat(degrees)
        return offsets + np.arange(len(offsets))


def _find_best_labels(
    graph: _RegionGraph, entries: list[dict], goals: set[int], state: _SearchState
) -> list:
    """Traverse the minimum-cost paths and return the new labels at goals and borders.

    Labels are dequeued by junction count, then lexicographically by path. A later label at the same junction is
    expanded only if it is strictly cheaper. Entry labels from earlier supersteps are replayed only to prune the labels
    they dominate.
    """
    min_costs = state.least
    cost_limit = min(state.budget, sys.float_info.max)
    goals = {goal for goal in goals if min_costs[goal] <= cost_limit}
    borders = graph.hopeful_borders(state, entries[0]["goal_box"])
    adjacency = graph.cheapest_roads(state, goals | borders)
    queued_costs = {}
    accepted_costs = {}
    new_labels = []
    queue = []
    for entry in entries:
        path = entry["path"]
        is_origin = entry["junction"] == entry["origin"]
        heapq.heappush(
            queue,
            (
                len(path),
                path,
                entry["cost"],
                entry["is_new"],
                is_origin,
                entry["node"],
                entry["distance"],
            ),
        )

    while queue:
        _, path, cost, is_new, is_local, node, distance = heapq.heappop(queue)
        if cost > min(
            min_costs[node] + COST_TOLERANCE, cost_limit
        ) or cost >= accepted_costs.get(node, np.inf):
            continue
        accepted_costs[node] = cost
        at_goal = node in goals
        at_border = is_local and node in borders
        if is_new and (at_goal or at_border):
            new_labels.append(
                (
                    graph.names[node],
                    cost,
                    distance,
                    path,
                    at_goal,
                    at_border,
                    graph.regions_at.get(node),
                )
            )
        for neighbour, weight, km in adjacency[node]:
            if cost + weight < queued_costs.get(neighbour, np.inf):
                queued_costs[neighbour], name = cost + weight, graph.names[neighbour]
                new_path = path and (
                    [name, *path] if entries[0]["backwards"] else [*path, name]
                )
                heapq.heappush(
                    queue,
                    (
                        len(new_path),
                        new_path,
                        cost + weight,
                        is_new,
                        True,
                        neighbour,
                        distance + km,
                    ),
                )
    return new_labels
