"""A single-layer proximity graph with robust pruning over one shard's unit vectors (Subramanya et al., 2019).

All operations are vectorised. Node lists are stored as matrix rows padded with ``NO_NODE``.
"""

from __future__ import annotations

import numpy as np

from kerbline.llm.arrays import index_ranges, positions_in_runs, batch_slices
from kerbline.llm.clustering import fit_spherical_kmeans
from kerbline.llm.vectors import pair_cosines

NO_NODE = -1
# Prune an edge if its destination is closer to an already selected neighbour than to its source by this factor.
ALPHA = 1.2
NUM_MEDOIDS = 8
_QUERY_BATCH_SIZE = 256
# Tolerance that exceeds the rounding error of a float32 cosine similarity.
_EPSILON = 1e-4


class ProximityGraph:
    """A graph index for finding the points whose cosine similarity to a query is at least ``threshold``."""

    def __init__(self, points: np.ndarray, threshold: float, max_degree: int) -> None:
        self.points = points.astype(np.float32)
        self.threshold = threshold
        self.edges = np.full((len(points), max_degree), NO_NODE)
        self._edge_cosines = np.full(self.edges.shape, -np.inf, np.float32)
        self.medoids = np.unique(
            (
                self.points
                @ fit_spherical_kmeans(self.points, NUM_MEDOIDS, threshold).T
            ).argmax(axis=0)
        )

    @classmethod
    def build(
        cls, points: np.ndarray, threshold: float, degree: int, beam_width: int
    ) -> ProximityGraph:
        """Insert pre-shuffled points in growing batches: search for each, prune visited nodes and add reverse edges."""
        graph = cls(points, threshold, degree + degree // 2)
        order = np.concatenate(
            [graph.medoids, np.setdiff1d(np.arange(len(points)), graph.medoids)]
        )
        inserted = 0
        while inserted < len(order):
            new_nodes = order[
                inserted : inserted
                + min(inserted // 2 + len(graph.medoids), _QUERY_BATCH_SIZE)
            ]
            entry_points = np.broadcast_to(
                graph.medoids, (len(new_nodes), len(graph.medoids))
            )
            graph._prune(
                new_nodes,
                *graph._greedy_search(
                    graph.points[new_nodes], entry_points, beam_width
                ),
                degree,
            )
            graph._link_back(new_nodes, degree)
            inserted += len(new_nodes)
        return graph

    @classmethod
    def from_edges(
        cls, points: np.ndarray, threshold: float, src: np.ndarray, dst: np.ndarray
    ) -> ProximityGraph:
        """Build a graph from an edge list, which must be sorted by ``src``."""
        cols = positions_in_runs(src)
        graph = cls(points, threshold, cols.max(initial=0) + 1)
        graph.edges[src, cols] = dst
        graph._edge_cosines[src, cols] = pair_cosines(
            graph.points, src, graph.points, dst
        )
        return graph

    def within_range(
        self, queries: np.ndarray, beam_width: int, are_members: bool
    ) -> np.ndarray:
        """Return a boolean query-by-point matrix of the pairs found to meet the threshold, within a small tolerance.

        Runs a greedy search from the medoids towards each query, then follows the incoming and outgoing edges of every
        match until no new ones are found, so the number of matches per query is unbounded.
        """
        queries, matches = queries.astype(np.float32), np.zeros(
            (len(queries), len(self.points)), bool
        )
        src, cols = np.nonzero(self.edges != NO_NODE)
        dst = self.edges[src, cols]
        num_nodes = len(self.points)
        src, dst = np.divmod(
            np.unique(np.concatenate([src * num_nodes + dst, dst * num_nodes + src])),
            num_nodes,
        )
        edge_offsets = np.searchsorted(src, np.arange(num_nodes + 1))
        for chunk in batch_slices(len(queries), _QUERY_BATCH_SIZE):
            query_idx = np.arange(chunk.start, chunk.stop)
            self_nodes = np.where(
                np.isin(query_idx, self.medoids) | (not are_members), NO_NODE, query_idx
            )
            entry_points = np.column_stack(
                [
                    np.broadcast_to(self.medoids, (len(query_idx), len(self.medoids))),
                    self_nodes,
                ]
            )
            nodes, cosines = self._greedy_search(
                queries[chunk], entry_points, beam_width
            )
            query, col = np.nonzero(cosines >= self.threshold - _EPSILON)
            matches[chunk] = self._expand(
                queries[chunk], query, nodes[query, col], edge_offsets, dst
            )
        return matches

    def _expand(
        self,
        queries: np.ndarray,
        query: np.ndarray,
        node: np.ndarray,
        edge_offsets: np.ndarray,
        dst: np.ndarray,
    ) -> np.ndarray:
        matches = np.zeros((len(queries), len(self.points)), bool)
        degrees = np.diff(edge_offsets)
        seen = matches.copy()
        while len(query):
            matches[query, node] = seen[query, node] = True
            reached = np.zeros_like(seen)
            for chunk in batch_slices(len(query), 20_000):
                counts = degrees[node[chunk]]
                reached[
                    np.repeat(query[chunk], counts),
                    dst[index_ranges(edge_offsets[node[chunk]], counts)],
                ] = True
            query, node = np.nonzero(reached & ~seen)
            seen |= reached
            in_range = (
                pair_cosines(queries, query, self.points, node)
                >= self.threshold - _EPSILON
            )
            query, node = query[in_range], node[in_range]
        return matches

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        row, col = np.nonzero(nodes != NO_NODE)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[row, col] = np.einsum(
            "ij,ij->i", queries.take(row, 0), self.points.take(nodes[row, col], 0)
        )
        return cosines

    def _greedy_search(
        self, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search for each query and return the expanded nodes and their cosine similarities.

        Edges between near-duplicates are skipped while far from the query. They cannot lead to a match, and a large
        cluster of duplicates would fill the beam.
        """
        rows = np.arange(len(queries))
        near_threshold = 2 * max(self.threshold, 0) ** 2 - 1 - _EPSILON
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[rows[:, None], entry_points] = seen[:, NO_NODE] = True
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, max(0, beam_width - entry_points.shape[1]))),
            constant_values=NO_NODE,
        )
        cosines = self._cosines(queries, nodes)
        visited = []
        visited_cosines = []
        frontier = cosines.copy()
        while True:
            best = frontier.argmax(axis=1)
            visited_cosines.append(frontier[rows, best])
            is_active = visited_cosines[-1] > -np.inf
            visited.append(np.where(is_active, nodes[rows, best], NO_NODE))
            if not is_active.any():
                return np.column_stack(visited), np.column_stack(visited_cosines)
            active = rows[is_active]
            current = visited[-1][is_active]
            frontier[rows, best] = -np.inf
            skip_edge = (self._edge_cosines[current] >= self.threshold) & (
                visited_cosines[-1][active, None] < near_threshold
            )
            neighbours = np.where(
                skip_edge | seen[active[:, None], self.edges[current]],
                NO_NODE,
                self.edges[current],
            )
            seen[active[:, None], neighbours] = True
            neighbour_cosines = self._cosines(queries[active], neighbours)
            merged_cosines = np.hstack([cosines[active], neighbour_cosines])
            top_idx = np.argpartition(-merged_cosines, nodes.shape[1] - 1, axis=1)[
                :, : nodes.shape[1]
            ]
            top_idx += np.arange(len(active))[:, None] * merged_cosines.shape[1]
            for values, added in (
                (nodes, neighbours),
                (cosines, neighbour_cosines),
                (frontier, neighbour_cosines),
            ):
                values[active] = np.hstack([values[active], added]).take(top_idx)

    def _prune(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        cosines: np.ndarray,
        degree: int,
    ) -> None:
        """Apply robust pruning: link each node to its nearest candidate, drop those much closer to that one, repeat."""
        rows = np.arange(len(nodes))
        vectors = self.points[candidates]
        remaining = np.where(candidates == nodes[:, None], -np.inf, cosines)
        self.edges[nodes], self._edge_cosines[nodes] = NO_NODE, -np.inf
        for col in range(degree):
            best = remaining.argmax(axis=1)
            self._edge_cosines[nodes, col] = remaining[rows, best]
            self.edges[nodes, col] = np.where(
                remaining[rows, best] > -np.inf, candidates[rows, best], NO_NODE
            )
            cosines_to_best = (vectors @ vectors[rows, best][:, :, None])[:, :, 0]
            remaining[ALPHA**2 * (1 - cosines_to_best) <= 1 - cosines] = remaining[
                rows, best
            ] = -np.inf

    def _link_back(self, new_nodes: np.ndarray, degree: int) -> None:
        """Add reverse edges for the new nodes and prune any adjacency lists that overflow."""
        row, col = np.nonzero(self.edges[new_nodes] != NO_NODE)
        src = self.edges[new_nodes[row], col]
        dst = new_nodes[row]
        cosines = self._edge_cosines[new_nodes[row], col]
        missing = np.flatnonzero((self.edges[src] != dst[:, None]).all(axis=1))
        order = missing[np.lexsort((-cosines[missing], src[missing]))]
        order = order[positions_in_runs(src[order]) < degree]
        nodes, rows = np.unique(src[order], return_inverse=True)
        adjacency = np.pad(
            self.edges[nodes], ((0, 0), (0, degree)), constant_values=NO_NODE
        )
        edge_cosines = np.pad(
            self._edge_cosines[nodes], ((0, 0), (0, degree)), constant_values=-np.inf
        )
        cols = (adjacency != NO_NODE).sum(axis=1)[rows] + positions_in_runs(rows)
        adjacency[rows, cols], edge_cosines[rows, cols] = dst[order], cosines[order]
        max_degree = self.edges.shape[1]
        self.edges[nodes], self._edge_cosines[nodes] = (
            adjacency[:, :max_degree],
            edge_cosines[:, :max_degree],
        )
        overflow = np.flatnonzero(adjacency[:, max_degree] != NO_NODE)
        for chunk in batch_slices(len(overflow), _QUERY_BATCH_SIZE):
            self._prune(
                nodes[overflow[chunk]],
                adjacency[overflow[chunk]],
                edge_cosines[overflow[chunk]],
                degree,
            )
