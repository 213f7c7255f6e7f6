"""Nearest neighbour search within a block, using a kd-tree over projected vectors and a chi-square stopping test."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from kerbline.llm.arrays import positions_in_runs
from kerbline.llm.vectors import pair_cosines

LEAF_ROWS = 128
# Tolerance that exceeds the rounding error in a matrix product of unit vectors.
_EPSILON = 1e-12


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF by bisection. The degrees of freedom, ``dof``, must be even."""
    low, high = 0.0, 100.0 + 4 * dof
    for _ in range(60):
        mid = (low + high) / 2
        tail_prob = math.exp(-mid / 2) * sum(
            (mid / 2) ** n / math.factorial(n) for n in range(dof // 2)
        )
        low, high = (mid, high) if 1 - tail_prob < probability else (low, mid)
    return high


def projected_squared_radius(cosines: np.ndarray, quantile: float) -> np.ndarray:
    """Return the squared projected distance beyond which a vector's similarity is unlikely to exceed ``cosines``.

    The squared projected distance equals the true squared distance, ``2 - 2 cos``, times a chi-square variable.
    """
    return quantile * (2 - 2 * cosines + _EPSILON)


@dataclass(frozen=True)
class KdTree:
    """A complete, array-backed kd-tree with a bounding box per leaf. Node ``n`` has children ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: float) -> KdTree:
        """Split at the median of the highest-variance axis until there are at least ``min_leaves`` leaves."""
        size = 1 << math.ceil(math.log2(max(min_leaves, 1)))
        axes = np.zeros(size, np.intp)
        cuts = np.zeros(size)
        node_points = {1: points}
        lows, highs = (
            np.full((2 * size, points.shape[1]), bound) for bound in (-np.inf, np.inf)
        )
        for node in range(1, size):
            subset = node_points.pop(node)
            left = 2 * node
            right = 2 * node + 1
            axis = axes[node] = subset.var(axis=0).argmax() if len(subset) else 0
            cut = cuts[node] = (
                np.median(subset[:, axis])
                if len(subset)
                else np.clip(0, lows[node, 0], highs[node, 0])
            )
            node_points[left], node_points[right] = (
                subset[subset[:, axis] <= cut],
                subset[subset[:, axis] > cut],
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = lows[right, axis] = cut
        return cls(axes, cuts, lows[size:], highs[size:])

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.ones(len(points), np.intp)
        for _ in range(len(self.cuts).bit_length() - 1):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes - len(self.cuts)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        squared_distances = np.zeros((len(points), len(self.lows)))
        for values, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            squared_distances += (values - np.clip(values, lows, highs)) ** 2
        return squared_distances


class Block:
    """A bounded set of unit vectors and their ids, indexed by a kd-tree over their projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: np.ndarray
    ) -> None:
        points = vectors @ projection
        self._projection = projection
        self._tree = KdTree.fit(points, len(points) / LEAF_ROWS)
        leaves = self._tree.leaves_of(points)
        order = np.argsort(leaves, kind="stable")
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._points = points[order]
        self._leaf_starts = np.searchsorted(
            leaves[order], np.arange(len(self._tree.cuts) + 1)
        )

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        to_beat: np.ndarray,
        k: int,
        quantile: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` matches scoring at least ``to_beat``, as sorted (query, id, cosine) arrays.

        Each query visits leaves in order of projected distance and scores the points within its search radius. The
        radius shrinks as better neighbours are found, and the query stops at the first leaf outside it. Queries are
        processed as a batch, doubling the number of leaves visited on each iteration.
        """
        points = queries @ self._projection
        to_beat = to_beat.copy()
        distances = self._tree.distances(points)
        leaf_ranks = distances.argsort(axis=1).argsort(axis=1)
        query_idx = np.zeros(0, np.intp)
        match_idx = np.zeros(0, np.intp)
        cosines = np.zeros(0)
        start_rank = 0
        while True:
            radius_sq = projected_squared_radius(to_beat, quantile)
            to_visit = (
                (start_rank <= leaf_ranks)
                & (leaf_ranks <= 2 * start_rank)
                & (distances <= radius_sq[:, None])
            )
            if not to_visit.any():
                return query_idx, self._ids[match_idx], cosines
            pairs = [(query_idx, match_idx)]
            for leaf in np.flatnonzero(to_visit.any(axis=0)):
                active = np.flatnonzero(to_visit[:, leaf])
                rows = np.arange(*self._leaf_starts[leaf : leaf + 2])
                rows = rows[
                    (
                        _squared_distances(points[active], self._points[rows])
                        <= radius_sq[active, None]
                    ).any(axis=0)
                ]
                query, row = self._contenders(
                    ids[active], queries[active], to_beat[active], rows, k
                )
                pairs.append((active[query], rows[row]))
            query_idx, match_idx = map(np.concatenate, zip(*pairs))
            cosines = pair_cosines(queries, query_idx, self._vectors, match_idx)
            order = np.lexsort((self._ids[match_idx], -cosines, query_idx))
            ranks = positions_in_runs(query_idx[order])
            top_k = order[ranks < k]
            kth = order[ranks == k - 1]
            to_beat[query_idx[kth]] = np.maximum(to_beat[query_idx[kth]], cosines[kth])
            query_idx = query_idx[top_k]
            match_idx = match_idx[top_k]
            cosines = cosines[top_k]
            start_rank = 2 * start_rank + 1

    def _contenders(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        to_beat: np.ndarray,
        rows: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score ``rows`` using their full vectors and return the (query, row) indexes of the top-k candidates."""
        is_not_self = ids[:, None] != self._ids[rows]
        scores = np.where(is_not_self, queries @ self._vectors[rows].T, -np.inf)
        if len(rows) > k:
            to_beat = np.maximum(to_beat, np.partition(scores, -k)[:, -k])
        return np.nonzero(is_not_self & (scores >= to_beat[:, None] - _EPSILON))


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
