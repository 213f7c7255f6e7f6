"""Overlapping clustering of unit vectors, used to assign vectors to shards."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from kerbline.llm.arrays import batch_slices

MOST_CENTRES = 2_048
NO_CORE = -1
# Stop increasing the overlap once this fraction of pairs exactly at the similarity threshold share a cluster.
MIN_COASSIGNMENT_RATE = 0.98
_PROBES = 4_000
_ROW_BATCH_SIZE = 2_048
_KMEANS_ITERATIONS = 5


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-30)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (points[batch] @ centroids.T).argmax(axis=1)
            for batch in batch_slices(len(points), _ROW_BATCH_SIZE)
        ]
    )


def fit_spherical_kmeans(
    points: np.ndarray, k: int, dedup_threshold: float
) -> np.ndarray:
    """Fit up to ``k`` spherical k-means centroids to shuffled points.

    Centroids with a cosine similarity of at least ``dedup_threshold`` are deduplicated, so that a group of near
    duplicates is not split across clusters.
    """
    centroids = _l2_normalize(points[:k])
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest(points, centroids), points)
        centroids = _l2_normalize(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= dedup_threshold, -1).any(axis=1)
        ]
    return centroids


@dataclass(frozen=True)
class Clustering:
    """A product quantizer with one codebook per subspace. A cluster combines one centroid from each codebook.

    One codebook supports up to ``MOST_CENTRES`` clusters. Two support the square of that with the same sample size.
    """

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_clusters: int, dedup_threshold: float
    ) -> Clustering:
        """Fit approximately ``num_clusters`` clusters to a shuffled sample of unit vectors."""
        num_codebooks = min(
            sample.shape[1], max(1, math.ceil(math.log(num_clusters, MOST_CENTRES)))
        )
        num_centroids = min(
            MOST_CENTRES, math.ceil(num_clusters ** (1 / num_codebooks))
        )
        subspaces = np.array_split(sample.astype(np.float32), num_codebooks, axis=1)
        return cls(
            tuple(
                fit_spherical_kmeans(subvectors, num_centroids, dedup_threshold)
                for subvectors in subspaces
            )
        )

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return the IDs of each point's ``k`` nearest clusters (or all, if there are fewer), in ascending ID order."""
        return np.concatenate(
            [
                self._nearest(points[batch], k)
                for batch in batch_slices(len(points), _ROW_BATCH_SIZE)
            ]
        )

    def cores(self, points: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return each point's nearest cluster if the similarity exceeds ``min_cosine`` by a margin, else ``NO_CORE``."""
        ids = np.zeros(len(points), np.int64)
        scores = np.zeros(len(points))
        for centroids, subvectors in zip(
            self.codebooks, np.array_split(points, len(self.codebooks), axis=1)
        ):
            nearest = _nearest(subvectors, centroids)
            ids = ids * len(centroids) + nearest
            scores = scores + (subvectors * centroids[nearest]).sum(axis=1)
        return np.where(
            scores / math.sqrt(len(self.codebooks)) > min_cosine + 1e-5, ids, NO_CORE
        )

    def meeting_share(self, points: np.ndarray, overlap: int, cosine: float) -> float:
        """Estimate the fraction of points that share a cluster with a random unit vector at similarity ``cosine``.

        Points close to a centroid almost always do, so they are excluded unless no others remain. A large group of
        them would otherwise inflate the co-assignment rate.
        """
        is_non_core = self.cores(points, cosine) == NO_CORE
        points = points[is_non_core] if is_non_core.any() else points
        noise = np.random.default_rng(len(points)).uniform(-1, 1, points.shape)
        orthogonal = _l2_normalize(
            noise - (noise * points).sum(axis=1, keepdims=True) * points
        )
        rotated = cosine * points + math.sqrt(1 - cosine**2) * orthogonal
        ids = np.sort(
            np.hstack([self.nearest(points, overlap), self.nearest(rotated, overlap)]),
            axis=1,
        )
        return float((ids[:, 1:] == ids[:, :-1]).any(axis=1).mean())

    def _nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        ids = np.zeros((len(points), 1), np.int64)
        scores = np.zeros((len(points), 1))
        for centroids, subvectors in zip(
            self.codebooks, np.array_split(points, len(self.codebooks), axis=1)
        ):
            codes, code_scores = _top_k(
                np.arange(len(centroids))[None], subvectors @ centroids.T, k
            )
            ids = (ids[:, :, None] * len(centroids) + codes[:, None]).reshape(
                len(points), -1
            )
            ids, scores = _top_k(
                ids,
                (scores[:, :, None] + code_scores[:, None]).reshape(len(points), -1),
                k,
            )
        return np.sort(ids, axis=1)


def fit_overlapping_clusters(
    draw_sample: Callable[[int], np.ndarray],
    num_shards: float,
    overlap: int,
    threshold: float,
    sample_rows: int,
) -> tuple[Clustering, int]:
    """Fit a clustering for data that fills ``num_shards`` shards, and return it with the number of clusters per point.

    ``draw_sample(n)`` returns a shuffled sample of at most ``n`` unit vectors. Adding clusters or a second codebook
    separates more pairs. The overlap therefore grows until the co-assignment rate of pairs at ``threshold``, measured
    on held-out points, reaches either the rate of the initial ``overlap`` on a small table or
    ``MIN_COASSIGNMENT_RATE``.
    """

    def fit_and_evaluate(num_clusters: int) -> tuple[Clustering, float]:
        train_size = min(sample_rows, 64 * num_clusters)
        sample = draw_sample(train_size + _PROBES)
        clustering = Clustering.fit(sample[:train_size], num_clusters, threshold)
        return clustering, clustering.meeting_share(
            sample[-_PROBES:], overlap, threshold
        )

    clustering, baseline_rate = fit_and_evaluate(4 * overlap)
    if num_shards <= 4:
        return clustering, overlap
    while True:
        clustering, coassignment_rate = fit_and_evaluate(
            math.ceil(num_shards * overlap)
        )
        if coassignment_rate >= min(baseline_rate, MIN_COASSIGNMENT_RATE):
            return clustering, overlap
        overlap += math.ceil(overlap / 4)


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    top_indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
    return np.take_along_axis(ids, top_indices, 1), np.take_along_axis(
        scores, top_indices, 1
    )
