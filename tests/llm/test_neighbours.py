import numpy as np
import pytest

from kerbline.llm import projected_search
from kerbline.llm.neighbours import measure_recall, nearest_neighbours
from kerbline.llm.projected_search import Block, chi_square_quantile
from kerbline.llm.queries import nearest_embeddings
from tests.llm.corpus import (
    cosine_matrix,
    embeddings,
    make_invalid_vectors,
    with_clashing_columns,
)
from tests.support import assert_rows, read_input, collect_tuples


def compute_recall(neighbours, vectors, query_ids, k):
    """Return recall@k, asserting that each neighbour list is complete, sorted and has exact cosine scores."""
    cosines = cosine_matrix(vectors) - 3 * np.eye(len(vectors))
    neighbours = sorted(collect_tuples(neighbours))
    assert [row[:2] for row in neighbours] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(cosines[query_id, neighbour_id], abs=1e-14)
        for query_id, _, neighbour_id, score in neighbours
    )
    return np.mean(
        [
            neighbour_id in np.argsort(-cosines[query_id])[:k]
            for query_id, _, neighbour_id, _ in neighbours
        ]
    )


def make_clustered_vectors(num_vectors, dim, num_clusters):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((num_clusters, dim))
    return centroids[np.arange(num_vectors) % num_clusters] + 0.1 * rng.standard_normal(
        (num_vectors, dim)
    )


def test_recall_on_sample_embeddings(spark, large_tables):
    rows = sorted(read_input(large_tables, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            nearest_embeddings(spark, large_tables), vectors, range(0, len(rows), 50), 5
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    ("confidence", "least", "most"), [(0.98, 0.98, 1.0), (1e-6, 0.0, 0.9)]
)
def test_confidence_controls_recall_and_measure_recall_matches(
    spark, confidence, least, most
):
    vectors = np.random.default_rng(0).standard_normal((1500, 24))
    embeddings_df = embeddings(spark, enumerate(vectors))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    neighbours_df = nearest_neighbours(
        embeddings_df, queries_df, 4, confidence, block_rows=100
    )
    recall = compute_recall(neighbours_df, vectors, range(0, 1500, 20), 4)
    assert least <= recall <= most and measure_recall(
        embeddings_df, queries_df, neighbours_df, 4
    ) == pytest.approx(recall)


def test_search_terminates_early_on_well_separated_clusters(monkeypatch):
    vectors = make_clustered_vectors(16_384, 32, 800)
    comparison_counts = []
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    original_distances = projected_search._squared_distances

    def distances_spy(queries, points):
        comparison_counts.append(len(queries) * len(points))
        return original_distances(queries, points)

    monkeypatch.setattr(projected_search, "_squared_distances", distances_spy)
    block = Block(
        np.arange(len(vectors)),
        vectors,
        np.random.default_rng(1).standard_normal((32, 8)),
    )
    _, neighbour_ids, _ = block.search(
        np.arange(100),
        vectors[:100],
        np.full(100, -np.inf),
        3,
        chi_square_quantile(0.98, 8),
    )
    assert (
        np.mean(neighbour_ids == np.argsort(-vectors[:100] @ vectors.T)[:, 1:4].ravel())
        >= 0.95
    )
    assert sum(comparison_counts) < 0.25 * 100 * len(vectors)


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(0.95, 2),
        chi_square_quantile(0.99, 8),
    ] == pytest.approx([5.991, 20.090], abs=1e-3)


def test_handles_ties_and_edge_cases(spark):
    duplicate_rows = [(vec_id, [3.0, 4.0, 0.0]) for vec_id in range(10, 400)]
    edge_case_rows = [
        (1, [1e300, 0.0, 0.0]),
        (1, [1e300, 0.0, 0.0]),
        (2, [1e-300, 0.0, 0.0]),
        (None, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = with_clashing_columns(
        embeddings(
            spark, duplicate_rows + edge_case_rows + make_invalid_vectors(3, 500)
        )
    )
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter(
            "vec_id IN (1, 2, 10, 399) OR coalesce(vec_id, 500) >= 500"
        ),
        2,
    )
    expected = {1: [(2, 1.0), (10, 0.6)], 2: [(1, 1.0), (10, 0.6)]}
    expected |= {10: [(11, 1.0), (12, 1.0)], 399: [(10, 1.0), (11, 1.0)]}
    assert_rows(
        neighbours_df,
        [
            (query_id, rank, *hit)
            for query_id, hits in expected.items()
            for rank, hit in enumerate(hits, 1)
        ],
    )


def test_query_matches_only_vectors_of_same_dimension(spark):
    vectors = [
        [1.0, 0.0, 0.0],
        [4.0, 3.0, 0.0],
        [0.0, 1.0, 0.0],
        [1.0, 0.0],
        [3.0, 4.0],
        [1.0],
    ]
    embeddings_df = embeddings(spark, enumerate(vectors))
    neighbours_df = nearest_neighbours(embeddings_df, embeddings_df, 1)
    assert_rows(
        neighbours_df,
        [
            (0, 1, 1, 0.8),
            (1, 1, 0, 0.8),
            (2, 1, 1, 0.6),
            (3, 1, 4, 0.6),
            (4, 1, 3, 0.6),
        ],
    )
    assert measure_recall(
        embeddings_df, embeddings_df, neighbours_df.filter("query_id < 4"), 1
    ) == pytest.approx(0.8)


def test_fewer_than_k_candidates_and_empty_input(spark):
    embeddings_df = embeddings(spark, [(1, [1.0]), (2, [-2.0])])
    assert_rows(
        nearest_neighbours(embeddings_df, embeddings_df, 5),
        [(1, 1, 2, -1.0), (2, 1, 1, -1.0)],
    )
    assert nearest_neighbours(embeddings(spark, []), embeddings_df, 5).isEmpty()
    assert nearest_neighbours(embeddings_df, embeddings(spark, []), 5).isEmpty()
