import numpy as np
import pytest

from kerbline.llm import clustering
from kerbline.llm.embedding_dedup import GraphSettings, find_near_duplicate_vectors
from kerbline.llm.queries import embedding_groups
from tests.llm.corpus import (
    cosine_matrix,
    embeddings,
    find_connected_components,
    make_invalid_vectors,
    with_clashing_columns,
)
from tests.support import assert_rows, read_input, collect_tuples

EMBEDDING_DIM = 48


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_vectors_with_duplicates(num_base, num_pairs, group_size, similarity=0.995):
    """Generate random vectors, pairs just above and below the threshold, exact copies and a near-duplicate group."""
    rng = np.random.default_rng(num_base)
    base = normalize(rng.standard_normal((num_base, EMBEDDING_DIM)))
    above = rotate_to_cosine(base[:num_pairs], 0.9001, rng)
    below = rotate_to_cosine(base[num_pairs : 2 * num_pairs], 0.8999, rng)
    return np.vstack(
        [
            base,
            above,
            below,
            base[[0, 0, -2]],
            rotate_to_cosine(base[[-1] * group_size], similarity, rng),
        ]
    )


def brute_force_dedup(vectors):
    adjacency = cosine_matrix(vectors) >= 0.9
    group_ids = find_connected_components(adjacency).tolist()
    return [
        (vec_id, degree - 1, group_ids[vec_id], vec_id == group_ids[vec_id])
        for vec_id, degree in enumerate(adjacency.sum(axis=1).tolist())
    ]


def full_recall_fraction(result, vectors):
    """Return the fraction of linked vectors with the expected degree, asserting that no vector has extra edges."""
    degrees, expected = (
        np.array([row[1] for row in rows])
        for rows in (sorted(collect_tuples(result)), brute_force_dedup(vectors))
    )
    assert (degrees <= expected).all() and degrees.sum() % 2 == 0
    return np.mean((degrees == expected)[expected > 0])


def test_finds_near_threshold_pairs_in_large_input(spark):
    vectors = make_vectors_with_duplicates(4000, 400, 0)
    result = find_near_duplicate_vectors(embeddings(spark, enumerate(vectors)))
    assert full_recall_fraction(result, vectors) >= 0.97


@pytest.mark.parametrize("closeness", [0.995, 0.965], ids=["counted", "searched"])
def test_groups_cross_shard_and_transitive_duplicates(spark, as_if_large, closeness):
    angles = np.radians(20 * np.arange(12))
    chain = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros((12, EMBEDDING_DIM - 2))]
    )
    vectors = make_vectors_with_duplicates(150, 0, 250, closeness)
    vectors = np.vstack(
        [
            vectors,
            rotate_to_cosine(vectors[[149] * 3], 0.94, np.random.default_rng(1)),
            chain,
        ]
    )
    result = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), settings=GraphSettings(shard_rows=25)
    )
    assert_rows(result, [(*row, 1.0) for row in brute_force_dedup(vectors)])


def test_failed_recall_audit_widens_search(spark, caplog):
    vectors = make_vectors_with_duplicates(600, 200, 0)
    low_recall_settings = GraphSettings(overlap=1, shard_rows=40, degree=4, beam=4)
    result = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), settings=low_recall_settings
    )
    assert "The audit found" in caplog.text
    assert (
        full_recall_fraction(result, vectors) >= 0.94
        and result.first().audit_recall >= 0.95
    )


@pytest.mark.parametrize("closeness", [0.995, 0.965], ids=["counted", "searched"])
def test_large_group_does_not_mask_missed_pairs_in_audit(spark, closeness):
    vectors = make_vectors_with_duplicates(600, 25, 900, closeness)
    low_recall_settings = GraphSettings(overlap=1, shard_rows=100, audit_rows=200)
    rows = sorted(
        collect_tuples(
            find_near_duplicate_vectors(
                embeddings(spark, enumerate(vectors)), settings=low_recall_settings
            )
        )
    )
    assert np.mean([rows[600 + base_id][2] == base_id for base_id in range(25)]) >= 0.95


def test_audit_enforces_recall_when_duplicates_are_rare(spark):
    vectors = make_vectors_with_duplicates(1000, 12, 0)
    low_recall_settings = GraphSettings(
        overlap=1, shard_rows=40, degree=2, beam=2, audit_rows=8, attempts=1
    )
    result = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), settings=low_recall_settings
    )
    assert full_recall_fraction(result, vectors) >= 0.95


def test_falls_back_to_all_pairs_comparison(spark):
    vectors = make_vectors_with_duplicates(300, 100, 0)
    result = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)),
        settings=GraphSettings(overlap=1, attempts=1),
    )
    assert_rows(result, [(*row, 1.0) for row in brute_force_dedup(vectors)])


def test_uses_two_codebooks_when_clusters_exceed_centroid_limit(monkeypatch):
    monkeypatch.setattr(clustering, "MOST_CENTRES", 16)
    rng = np.random.default_rng(0)
    vectors = normalize(rng.standard_normal((3000, EMBEDDING_DIM)))
    model = clustering.Clustering.fit(vectors, 200, 0.9)
    clusters = model.nearest(vectors, 3)
    rotated_clusters = model.nearest(rotate_to_cosine(vectors, 0.98, rng), 3)
    assert len(model.codebooks) == 2 and len(np.unique(clusters)) >= 200
    assert (clusters[:, :, None] == rotated_clusters[:, None]).any(
        axis=(1, 2)
    ).mean() > 0.98


def test_near_threshold_pairs_share_cluster_when_sized_for_millions_of_vectors():
    rng = np.random.default_rng(0)
    sample, vectors = np.split(normalize(rng.standard_normal((65_000, 64))), [60_000])
    model, overlap = clustering.fit_overlapping_clusters(
        lambda max_rows: sample[:max_rows], 4e6 / 1500, 3, 0.9, 50_000
    )
    clusters = model.nearest(vectors, overlap)
    rotated_clusters = model.nearest(rotate_to_cosine(vectors, 0.9001, rng), overlap)
    assert (
        len(model.codebooks) == 2
        and (clusters[:, :, None] == rotated_clusters[:, None]).any(axis=(1, 2)).mean()
        >= 0.97
    )


def test_multi_codebook_clustering_finds_near_threshold_pairs_without_retry(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(clustering, "MOST_CENTRES", 32)
    vectors = make_vectors_with_duplicates(2000, 500, 0)
    result = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), settings=GraphSettings(shard_rows=100)
    )
    assert "The audit found" not in caplog.text
    assert full_recall_fraction(result, vectors) >= 0.97


def test_sample_embedding_groups_match_brute_force(spark, small_tables):
    rows = sorted(read_input(small_tables, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert_rows(embedding_groups(spark, small_tables).drop("audit_recall"), expected)


def test_handles_edge_case_rows(spark):
    duplicates = [
        (1, [1.0] * 3),
        (1, [1.0] * 3),
        (None, [1e300] * 3),
        (0, [1e-300] * 3),
    ]
    valid_rows = [*duplicates, (2, [-1.0] * 3), (None, [1.0, 0.0, 0.0])]
    invalid_rows = make_invalid_vectors(3, 10) + make_invalid_vectors(3, 20)
    expected = [
        *((vec_id, 3, 0, vec_id == 0) for vec_id, _ in duplicates),
        (2, 0, 2, True),
        (None, 0, None, False),
    ]
    result = find_near_duplicate_vectors(
        with_clashing_columns(embeddings(spark, valid_rows + invalid_rows))
    ).drop("audit_recall")
    assert_rows(
        result, expected + [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows]
    )


def test_matches_only_vectors_of_same_dimension(spark):
    vectors_3d = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    df = embeddings(
        spark,
        enumerate(
            [*vectors_3d, [1.0, 0.0], [1.0, 0.0], [1.0, 0.1], [1.0], [1.0], [1.0] * 4]
        ),
    )
    expected = enumerate(
        [(1, 0), (1, 0), (0, 2), (0, 3), (2, 4), (2, 4), (2, 4), (1, 7), (1, 7), (0, 9)]
    )
    assert_rows(
        find_near_duplicate_vectors(df),
        [
            (vec_id, degree, group_id, vec_id == group_id, 1.0)
            for vec_id, (degree, group_id) in expected
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()
