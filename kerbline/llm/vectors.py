"""Shared helpers for the embedding operators: vector validation, sampling and exact cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from kerbline.functions.expressions import double
from kerbline.functions.hashing import uniform_fraction
from kerbline.llm.arrays import batch_slices

# 128-bit fingerprint that identifies a vector.
VECTOR_KEY = "named_struct('first', xxhash64(embedding), 'second', xxhash64(1, reverse(embedding)))"
# Spark sorts NaN above infinity, so checking the max and min catches all non-finite components.
_IS_VALID_VECTOR = f"""coalesce(
    size(array_compact(embedding)) = size(embedding)
    AND array_max(embedding) < {double(float("inf"))} AND array_min(embedding) > {double(float("-inf"))}
    AND (array_max(embedding) <> 0 OR array_min(embedding) <> 0), false)"""
_VALUES_PER_BATCH = 500_000


def nullify_invalid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` for all rows, replacing invalid embeddings with null.

    A vector is invalid if it is null, empty or all zeros, or contains a null or non-finite value.
    """
    return vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"IF({_IS_VALID_VECTOR}, embedding, NULL) AS embedding",
    )


def split_by_dimension(df: DataFrame) -> list[tuple[DataFrame, int, int]]:
    """Split valid vectors into (DataFrame, row count, dimension) groups. Cosine similarity needs equal dimensions."""
    counts = sorted(df.groupBy(size("embedding")).count().collect())
    return [
        (df.filter(f"size(embedding) = {dimension}"), count, dimension)
        for dimension, count in counts
    ]


def sample_rows(df: DataFrame, row_count: int, max_rows: int, salt: str) -> pa.Table:
    """Sample up to ``max_rows`` of the ``row_count`` input rows, selected and ordered by a hash of ``embedding``."""
    draw = uniform_fraction("embedding", 0, salt)
    return (
        df.filter(f"{draw} < {double(1.2 * max_rows / max(row_count, 1))}")
        .orderBy(expr(draw))
        .limit(max_rows)
        .toArrow()
    )


def to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize valid vectors of equal dimension into the rows of a float64 matrix, avoiding overflow."""
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    matrix = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def pair_cosines(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the cosine similarity of the unit vectors ``left[left_indices[i]]`` and ``right[right_indices[i]]``.

    Unlike a matrix product, this gives bit-identical results wherever a pair is computed, which preserves ties.
    """
    cosines = np.empty(len(left_indices), left.dtype)
    for batch in batch_slices(
        len(left_indices), max(1, _VALUES_PER_BATCH // left.shape[1])
    ):
        cosines[batch] = (left[left_indices[batch]] * right[right_indices[batch]]).sum(
            axis=1
        )
    return cosines.clip(-1, 1)
