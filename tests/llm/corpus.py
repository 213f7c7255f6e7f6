"""Helpers for building small test corpora. All text and vectors are synthetic."""

import random

import numpy as np
import pyarrow as pa

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row_key _row_key finding _finding fingerprint key count size start words use _bytes _item _place _verdict _cell "
    "_shard _salt block node lot copies a.b"
).split()


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "só", "ti", "vu", "zé"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(spark, rows, **column_types):
    """Build a three-partition DataFrame from tuples. Omitted trailing values become null."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text, source, lang) tuples."""
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
        lang=pa.string(),
    )


def embeddings(spark, rows):
    """Build a DataFrame from (vec_id, embedding) tuples."""
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS),
        "map(1, 2) AS lookup",
    )


def assert_clashing_columns_preserved(records):
    assert records and all(
        row[name] == "mine" for row in records for name in CLASHING_COLUMNS
    )


def make_invalid_vectors(dim, first_id):
    ones = [1.0] * (dim - 1)
    vectors = [
        None,
        [],
        [0.0] * dim,
        [None, *ones],
        [np.nan, *ones],
        [np.inf, *ones],
        [-np.inf, *ones],
    ]
    return list(enumerate(vectors, first_id))


def cosine_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def find_connected_components(adjacency):
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels
    return labels
