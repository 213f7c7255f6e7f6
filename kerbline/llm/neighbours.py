"""Approximate nearest neighbour search by cosine similarity, using a small random projection index (Sun et al., 2014).

Vectors are projected onto a few Gaussian directions and indexed in a kd-tree. Each query scores candidates in order of
projected distance, stopping when a chi-square test shows that more distant ones are unlikely to score higher.

The top levels of the tree partition the table into cells, which Spark distributes as blocks, one indexed per task. A
query searches its primary block first, and is then replicated only to the blocks still within its search radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr, lit, xxhash64

from kerbline.functions.expressions import double, named
from kerbline.llm.arrays import index_ranges, run_starts, batch_slices
from kerbline.llm.projected_search import (
    Block,
    KdTree,
    chi_square_quantile,
    projected_squared_radius,
)
from kerbline.llm.vectors import (
    VECTOR_KEY,
    split_by_dimension,
    to_unit_vectors,
    sample_rows,
    nullify_invalid_vectors,
)
from kerbline.operators.ordering import first_per_group
from kerbline.sources.scratch import spill

# Upper bounds on the sample size used to fit the top-level tree and on its number of cells.
SAMPLE_ROWS, MOST_CELLS = 32_768, 4_096
VALUES_PER_BLOCK = 4_000_000
_PAIRS_AT_ONCE = 100_000
_QUERY_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class _Layout:
    """Partition layout defined by the top-level kd-tree. Oversized cells are split into multiple blocks by id hash."""

    projection: np.ndarray
    tree: KdTree
    blocks_of_cell: np.ndarray

    def home_blocks(self, cells: np.ndarray, id_hashes: np.ndarray) -> np.ndarray:
        return (
            np.cumsum(self.blocks_of_cell)[cells]
            - 1
            - id_hashes % self.blocks_of_cell[cells]
        )

    def all_blocks(self, cells: np.ndarray) -> np.ndarray:
        counts = self.blocks_of_cell[cells]
        return index_ranges(np.cumsum(self.blocks_of_cell)[cells] - counts, counts)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    confidence: float = 0.98,
    num_projections: int = 8,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; others are ignored. Each true neighbour is found with
    probability at least ``confidence``. A query never matches its own id, ties go to the smaller id, and all candidates
    are returned if there are fewer than ``k``. Rows with a null id or invalid vector (see ``nullify_invalid_vectors``)
    are dropped. Duplicate rows count once, and queries with the same id share one result list. Queries are compared
    only with vectors of the same dimension. Empty input produces no rows.
    """
    if num_projections < 2 or num_projections % 2 or not 0 < confidence < 1:
        raise ValueError(
            "Give an even number of projections, and a confidence between 0 and 1."
        )
    candidates = spill(
        _limit_duplicate_vectors(nullify_invalid_vectors(vectors).dropna(), k + 1)
    )
    queries = nullify_invalid_vectors(queries)
    quantile = chi_square_quantile(confidence, num_projections)
    results = []
    for subset, num_rows, dim in split_by_dimension(candidates) or [(candidates, 0, 1)]:
        layout = _fit_layout(subset, num_rows, dim, num_projections, block_rows)
        results.append(
            _top_k_across_blocks(
                subset, queries.filter(f"size(embedding) = {dim}"), layout, k, quantile
            )
        )
    top_k = first_per_group(
        reduce(DataFrame.union, results),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
        "rank",
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _top_k_across_blocks(
    candidates: DataFrame, queries: DataFrame, layout: _Layout, k: int, quantile: float
) -> DataFrame:
    """Return each query's top ``k`` matches per block within its search radius, for vectors of the same dimension."""

    def with_search_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"lot": xxhash64("vec_id"), "to_beat": expr(double(-math.inf))}
        )

    indexed = _assign_primary_block(with_search_columns(candidates), layout)
    routed = _assign_primary_block(
        with_search_columns(queries.dropna().distinct()), layout
    )
    primary_results = spill(_search_blocks(indexed, routed, layout, k, quantile))
    kth_score = f"coalesce(get(found.score, {k - 1}), to_beat) AS to_beat"
    routed = _replicate_to_nearby_blocks(
        primary_results.selectExpr("vec_id", "embedding", "lot", kth_score, "block"),
        layout,
        quantile,
    )
    nearby_results = _search_blocks(indexed, routed, layout, k, quantile)
    return primary_results.union(nearby_results).selectExpr(
        "vec_id AS query_id", "inline(found)"
    )


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector. Ties go to smaller ids, so the rest can never rank."""
    keyed = df.withColumn("key", expr(VECTOR_KEY))
    ranked = keyed.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY key ORDER BY vec_id) AS place"
    )
    return (
        ranked.filter(f"place <= {max_copies}").distinct().select("vec_id", "embedding")
    )


def _fit_layout(
    df: DataFrame, num_rows: int, dim: int, num_projections: int, block_rows: int | None
) -> _Layout:
    rows_per_core = math.ceil(
        num_rows / df.sparkSession.sparkContext.defaultParallelism
    )
    block_rows = block_rows or max(256, min(rows_per_core, VALUES_PER_BLOCK // dim))
    num_cells = min(MOST_CELLS, num_rows / block_rows)
    projection = np.random.default_rng(0).standard_normal((dim, num_projections))
    sample = sample_rows(
        df, num_rows, min(SAMPLE_ROWS, math.ceil(256 * num_cells)), "cells"
    )["embedding"]
    tree = KdTree.fit(
        (
            to_unit_vectors(sample) @ projection
            if len(sample)
            else np.zeros((0, num_projections))
        ),
        num_cells,
    )

    @arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(to_unit_vectors(embeddings) @ projection))

    blocks_of_cell = np.ones(len(tree.cuts), np.int64)
    for cell_id, cell_size in df.groupBy(assign_cell("embedding")).count().collect():
        blocks_of_cell[cell_id] = math.ceil(cell_size / (1.5 * block_rows))
    return _Layout(projection, tree, blocks_of_cell)


def _assign_primary_block(df: DataFrame, layout: _Layout) -> DataFrame:
    @arrow_udf("long")
    def get_primary_block(embeddings: pa.Array, id_hashes: pa.Array) -> pa.Array:
        cells = layout.tree.leaves_of(to_unit_vectors(embeddings) @ layout.projection)
        return pa.array(layout.home_blocks(cells, id_hashes.to_numpy()))

    return df.withColumn("block", get_primary_block("embedding", "lot"))


def _replicate_to_nearby_blocks(
    queries: DataFrame, layout: _Layout, quantile: float
) -> DataFrame:
    """Replicate each query to every non-primary block whose cell is within its search radius."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(
                len(batch), max(1, _PAIRS_AT_ONCE // layout.blocks_of_cell.sum())
            ):
                rows = batch[chunk]
                distances = layout.tree.distances(
                    to_unit_vectors(rows["embedding"]) @ layout.projection
                )
                row, cell = np.nonzero(
                    distances
                    <= projected_squared_radius(rows["to_beat"].to_numpy(), quantile)[
                        :, None
                    ]
                )
                row = np.repeat(row, layout.blocks_of_cell[cell])
                block = layout.all_blocks(cell)
                is_new = block != rows["block"].to_numpy()[row]
                yield rows.drop_columns("block").take(row[is_new]).append_column(
                    "block", pa.array(block[is_new])
                )

    return queries.mapInArrow(route, queries.schema)


def _search_blocks(
    indexed: DataFrame, queries: DataFrame, layout: _Layout, k: int, quantile: float
) -> DataFrame:
    """Add each query's matches in its block as ``found``. Vectors sort first so that queries can be streamed."""

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            starts = np.flatnonzero(
                run_starts(batch["block"].to_numpy(), batch["is_query"].to_numpy())
            ).tolist()
            yield from (
                batch[start:stop]
                for start, stop in zip(starts, [*starts[1:], len(batch)])
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_runs in groupby(
            split_runs(batches), key=lambda run: run["block"][0]
        ):
            ids, vectors, block = (
                [np.zeros(0, np.int64)],
                [np.zeros((0, len(layout.projection)))],
                None,
            )
            for run in block_runs:
                if not run["is_query"][0].as_py():
                    ids.append(run["vec_id"].to_numpy())
                    vectors.append(to_unit_vectors(run["embedding"]))
                    continue
                block = block or Block(
                    np.concatenate(ids), np.concatenate(vectors), layout.projection
                )
                yield from (
                    search_batch(block, run[chunk])
                    for chunk in batch_slices(len(run), _QUERY_BATCH_SIZE)
                )

    def search_batch(block: Block, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["vec_id"].to_numpy()
        min_scores = batch["to_beat"].to_numpy()
        query_idx, *columns = block.search(
            ids, to_unit_vectors(batch["embedding"]), min_scores, k, quantile
        )
        offsets = np.searchsorted(query_idx, np.arange(len(batch) + 1))
        matches = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, ["vec_id", "score"])
        )
        return batch.drop_columns("is_query").append_column("found", matches)

    combined = indexed.withColumn("is_query", lit(0)).unionByName(
        queries.withColumn("is_query", lit(1))
    )
    partitioned = combined.repartitionById(
        int(layout.blocks_of_cell.sum()), col("block").cast("int")
    )
    schema = f"{combined.drop('is_query').schema.toNullable().toDDL()}, found array<struct<vec_id: long, score: double>>"
    return partitioned.sortWithinPartitions("block", "is_query", "vec_id").mapInArrow(
        search_partition, schema
    )


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = 1000,
) -> float:
    """Compute recall@k of ``results`` against brute-force ground truth for a sample of the queries.

    A neighbour tied with the last true neighbour counts as a hit. Recall is 1 if there are no true neighbours.
    """
    queries = nullify_invalid_vectors(queries).dropna()
    sample = sample_rows(
        queries.dropDuplicates(["vec_id"]), queries.count(), max_queries, "recall"
    )

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch], sample: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        ids = sample["vec_id"].to_numpy()
        query_vectors = to_unit_vectors(sample["embedding"])
        for batch in batches:
            for chunk in batch_slices(len(batch), _QUERY_BATCH_SIZE):
                scores = query_vectors @ to_unit_vectors(batch["embedding"][chunk]).T
                scores[ids[:, None] == batch["vec_id"][chunk].to_numpy()] = -np.inf
                top_k = np.sort(scores, axis=1)[:, -k:]
                yield pa.record_batch(
                    [np.repeat(ids, top_k.shape[1]), top_k.ravel()],
                    ["query_id", "score"],
                )

    scored = []
    for subset, _, dim in split_by_dimension(nullify_invalid_vectors(vectors).dropna()):
        if len(
            dim_sample := sample.filter(
                pc.equal(pc.list_value_length(sample["embedding"]), dim)
            )
        ):
            scored.append(
                subset.distinct().mapInArrow(
                    partial(compute_top_scores, sample=dim_sample),
                    "query_id long, score double",
                )
            )
    if not scored:
        return 1.0
    scores = reduce(DataFrame.union, scored).filter("score > -2")
    ground_truth = first_per_group(scores, ["query_id"], [desc("score")], k, "rank")
    ground_truth = ground_truth.groupBy("query_id").agg(
        *named(last_score="min(score)", due="count(1)")
    )
    per_query = ground_truth.join(results, "query_id", "left").groupBy(
        "query_id", "due"
    )
    hits = per_query.agg(*named(right="count_if(score >= last_score - 1e-12)"))
    return hits.selectExpr("coalesce(sum(right) / sum(due), 1D)").first()[0]
