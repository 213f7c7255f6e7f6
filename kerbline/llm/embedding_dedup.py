"""Near-duplicate detection for embeddings, using range search over a proximity graph.

1. Deduplicate identical vectors into nodes, and assign each node to its nearest clusters. The number of assignments
   grows with the number of clusters.
2. Build a robust-pruned graph for each shard of each cluster, then merge each node's adjacency lists in Spark.
3. Search each node's shards starting from their medoids, and verify the candidate pairs in double precision.
4. Audit recall against brute force on samples of nodes, sampling nodes outside large groups separately. Retry with a
   wider search while the recall of any sample is too low.

Pairs are never shuffled. Each is counted in the first cluster that its endpoints share, and the task emits per-node
counts and a spanning forest. An oversized cluster is split into shards of bounded size, and each pair of shards is
compared in a separate task.

A *dense group* (the ``crowd`` column) is a set of nodes, too large for one shard, within half the threshold angle of
one centre. By the triangle inequality all its pairs are links, so they are counted without a search, and its shards
are compared only with those of the other nodes. This keeps the cost linear for very large groups of near-duplicates.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id

from kerbline.functions.expressions import double, case_when, named
from kerbline.functions.hashing import uniform_fraction
from kerbline.llm.arrays import batch_slices, union_groups
from kerbline.llm.clustering import NO_CORE, fit_overlapping_clusters
from kerbline.llm.proximity_graph import NO_NODE, ProximityGraph
from kerbline.llm.vectors import (
    VECTOR_KEY,
    split_by_dimension,
    to_unit_vectors,
    pair_cosines,
    sample_rows,
    nullify_invalid_vectors,
)
from kerbline.operators.components import connected_components
from kerbline.operators.joins import LookupTable
from kerbline.sources.scratch import spill

logger = logging.getLogger(__name__)

# A node with at least this many neighbours is in a large group, where links are easier to find than in isolated pairs.
LARGE_GROUP_SIZE = 8
_LINK_SCHEMA = "node long, partners long, links long, leader long"


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, search and the recall audit."""

    # Minimum number of clusters per node, and the target cluster size. Clusters over four times that size are split.
    overlap: int = 3
    shard_rows: int = 1_500
    # Edges per node after pruning, and the beam width of the greedy search.
    degree: int = 16
    beam: int = 20
    # Maximum number of nodes used to fit the clusters, or audited in one pass.
    sample_rows: int = 50_000
    # The audit sample starts at audit_rows nodes and grows until audit_linked_rows of them have true links.
    audit_rows: int = 2_000
    audit_linked_rows: int = 500
    # Below this recall the overlap, degree and beam are doubled. The search falls back to brute force once the
    # attempts are exhausted and a node's clusters hold as many rows as the whole table.
    least_recall: float = 0.95
    attempts: int = 3

    @property
    def most_shard_rows(self) -> int:
        return 4 * self.shard_rows

    def widened(self) -> GraphSettings:
        return replace(
            self, overlap=2 * self.overlap, degree=2 * self.degree, beam=2 * self.beam
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows with cosine similarity of at least ``threshold``, by approximate search.

    Returns each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` (the smallest id in its connected
    component), ``kept`` (whether the row has that id), and the ``audit_recall`` of the run. Invalid vectors (see
    ``nullify_invalid_vectors``) have no links. Duplicate rows link to each other. A null id never identifies a
    component and is not kept. Vectors of each dimension are searched separately, and the lowest recall is reported.
    Other columns are ignored, and empty input returns no rows.
    """
    keyed_df = nullify_invalid_vectors(vectors).selectExpr(
        "*", f"nvl2(embedding, {VECTOR_KEY}, NULL) AS key"
    )
    distinct = keyed_df.filter("key IS NOT NULL").groupBy("key", "embedding")
    distinct = distinct.agg(*named(copies="count(1)", first_id="min(vec_id)"))
    nodes = spill(distinct.withColumn("node", monotonically_increasing_id()))
    results = [
        _find_audited_links(df, count, threshold, settings)
        for df, count, _ in split_by_dimension(nodes)
        if count > 1
    ]
    link_dfs, recalls = zip(
        *results or [(vectors.sparkSession.createDataFrame([], _LINK_SCHEMA), 1.0)]
    )
    links = reduce(DataFrame.union, link_dfs)
    recall = min(recalls)
    link_counts = LookupTable.spilled(
        links.groupBy("node").agg(*named(links="sum(links)"))
    )
    components = connected_components(links.selectExpr("node AS a", "leader AS b"))
    linked = components.join(
        link_counts.join(nodes.drop("embedding"), "node"), "node"
    ).selectExpr(
        "key",
        "first_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, node) AS component",
    )
    linked = linked.filter("n_links > 0")
    min_ids = LookupTable.spilled(
        linked.groupBy("component").agg(*named(smallest="min(first_id)"))
    )
    key_lookup = LookupTable.spilled(
        min_ids.join(linked, "component").select("key", "n_links", "smallest")
    )
    return key_lookup.join(keyed_df.select("vec_id", "key"), "key").selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(smallest, vec_id), false) AS kept",
        f"{recall}D AS audit_recall",
    )


def _find_audited_links(
    nodes: DataFrame, num_nodes: int, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float]:
    """Widen the search until it passes the audit. Return its links plus those within dense groups, and its recall."""
    for attempt in itertools.count(1):
        clustered_df, overlap = _assign_clusters(nodes, num_nodes, threshold, settings)
        settings = replace(settings, overlap=overlap)
        links = spill(
            _graph_search(
                clustered_df,
                num_nodes * overlap // (2 * settings.shard_rows),
                threshold,
                settings,
            )
        )
        recall = _audit_recall(clustered_df, links, threshold, settings)
        if recall >= settings.least_recall:
            break
        logger.warning(
            "The audit found %.1f%% of the links with %s.", 100 * recall, settings
        )
        if (
            attempt >= settings.attempts
            and settings.overlap * settings.shard_rows >= num_nodes
        ):
            links = spill(
                _brute_force_search(
                    clustered_df, num_nodes, threshold, settings.most_shard_rows
                )
            )
            recall = 1.0
            break
        settings = settings.widened()
    dense_links = clustered_df.filter(f"crowd <> {NO_CORE}").selectExpr(
        "node", "nodes - 1", "rows - copies", "first_node"
    )
    return links.union(dense_links), recall


def _graph_search(
    clustered_df: DataFrame,
    num_partitions: int,
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Build and search a proximity graph per shard. Return the links in the format of ``_compare_shards``."""
    sharded_df = _assign_shards(clustered_df, settings.most_shard_rows)
    num_partitions = max(
        clustered_df.sparkSession.sparkContext.defaultParallelism, num_partitions
    )

    def build_adjacency(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        edges = ProximityGraph.build(
            to_unit_vectors(shard["embedding"]),
            threshold,
            settings.degree,
            settings.beam,
        ).edges
        offsets = np.concatenate([[0], np.cumsum((edges != NO_NODE).sum(axis=1))])
        neighbours = pa.ListArray.from_arrays(
            offsets, shard["node"].to_numpy()[edges[edges != NO_NODE]]
        )
        return pa.table([shard["node"], neighbours], ["node", "neighbours"])

    shards = sharded_df.select(
        "cluster", "shard", "node", "lot", "embedding"
    ).repartition(num_partitions, "cluster", "shard")
    adjacency = shards.groupBy("cluster", "shard").applyInArrow(
        build_adjacency, "node long, neighbours array<long>"
    )
    merge_expr = "sort_array(array_distinct(flatten(collect_list(neighbours))))"
    merged_adjacency = adjacency.groupBy("node").agg(*named(neighbours=merge_expr))
    return _compare_shards(
        sharded_df.join(merged_adjacency, "node"),
        num_partitions,
        threshold,
        settings.beam,
    )


def _brute_force_search(
    clustered_df: DataFrame, num_nodes: int, threshold: float, max_shard_rows: int
) -> DataFrame:
    """Put all nodes in one cluster and compare every pair. Return the links in the format of ``_compare_shards``."""
    sharded_df = _assign_shards(
        clustered_df.withColumn("clusters", expr("array(0L)")), max_shard_rows
    )
    num_partitions = max(
        clustered_df.sparkSession.sparkContext.defaultParallelism,
        num_nodes // max_shard_rows,
    )
    return _compare_shards(sharded_df, num_partitions, threshold, beam=None)


def _compare_shards(
    sharded_df: DataFrame, num_partitions: int, threshold: float, beam: int | None
) -> DataFrame:
    """Compare the shards of each cluster pairwise, returning one row per linked node and shard pair.

    ``partners`` counts the node's neighbours, ``links`` counts the input rows they represent, and ``leader`` is the
    root of its local component. Links within a dense group are excluded.
    """

    def search_shard_pair(key: tuple, table: pa.Table) -> pa.Table:
        return _link_shards(
            *(part.as_py() for part in key), table.sort_by("lot"), threshold, beam
        )

    shard_pairs = sharded_df.filter("meets > 0").selectExpr(
        "*", "explode(sequence(0L, meets - 1)) AS other"
    )
    shard_pairs = shard_pairs.selectExpr(
        "*", "least(shard, other) AS low", "greatest(shard, other) AS high"
    )
    grouped = shard_pairs.repartition(num_partitions, "cluster", "low", "high").groupBy(
        "cluster", "low", "high"
    )
    return grouped.applyInArrow(search_shard_pair, _LINK_SCHEMA)


def _assign_clusters(
    nodes: DataFrame, num_nodes: int, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, int]:
    """Assign each node its ``clusters`` and dense group (``crowd``).

    Returns the nodes with their dense group's ``nodes``, ``rows`` and ``first_node``, and the overlap required for a
    table of this size.
    """

    def sample_vectors(max_rows: int) -> np.ndarray:
        sample = sample_rows(nodes.select("embedding"), num_nodes, max_rows, "clusters")
        return to_unit_vectors(sample["embedding"]) if len(sample) else np.eye(1)

    num_shards = num_nodes / settings.shard_rows
    clustering, overlap = fit_overlapping_clusters(
        sample_vectors, num_shards, settings.overlap, threshold, settings.sample_rows
    )

    @arrow_udf("struct<clusters: array<long>, core: long>")
    def predict_clusters(embeddings: pa.Array) -> pa.Array:
        points = to_unit_vectors(embeddings)
        nearest = clustering.nearest(points, overlap)
        cluster_lists = pa.ListArray.from_arrays(
            np.arange(len(nearest) + 1) * nearest.shape[1], nearest.ravel()
        )
        cores = clustering.cores(points, math.cos(math.acos(threshold) / 2))
        return pa.StructArray.from_arrays([cluster_lists, cores], ["clusters", "core"])

    clustered_df = nodes.withColumn("place", predict_clusters("embedding"))
    clustered_df = spill(
        clustered_df.selectExpr(
            "node", "copies", "embedding", "key.first AS lot", "place.*"
        )
    )
    core_stats = clustered_df.groupBy("core").agg(
        *named(nodes="count(1)", rows="sum(copies)", first_node="min(node)")
    )
    dense_groups = LookupTable.spilled(
        core_stats.filter(f"core <> {NO_CORE} AND nodes > {settings.most_shard_rows}")
    )
    return (
        dense_groups.join(clustered_df, "core").withColumn(
            "crowd", expr(f"nvl2(nodes, core, {NO_CORE})")
        ),
        overlap,
    )


def _assign_shards(clustered_df: DataFrame, max_shard_rows: int) -> DataFrame:
    """Return one row per node and ``cluster``, with its ``shard`` and the number of shards to compare (``meets``).

    Within a cluster, the shards of the largest dense group are numbered last.
    """
    members = clustered_df.selectExpr(
        "node",
        "copies",
        "embedding",
        "lot",
        "crowd",
        "clusters",
        "explode(clusters) cluster",
    )
    largest_group = f"max(struct(count, crowd)) FILTER (WHERE crowd <> {NO_CORE})"
    sizes = (
        members.groupBy("cluster", "crowd")
        .count()
        .groupBy("cluster")
        .agg(*named(size="sum(count)", apart=largest_group))
    )
    shard_counts = sizes.selectExpr(
        "cluster",
        "apart.crowd AS apart",
        f"ceil((size - coalesce(apart.count, 0)) / {max_shard_rows}) AS open_shards",
        f"ceil(coalesce(apart.count, 0) / {max_shard_rows}) AS crowd_shards",
    )
    return (
        LookupTable.spilled(shard_counts)
        .join(members, "cluster")
        .selectExpr(
            *members.columns,
            "IF(crowd = apart, open_shards + pmod(lot, crowd_shards), pmod(lot, open_shards)) AS shard",
            "IF(crowd = apart, open_shards, open_shards + crowd_shards) AS meets",
        )
    )


def _link_shards(
    cluster: int,
    low: int,
    high: int,
    table: pa.Table,
    threshold: float,
    beam: int | None,
) -> pa.Table:
    """Find the links within one shard of a cluster, or between two. Use brute force if ``beam`` is None."""
    vectors = to_unit_vectors(table["embedding"])
    shards = table["shard"].to_numpy()
    left = np.flatnonzero(shards == low)
    right = np.flatnonzero(shards == high)

    def find_candidates(indexed: np.ndarray, queries: np.ndarray) -> np.ndarray:
        if not len(indexed):
            return np.zeros((len(queries), 0), bool)
        if beam is None:
            in_range = np.zeros((len(queries), len(indexed)), bool)
            points = vectors[indexed]
            for chunk in batch_slices(len(queries), 256):
                in_range[chunk] = vectors[queries[chunk]] @ points.T >= threshold - 1e-9
            return in_range
        adjacency = table["neighbours"].take(indexed).combine_chunks()
        targets = pc.index_in(adjacency.flatten(), table["node"].take(indexed))
        sources = adjacency.value_parent_indices().filter(targets.is_valid()).to_numpy()
        graph = ProximityGraph.from_edges(
            vectors[indexed], threshold, sources, targets.drop_null().to_numpy()
        )
        return graph.within_range(vectors[queries], beam, are_members=low == high)

    candidates = find_candidates(right, left)
    candidates |= (candidates if low == high else find_candidates(left, right)).T
    memberships = (
        table["clusters"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    copies = table["copies"].to_numpy()
    dense_groups = table["crowd"].to_numpy()
    roots = np.arange(len(table))
    neighbour_counts = np.zeros(len(table), np.int64)
    link_counts = np.zeros(len(table), np.int64)
    for chunk in batch_slices(len(left), 64):
        row, column = np.nonzero(candidates[chunk])
        a, b = left[chunk][row], right[column]
        should_count = ((a < b) | (low != high)) & (
            (dense_groups[a] != dense_groups[b]) | (dense_groups[a] == NO_CORE)
        )
        for b_clusters in memberships[b].T:
            should_count &= (b_clusters >= cluster) | (
                memberships[a] != b_clusters[:, None]
            ).all(axis=1)
        a, b = a[should_count], b[should_count]
        verified = pair_cosines(vectors, a, vectors, b) >= threshold
        a, b = a[verified], b[verified]
        for src, dst in ((a, b), (b, a)):
            np.add.at(neighbour_counts, src, 1)
            np.add.at(link_counts, src, copies[dst])
        union_groups(roots, a, b)
    columns = [table["node"], neighbour_counts, link_counts, table["node"].take(roots)]
    return pa.table(columns, ["node", "partners", "links", "leader"]).filter(
        neighbour_counts > 0
    )


def _audit_recall(
    clustered_df: DataFrame, links: DataFrame, threshold: float, settings: GraphSettings
) -> float:
    """Return the lowest recall across three strata: dense groups, other large groups, and the remaining nodes.

    Links within a dense group need no search and are excluded. A link between a dense group and a node outside any
    dense group is audited from that node, so dense group members are compared only with other dense groups.
    """
    neighbour_counts = LookupTable.spilled(
        links.groupBy("node").agg(*named(partners="sum(partners)"))
    )
    nodes = clustered_df.selectExpr(
        "node", "embedding", "crowd", "coalesce(first_node, node) AS family"
    )
    in_dense_group = f"crowd <> {NO_CORE}"
    stratum_expr = case_when(
        {in_dense_group: "'crowds'", f"partners >= {LARGE_GROUP_SIZE}": "'groups'"},
        "'rest'",
    )
    strata = neighbour_counts.join(nodes, "node").withColumn(
        "stratum", expr(stratum_expr)
    )
    stratum_stats = strata.groupBy("stratum").agg(
        *named(size="count(1)", several_crowds="min(crowd) < max(crowd)")
    )
    recall = 1.0
    for name, size, has_multiple_dense_groups in stratum_stats.collect():
        if name != "crowds" or has_multiple_dense_groups:
            candidates = nodes.filter(in_dense_group) if name == "crowds" else nodes
            recall = min(
                recall,
                _estimate_recall(
                    strata.filter(strata.stratum == name),
                    size,
                    candidates,
                    threshold,
                    settings,
                ),
            )
    return recall


def _estimate_recall(
    stratum: DataFrame,
    size: int,
    candidates: DataFrame,
    threshold: float,
    settings: GraphSettings,
) -> float:
    """Estimate recall on a sample, as the lower of the micro-average (per link) and the macro-average (per node).

    The sample grows until enough of its nodes have true links. It can therefore end up with no true links only after
    the whole stratum has been checked, which proves that none were missed.
    """
    hash_fraction = uniform_fraction("embedding", 0, "audit")
    start = 0
    step = settings.audit_rows
    expected = found = np.zeros(0, np.int64)
    while start < size and len(expected) < settings.audit_linked_rows:
        sample_df = stratum.filter(
            f"{hash_fraction} >= {double(start / size)} AND {hash_fraction} < {double((start + step) / size)}"
        )
        sample = sample_df.select("family", "embedding", "partners").toArrow()
        if len(sample):
            ground_truth = _count_true_neighbours(sample, candidates, threshold)
            expected = np.append(expected, ground_truth["partners"].to_numpy())
            found = np.append(
                found,
                sample["partners"]
                .fill_null(0)
                .to_numpy()[ground_truth["place"].to_numpy()],
            )
        start = start + step
        step = min(2 * step, settings.sample_rows)
    if not len(expected):
        return 1.0
    found = np.minimum(expected, found)
    return round(float(min(found.sum() / expected.sum(), (found / expected).mean())), 6)


def _count_true_neighbours(
    sample: pa.Table, candidates: DataFrame, threshold: float
) -> pa.Table:
    """Count each sampled node's neighbours outside its own ``family`` by brute force.

    Returns the index in the sample (``place``) and the count (``partners``) for nodes with at least one.
    """
    queries = to_unit_vectors(sample["embedding"])
    query_groups = sample["family"].to_numpy()

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(queries), np.int64)
        for batch in batches:
            for chunk in batch_slices(len(batch), 1024):
                points = to_unit_vectors(batch["embedding"][chunk])
                groups = batch["family"][chunk].to_numpy()
                for query_chunk in batch_slices(len(queries), 256):
                    in_range = queries[query_chunk] @ points.T >= threshold
                    rows = np.flatnonzero(in_range.any(axis=1))
                    counts[query_chunk.start + rows] += (
                        in_range[rows]
                        & (query_groups[query_chunk][rows, None] != groups)
                    ).sum(axis=1)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["place", "partners"]
        )

    partial_counts = candidates.select("family", "embedding").mapInArrow(
        count_neighbours, "place long, partners long"
    )
    return (
        partial_counts.groupBy("place").agg(*named(partners="sum(partners)")).toArrow()
    )
