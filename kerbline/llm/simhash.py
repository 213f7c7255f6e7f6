"""Near-duplicate detection with SimHash (Charikar, 2002) and a byte-position inverted index.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their 8 bytes. The index maps each (position,
byte) to a posting list of fingerprints. Each pair's shared bytes are counted from those lists, pairs with at least
``8 - d`` become candidates, and their Hamming distance is verified.

A posting list for a single byte holds 1/256 of the corpus, which would make counting quadratic. The shuffle therefore
handles a pair's first matches: each list is keyed by enough positional bytes to keep it short, and a task counts
matches at the remaining positions within it. No edge is missed, because every combination of first matches that can
reach ``8 - d`` has a posting list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr

from kerbline.functions.expressions import named, unique_column_name
from kerbline.functions.hashing import content_hash
from kerbline.llm.arrays import (
    index_ranges,
    run_starts,
    spanning_edges,
    union_groups,
    iter_utf8,
    rebatch_by_group,
)
from kerbline.llm.documents import ROW_KEY, join_results, use_small_batches
from kerbline.operators.components import connected_components
from kerbline.operators.joins import LookupTable
from kerbline.operators.ordering import first_per_group
from kerbline.sources.scratch import spill, spill_with_totals

FINGERPRINT_BYTES = 8
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_PAIRS_AT_ONCE = 1_000_000
# A posting list is identified by the mask of its key bytes and by their values.
_POSTING_COLUMNS = ("fingerprint", "mask", "key", "last_byte")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's unsigned fingerprint. A bit is set if it is set in the XXH64 of more than half the shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while block := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(block, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(block) // FINGERPRINT_BYTES
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes())


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Apply ``simhash`` to a column, reinterpreting the bits as a signed long. Null text is treated as empty."""

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.array(
                [simhash(t, shingle_words) for t in iter_utf8(texts)], np.uint64
            ).view(np.int64)
        )

    return simhash_udf(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (its connected component's smallest id).

    The output has one row per input row, so empty input gives empty output and duplicate rows are preserved. Null and
    blank texts all have fingerprint 0 and are matched like any other. ``component_id`` is null only if every id in
    the component is null. Other columns are ignored.
    """
    return _assign_groups(docs, shingle_words, max_distance).selectExpr(
        "doc_id",
        "format_string('%016x', fingerprint) AS fingerprint",
        "coalesce(head.doc_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last."""
    members = _assign_groups(docs, shingle_words, max_distance).filter(
        "head IS NOT NULL"
    )
    keep_flags = members.groupBy("row_key").agg(
        *named(finding="any(row_key = head.row_key)", rows="count(1)")
    )
    keep_flags = LookupTable.spilled(
        keep_flags.filter("NOT finding OR rows > 1").drop("rows")
    )
    flagged_df, needs_tiebreak_col = join_results(docs, keep_flags)
    deduped_df = flagged_df.filter(f"{needs_tiebreak_col} IS NULL")
    if not keep_flags.table.filter("finding").isEmpty():
        rank_col = unique_column_name(flagged_df, "_place")
        order_by = [expr(content_hash(docs))]
        canonical = first_per_group(
            flagged_df.filter(needs_tiebreak_col),
            ["doc_id", "text"],
            order_by,
            1,
            rank_col,
        )
        deduped_df = deduped_df.union(canonical.drop(rank_col))
    return deduped_df.drop(needs_tiebreak_col)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's fingerprint and its group's canonical row as ``head``, which is null for singleton groups."""
    use_small_batches(docs)
    columns = expr(ROW_KEY).alias("row_key"), fingerprint("text", shingle_words).alias(
        "fingerprint"
    )
    fingerprints = spill(docs.select("doc_id", *columns))
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    df = components.select("node AS fingerprint", "component").join(
        fingerprints, "fingerprint"
    )
    df = df.withColumn("component", coalesce("component", "fingerprint"))
    canonical = df.groupBy("component").agg(
        *named(head="min(struct(isnull(doc_id), doc_id, row_key))", n="count(1)")
    )
    return LookupTable.spilled(canonical.filter("n > 1").drop("n")).join(
        df, "component"
    )


def link_fingerprints(
    rows: DataFrame, max_distance: int, max_list_size: int = 2048
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all ``fingerprint`` pairs within ``max_distance``.

    A posting list with more than ``max_list_size`` fingerprints is split on the next shared byte until it is short
    enough, or its key covers so many bytes that few distinct values remain.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BYTES - 1} bits, or no byte is sure to match."
        )
    distinct_df, totals = spill_with_totals(
        rows.select("fingerprint").distinct(), rows="count(1)"
    )
    min_shared_bytes = FINGERPRINT_BYTES - max_distance
    min_depth = min(
        min_shared_bytes, max(2, math.ceil(math.log(totals["rows"] + 1, 256)) - 1)
    )
    postings = distinct_df.selectExpr("fingerprint", "0L AS mask", "-1 AS last_byte")
    short_lists = []
    for depth in range(1, min_shared_bytes + 1):
        postings = _extend_posting_keys(postings, latest=max_distance + depth - 1)
        if min_depth <= depth < min_shared_bytes:
            hot_keys = LookupTable.spilled(
                postings.groupBy("mask", "key")
                .count()
                .filter(f"count > {max_list_size}")
            )
            if hot_keys.is_empty:
                break
            short_lists.append(hot_keys.join(postings, ["mask", "key"], "anti"))
            postings = spill(hot_keys.join(postings, ["mask", "key"], "semi"))
    posting_lists = reduce(DataFrame.unionByName, short_lists, postings).repartition(
        "mask", "key"
    )
    find_edges = partial(_link_within_posting_lists, max_distance=max_distance)
    return posting_lists.sortWithinPartitions("mask", "key").mapInArrow(
        find_edges, "a long, b long"
    )


def _extend_posting_keys(postings: DataFrame, latest: int) -> DataFrame:
    """Emit a posting for each possible position of the next matching byte. Beyond ``latest``, too few bytes remain."""
    exploded_df = postings.selectExpr(
        "fingerprint",
        "mask",
        f"explode(sequence(last_byte + 1, {latest})) AS last_byte",
    )
    mask = "(mask | shiftleft(255L, 8 * last_byte))"
    return exploded_df.selectExpr(
        "fingerprint", f"{mask} AS mask", "last_byte", f"fingerprint & {mask} AS key"
    )


def _link_within_posting_lists(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "mask", "key"):
        fingerprints, masks, keys, last_bytes = (
            batch[name].to_numpy() for name in _POSTING_COLUMNS
        )
        matches_needed = (
            FINGERPRINT_BYTES
            - max_distance
            - np.bitwise_count(masks.view(np.uint64)).astype(int) // 8
        )
        # If the key alone gives enough matches, count its last byte too so that every pair becomes a candidate.
        start_positions = last_bytes + (matches_needed > 0)
        parents = np.arange(len(batch))
        for a, b, match_counts in count_shared_bytes(
            fingerprints, np.cumsum(run_starts(masks, keys)), start_positions
        ):
            is_candidate = match_counts >= matches_needed[a]
            a, b = a[is_candidate], b[is_candidate]
            within_distance = (
                np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
                <= max_distance
            )
            union_groups(parents, a[within_distance], b[within_distance])
        yield pa.record_batch(list(spanning_edges(parents, fingerprints)), ["a", "b"])


def count_shared_bytes(
    fingerprints: np.ndarray, list_ids: np.ndarray, start_positions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of row pairs in the same posting list that share bytes from its start position on, with counts."""
    row, position = np.nonzero(np.arange(FINGERPRINT_BYTES) >= start_positions[:, None])
    terms = (list_ids[row] * FINGERPRINT_BYTES + position) * 256 + (
        fingerprints[row] >> 8 * position & 255
    )
    order = np.argsort(terms, kind="stable")
    postings = row[order]
    next_index = np.argsort(order) + 1
    pair_counts = np.searchsorted(terms[order], terms, side="right") - next_index
    batch_ids = (np.cumsum(np.bincount(row, pair_counts)) // _PAIRS_AT_ONCE)[row]
    for batch in np.split(np.arange(len(row)), np.flatnonzero(np.diff(batch_ids)) + 1):
        a = np.repeat(row[batch], pair_counts[batch])
        b = postings[index_ranges(next_index[batch], pair_counts[batch])]
        pairs, match_counts = np.unique(a * len(fingerprints) + b, return_counts=True)
        yield *np.divmod(pairs, len(fingerprints)), match_counts
