import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from kerbline.llm import simhash
from kerbline.llm.queries import simhash_groups
from kerbline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    count_shared_bytes,
)
from kerbline.operators.components import connected_components
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    find_connected_components,
    table,
    with_clashing_columns,
)
from tests.support import assert_rows, read_input, records, collect_tuples


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return find_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def expected_rows(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = brute_force_groups(fingerprints, 2)
    return [
        (row[0], f"{fingerprint:016x}", rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]


def test_sample_corpus_matches_brute_force(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input(small_tables, "documents")
    ]
    assert_rows(simhash_groups(spark, small_tables), expected_rows(rows))


LONG_TEXT = generate_text(1, 70_000)
EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            "",
            " \t\r\n\v\f",
            "One",
            "one",
            "ONE two",
            "É a b",
            "é a b",
            "a\xa0b c",
            "a b c",
        ]
    ),
    (10, LONG_TEXT),
    (11, f"{LONG_TEXT} x"),
    (20, "twice the same row"),
    (20, "twice the same row"),
    (20, "same id, another text"),
    (None, "a b c"),
    (None, "no id at all"),
    (None, "no id at all"),
]


def test_handles_edge_cases(spark):
    assert_rows(
        find_near_duplicate_groups(
            with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
        ),
        expected_rows(EDGE_CASE_ROWS),
    )


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id"), zip([0, 3, 5, 6, 7, 8, 9, 10, 20, 20, None])
    )
    assert_clashing_columns_preserved(records(deduped_df))


@pytest.mark.parametrize(
    ("distance", "longest_list"), [(0, 2048), (2, 2048), (2, 3), (5, 2048)]
)
def test_splitting_posting_lists_preserves_components(spark, distance, longest_list):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(40):
            for bit in rng.sample(range(64), rng.randint(1, distance + 1)):
                fingerprint ^= 1 << bit
            fingerprints.add(fingerprint)
    fingerprints = np.sort(np.array(list(fingerprints), np.uint64).view(np.int64))
    edges_df = link_fingerprints(
        table(spark, zip(fingerprints), fingerprint=pa.int64()), distance, longest_list
    )
    roots = fingerprints[brute_force_groups(fingerprints.view(np.uint64), distance)]
    expected = {
        pair
        for pair in zip(fingerprints.tolist(), roots.tolist())
        if pair[0] != pair[1]
    }
    assert set(collect_tuples(connected_components(edges_df).table)) == expected


def test_counts_shared_bytes_across_batches(monkeypatch):
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 50)
    fingerprint_bytes = (
        np.random.default_rng(0).choice([0, 1, 255], (40, 8)).astype(np.uint8)
    )
    list_ids = np.arange(40) // 20
    batches = count_shared_bytes(
        fingerprint_bytes.view("<i8").ravel(), list_ids, np.full(40, 2)
    )
    actual = sorted(row for batch in batches for row in zip(*batch))
    pairs = [
        (a, b, (fingerprint_bytes[a, 2:] == fingerprint_bytes[b, 2:]).sum())
        for a in range(40)
        for b in range(a + 1, 40)
    ]
    assert actual == [
        (a, b, num_shared)
        for a, b, num_shared in pairs
        if num_shared and list_ids[a] == list_ids[b]
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
