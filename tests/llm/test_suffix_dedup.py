import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import suffix_runs
from kerbline.llm.queries import repeated_passages
from kerbline.llm.suffix_dedup import mark_repeats, remove_repeats
from kerbline.llm.suffix_runs import common_prefix, decode_run, encode_run, merge_runs
from kerbline.session import temporary_settings
from kerbline.sources import scratch
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, read_input, records


def brute_force_dedup(texts, min_bytes):
    """Yield each text's size in bytes, its removed spans and the segments that remain."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if counts[text[start : start + min_bytes]] > 1:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        segments = [
            text[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        ]
        yield len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], segments


def assert_matches_brute_force(docs, rows, min_bytes, **options):
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            [tuple(span.values()) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for row in records(mark_repeats(docs, min_bytes, **options))
    ]
    reference = brute_force_dedup([text for _, text in rows], min_bytes)
    expected = [
        (row[0], size, spans, b"".join(segments))
        for row, (size, spans, segments) in zip(rows, reference)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def merge_encoded_runs(runs):
    encoded_runs = [
        encode_run([(text, b"before", (-1, 2, 3)) for text in sorted(run)])
        for run in runs
    ]
    return [
        (lcp, suffix[0])
        for lcp, suffix in merge_runs([decode_run(run) for run in encoded_runs])
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([b"a" * 20, b"b", b"\0"]), max_size=6).map(
                b"".join
            )
        ),
        max_size=11,
    )
)
def test_merge_returns_sorted_suffixes_and_lcp_array(runs):
    texts = sorted(text for run in runs for text in run)
    assert merge_encoded_runs(runs) == [
        (len(os.path.commonprefix(pair)), pair[1]) for pair in zip([b"", *texts], texts)
    ]


def test_merge_skips_known_common_prefix(monkeypatch):
    runs = [
        [
            b"x" * 1000 + random.Random(100 * run + row).randbytes(4)
            for row in range(100)
        ]
        for run in range(8)
    ]
    decoded_runs = [
        list(decode_run(encode_run([(text, b"", (0, 0, 0)) for text in sorted(run)])))
        for run in runs
    ]
    bytes_compared = []

    def common_prefix_spy(a, b, known_lcp):
        bytes_compared.append(common_prefix(a, b, known_lcp) - known_lcp)
        return known_lcp + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs([iter(run) for run in decoded_runs]))) == 800
    assert sum(bytes_compared) < 8 * 1000


def test_sample_corpus_matches_brute_force(spark, small_tables):
    rows = read_input(small_tables, "documents")
    expected = [
        (
            row["doc_id"],
            size,
            size - sum(map(len, segments)),
            len(spans),
            hashlib.sha256(b"".join(segments)).hexdigest(),
        )
        for row, (size, spans, segments) in zip(
            rows, brute_force_dedup([row["text"] for row in rows], 400)
        )
    ]
    assert_rows(repeated_passages(spark, small_tables), expected)


def test_handles_edge_cases(spark, as_if_large):
    at_threshold, below_threshold, intra_doc_repeat = (
        random.Random(seed).randbytes(300).hex()[:size]
        for seed, size in enumerate([400, 399, 450])
    )
    long_text = generate_text(4, 20_000)
    texts = [None, "", "tiny", "tiny", f"{intra_doc_repeat}-{intra_doc_repeat}"]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        at_threshold,
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += ["a" * 400, "b" * 401, "xyz" * 30_000, long_text, long_text[28_000:32_000]]
    rows = [
        *enumerate(texts),
        *[(50, generate_text(5, 200))] * 2,
        (50, generate_text(6, 200)),
        (None, generate_text(7, 200)),
        (None, at_threshold),
    ]
    assert_matches_brute_force(with_clashing_columns(documents(spark, rows)), rows, 400)


@pytest.mark.parametrize(
    ("length", "fullest_bucket"), [(1, 50_000), (13, 50_000), (60, 50_000), (60, 6)]
)
def test_partial_repeats_match_brute_force(spark, length, fullest_bucket):
    rng = random.Random(length)
    phrases = [generate_text(seed, 1 + length // 12) for seed in range(9)]
    rows = [
        (doc_id, "".join(rng.choices(phrases, k=rng.randint(0, 9))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(
        documents(spark, rows), rows, length, fullest_bucket=fullest_bucket
    )


def test_remove_repeats_leaves_no_partial_utf8_characters(spark):
    passage = generate_text(1, 100)
    rows = [
        (1, f"aé{passage}€b"),
        (2, f"cũ{passage}₭d"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "� alone"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = remove_repeats(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id", "text"), [(1, "ab"), (2, "cd"), *rows[3:]])
    assert_clashing_columns_preserved(records(deduped_df))


def test_many_shuffle_partitions_do_not_create_many_small_files(spark, monkeypatch):
    spilled_dfs, original_spill = [], scratch.spill

    def spill_spy(df):
        spilled_dfs.append(original_spill(df))
        return spilled_dfs[-1]

    monkeypatch.setattr(scratch, "spill", spill_spy)
    num_cores = spark.sparkContext.defaultParallelism
    rows = [
        (doc_id, generate_text(doc_id // 2, 100)) for doc_id in range(20 * num_cores)
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(4 * num_cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        assert_matches_brute_force(documents(spark, rows), rows, 400)
    assert max(len(df.inputFiles()) for df in spilled_dfs) <= num_cores


def test_empty_input(spark):
    assert mark_repeats(documents(spark, [])).isEmpty()
