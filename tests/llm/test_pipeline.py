from collections import Counter
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from kerbline.llm.packing import assemble_sequences
from kerbline.llm.queries import END_ID, SEQUENCE_TOKENS, TOKENIZER
from kerbline.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import records

PASSAGE = generate_text(1000, 120)
LONG = generate_text(1001, 30_000)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 60), "abc"[doc_id % 3], "xx") for doc_id in range(60)
]
EDGE_CASE_ROWS = [
    (100, None, "a", "xx"),
    (101, "", None, None),
    (102, "1234 ---", "a", "xx"),
    (103, "未知的文字", "a", None),
    (104, LONG, "b", "xx"),
    (105, f"{LONG.replace('k', 'K')} kalo", "b", "xx"),
    (106, f"kalo mi<{PASSAGE}>nupe ra", None, "xx"),
    (107, f"{generate_text(107, 200)}[{PASSAGE}]", "c", None),
    CLEAN_ROWS[0],
    (None, generate_text(108, 60), "a", "xx"),
]


def test_each_stage_produces_expected_output(spark, tmp_path):
    docs = with_clashing_columns(
        documents(spark, CLEAN_ROWS + EDGE_CASE_ROWS)
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(records(docs))
    lang_filtered, doc_deduped, passage_deduped, mixed, packed = stage_outputs

    assert Counter(row["doc_id"] for row in lang_filtered) == Counter(
        [*range(60), 0, 104, 105, 106, 107, None]
    )
    assert Counter(row["doc_id"] for row in doc_deduped) == Counter(
        [*range(60), 104, 106, 107, None]
    )
    expected = {row["doc_id"]: row["text"].replace(PASSAGE, "") for row in doc_deduped}
    assert {row["doc_id"]: row["text"] for row in passage_deduped} == expected

    counts_before, counts_after = (
        Counter(row["source"] for row in rows for _ in row["text"].split())
        for rows in (passage_deduped, mixed)
    )
    assert counts_after.total() == counts_before.total() and all(
        counts_after[source] == 3 * counts_before[source] for source in ("a", "c", None)
    )
    assert all(row["n_chars"] == len(row["text"]) for row in passage_deduped + mixed)
    assert_clashing_columns_preserved(mixed)
    assert Counter(row["doc_id"] for row in packed if row["piece"] == 0) == Counter(
        row["doc_id"] for row in mixed
    )

    sequences = [
        np.frombuffer(row["ids"], "<u4").tolist()
        for row in records(assemble_sequences(docs))
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    encoded = [
        [*tokenizer.encode(row["text"], add_special_tokens=False).ids, END_ID]
        for row in mixed
    ]
    assert Counter(chain(*sequences)) == Counter(chain(*encoded))
    assert max(map(len, sequences)) <= SEQUENCE_TOKENS


def test_removes_repeated_passage_of_fifty_short_words(spark, tmp_path):
    at_threshold = generate_text(1, 50)
    below_threshold = generate_text(2, 49)
    assert len(at_threshold.encode()) < 390
    rows = [
        (1, f"one {at_threshold} two"),
        (2, f"three\n{at_threshold}\nfour"),
        (3, at_threshold),
        (4, f"a {below_threshold} b"),
        (5, f"c {below_threshold} d"),
    ]
    deduped_df = corpus_pipeline.remove_repeated_passages(
        spark, documents(spark, rows), str(tmp_path)
    )
    actual = sorted((row["doc_id"], row["text"]) for row in records(deduped_df))
    assert actual == [(1, "one  two"), (2, "three\n\nfour"), *rows[3:]]


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
