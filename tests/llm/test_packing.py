import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm.packing import assemble_sequences, best_fit, pack_sequences
from kerbline.llm.queries import TOKENIZER, pack_documents, packed_pieces
from kerbline.llm.tokens import Encoder, token_pieces, tokenizer_file
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_rows, read_input, records


def expected_pieces(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 4096):
            yield doc_id, start // 4096, start, len(ids[start:][:4096]), zlib.crc32(
                ids[start:][:4096]
            )


def count_contiguous_sequences(packed_rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row["offset"], row["length"] or 0)):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"] or 0
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Tokenizer.from_file(tokenizer_file(TOKENIZER)))


def make_lengths_df(spark, lengths):
    return table(spark, zip(lengths), length=pa.int64())


def test_best_fit_minimises_remaining_capacity():
    assert best_fit([6, 7, 3, 4, 10, 1], 10) == ([0, 1, 1, 0, 4, 5], [0, 0, 7, 6, 0, 0])


def test_sample_corpus_packing_is_near_optimal(spark, medium_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input(medium_tables, "documents")
    ]
    packed_df = packed_pieces(spark, medium_tables)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected_pieces(rows))
    min_sequences = math.ceil(sum(row["length"] for row in records(packed_df)) / 4096)
    assert count_contiguous_sequences(records(packed_df), 4096) <= min_sequences + 1


@settings(database=None, deadline=None, max_examples=2000)
@given(
    st.text(
        st.sampled_from("abST'.,!) \n1İΣßé\u0301\u1100\u1161ǅ")
        | st.characters(codec="utf-8")
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, text):
    assert encoder.by_word(text.encode()) == encoder.whole(text.encode())


def test_encoding_is_unchanged_when_cache_is_full(encoder):
    small_cache_encoder = Encoder(Tokenizer.from_file(tokenizer_file(TOKENIZER)), 3)
    text = generate_text(0, 500).encode()
    assert (
        small_cache_encoder.by_word(text) == encoder.whole(text)
        and len(small_cache_encoder) == 3
    )


def test_handles_edge_cases(spark):
    unicode_text = "It's ΟΔΟΣ \u0301é\xa0İ\x1c😀 12 <|endoftext|>!"
    texts = [
        None,
        "",
        " \n",
        "a " * 4095,
        "a " * 4096,
        generate_text(1, 9_000),
        "x" * 5_000,
        unicode_text,
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, "twice"), (20, "twice")]
    packed_df = pack_documents(with_clashing_columns(documents(spark, rows)))
    assert_rows(packed_df.drop("sequence_id", "offset"), expected_pieces(rows))
    count_contiguous_sequences(records(packed_df), 4096)


def test_underfilled_bins_are_merged_hierarchically(spark, as_if_large):
    lengths = [None, 0, *random.Random(0).choices(range(1, 9), k=1200)]
    packed_rows = records(
        pack_sequences(
            with_clashing_columns(make_lengths_df(spark, lengths)),
            1000,
            partition_items=8,
        )
    )
    assert len(packed_rows) == len(lengths)
    assert (
        count_contiguous_sequences(packed_rows, 1000)
        <= 2 * sum(filter(None, lengths)) / 1000
    )
    assert_clashing_columns_preserved(packed_rows)


def test_unmergeable_bins_stay_separate(spark):
    assert (
        count_contiguous_sequences(
            records(
                pack_sequences(
                    make_lengths_df(spark, [60] * 200 + [45]), 100, partition_items=8
                )
            ),
            100,
        )
        == 201
    )


def test_sequences_decode_to_original_documents(spark):
    rows = [(doc_id, f" {generate_text(doc_id, doc_id)}\n") for doc_id in range(25)]
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, decoded = Tokenizer.from_file(path), []
    for sequence in records(
        assemble_sequences(
            pack_sequences(token_pieces(documents(spark, rows), path, 256, 50256), 256)
        )
    ):
        pieces = np.split(
            np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:]
        )
        decoded += zip(
            sequence["doc_ids"], (tokenizer.decode(piece.tolist()) for piece in pieces)
        )
    assert sorted(decoded) == rows


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_sequences(make_lengths_df(spark, [5, 11]), 10)


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
