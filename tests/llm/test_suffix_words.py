import random
import re
from collections import Counter

import pytest

from kerbline.llm.suffix_dedup import mark_repeats
from tests.llm.corpus import documents, generate_text
from tests.support import read_input, records


def windows(text, min_bytes, min_words):
    word_spans = [match.span() for match in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
    yield from (
        ("bytes", start, start + min_bytes)
        for start in range(len(text) - min_bytes + 1)
    )
    yield from (
        ("words", start, end)
        for (start, _), (_, end) in zip(word_spans, word_spans[min_words - 1 :])
    )


def assert_matches_brute_force(spark, rows, min_bytes, min_words, **options):
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    counts = Counter(
        (kind, text[start:end])
        for text in texts
        for kind, start, end in windows(text, min_bytes, min_words)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for kind, start, end in windows(text, min_bytes, min_words):
            if counts[kind, text[start:end]] > 1:
                duplicate_mask[start:end] = b"x" * (end - start)
        expected.append(
            (doc_id, [match.span() for match in re.finditer(b"x+", duplicate_mask)])
        )
    marked_df = mark_repeats(
        documents(spark, rows), min_bytes, min_words=min_words, **options
    )
    actual = [
        (row["doc_id"], [tuple(span.values()) for span in row["removed_spans"]])
        for row in records(marked_df)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_sample_corpus_with_edge_cases_matches_brute_force(spark, small_tables):
    at_threshold = generate_text(1, 50)
    below_threshold = generate_text(2, 49)
    long_text = generate_text(3, 12_000)
    unspaced_text = generate_text(4, 120).replace(" ", "")
    single_letter_words = " ".join(random.Random(5).choices("abcdefgh", k=50))
    texts = [
        None,
        "",
        " " * 200,
        at_threshold,
        f"\t{at_threshold}\r\n",
        f"x{at_threshold}",
        f"{at_threshold}x",
        at_threshold.replace(" ", "  ", 1),
    ]
    texts += [
        below_threshold,
        below_threshold,
        single_letter_words,
        single_letter_words,
        "a " * 51,
        long_text,
        " ".join(long_text.split()[4_600:5_400]),
        unspaced_text,
        unspaced_text,
    ]
    rows = [
        (row["doc_id"], row["text"]) for row in read_input(small_tables, "documents")
    ]
    rows += [
        *enumerate(texts),
        *[(50, generate_text(6, 52))] * 2,
        (None, f"{generate_text(7, 51)} - {generate_text(7, 51)}"),
    ]
    assert_matches_brute_force(spark, rows, 400, 50)


@pytest.mark.parametrize(
    ("min_words", "fullest_bucket"), [(1, 50_000), (9, 50_000), (30, 50_000), (12, 6)]
)
def test_partial_repeats_match_brute_force(spark, min_words, fullest_bucket):
    rng = random.Random(min_words)
    phrases = [
        generate_text(seed, 1 + min_words // 3) + rng.choice(["", " ", " ", "\n\n"])
        for seed in range(7)
    ]
    rows = [
        (doc_id, "".join(rng.choices(phrases, k=rng.randint(0, 12))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(
        spark, rows, 2_000, min_words, fullest_bucket=fullest_bucket
    )
