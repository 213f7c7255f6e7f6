"""Tests for toxicity scoring. The abusive sentences and their obfuscated spellings are synthetic test data."""

import random
from itertools import product
from statistics import mean

import pyarrow as pa
import pytest

from kerbline.llm.queries import toxicity_scores
from kerbline.llm.toxicity import (
    SEED_LEXICON,
    TextNormalizer,
    Lexicon,
    ToxicityScorer,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import read_input, records

score = ToxicityScorer(
    Lexicon(
        {"idiot*": 1.0, "trash": 0.5, "trash talk": 0.75, "ass": 1.0},
        ["trash can", "idiot proof"],
    )
)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.mark.parametrize(
    "spelling",
    [
        "IDIOT",
        "1d10t",
        "id!ot",
        "іdіοt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "idiots",
        "idiot!!!",
        "(idiot)$$",
    ],
)
def test_normalizes_obfuscated_spellings(spelling):
    assert (
        score(f"you {spelling} there")
        == score("you idiot there")
        == pytest.approx(0.5224, abs=1e-4)
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a classic passage",
        "room 455",
        "costs $55.",
        "the trash can",
        "Idiot-proof!",
    ],
)
def test_benign_text_scores_zero(text):
    assert score(text) == 0


def test_allowlisted_phrase_suppresses_only_its_own_match():
    assert score("trash can trash") == score("waste bin trash") > 0


def test_sums_weights_without_double_counting_overlaps():
    assert (
        score("trash here")
        < score("trash talk")
        < score("trash trash")
        == score("idiot here")
    )


def test_long_text_lowers_score_and_is_not_truncated():
    assert (
        0
        < score(f"{generate_text(1, 200_000)} idiot")
        < score(f"{generate_text(1, 500)} idiot")
        < score("idiot")
        < 1
    )


def test_normalization_is_idempotent():
    normalize = TextNormalizer()
    assert normalize(normalize("Ĺ0L, Grüße 7 ΑΒΓ!")) == normalize("Ĺ0L, Grüße 7 ΑΒΓ!")
    assert ToxicityScorer(Lexicon({}))("anything") == 0


def test_learns_new_insults_but_ignores_words_from_duplicated_text(spark):
    rng = random.Random(0)
    insults = ["grak", "blurf", "snÿd"]
    rows = []
    for doc_id in range(600):
        words = generate_text(doc_id, 80).split()
        for _ in range(3 if doc_id % 10 == 0 else 0):
            words.insert(rng.randrange(80), rng.choice(insults))
        rows.append((doc_id, " ".join(words), int(doc_id % 10 == 0)))
    rows += [
        (1000 + i, f"grak ka harmless lo blurf {generate_text(i, 1)}", 1)
        for i in range(40)
    ]
    docs = documents(spark, [row[:2] for row in rows])
    lexicon = learn_lexicon(
        docs, labels(spark, [(doc_id, toxic) for doc_id, _, toxic in rows[200:]])
    )
    assert ToxicityScorer(lexicon)("harmless") == 0
    flagged_ids = {
        row["doc_id"]
        for row in records(score_toxicity(docs, lexicon))
        if row["toxicity"] >= 0.3
    }
    assert flagged_ids == {doc_id for doc_id, _, toxic in rows if toxic}


def test_learns_stem_of_insult_with_unique_suffixes(spark):
    suffixes = ("".join(letters) for letters in product("bdfghjk", repeat=2))
    rows = [(doc_id, generate_text(doc_id, 80), 0) for doc_id in range(100)]
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} grakk{next(suffixes)} {generate_text(doc_id, 9)}",
            1,
        )
        for doc_id in range(100, 112)
    ]
    docs = documents(spark, [row[:2] for row in rows])
    scorer = ToxicityScorer(
        learn_lexicon(
            docs, labels(spark, [(doc_id, toxic) for doc_id, _, toxic in rows])
        )
    )
    assert (
        0
        < scorer(f"grakkest {generate_text(0, 40)}")
        < 0.3
        < scorer(f"grakkest {generate_text(0, 40)} gr4kkers")
    )
    assert scorer(f"ungrakked {generate_text(0, 40)}") == 0


def test_handles_edge_cases(spark):
    rows = [(None, "you moron"), (1, None), (2, ""), (3, "fine"), (3, "fine")]
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS toxicity", "1 AS toxic"
    )
    assert (
        learn_lexicon(
            docs, labels(spark, [(None, 1), (1, 1), (2, None), (3, 0), (3, 0)])
        )
        == SEED_LEXICON
    )
    scored = records(score_toxicity(docs))
    assert sorted(row["toxicity"] > 0.3 for row in scored) == [False] * 4 + [True]
    assert_clashing_columns_preserved(scored)


def test_empty_input(spark):
    assert score_toxicity(
        documents(spark, []), learn_lexicon(documents(spark, []), labels(spark, []))
    ).isEmpty()


@pytest.mark.parametrize(
    ("tables", "least_recall"), [("medium_tables", 0.9), ("large_tables", 0.98)]
)
def test_held_out_recall_and_precision_on_sample_corpus(
    spark, request, tables, least_recall
):
    """Measure recall on high-quality documents only, as some low-quality ones are labelled toxic with no abusive words."""
    input_dir = request.getfixturevalue(tables)
    labels_by_id = {row["doc_id"]: row for row in read_input(input_dir, "labels")}
    scored = records(toxicity_scores(spark, input_dir))
    held_out = [
        row | labels_by_id[row["doc_id"]]
        for row in scored
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    assert (
        mean(row["predicted"] for row in held_out if row["toxic"] and row["quality"])
        >= least_recall
    )
    assert mean(row["toxic"] for row in held_out if row["predicted"]) >= 0.95
