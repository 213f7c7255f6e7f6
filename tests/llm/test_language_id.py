import numpy as np

from kerbline.llm.language_id import (
    LanguageFilters,
    fit_filters,
    identify_languages,
    keep_known_languages,
)
from kerbline.llm.queries import language_predictions
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, read_input, records

# Eleven synthetic languages, so that the bitmasks span more than one byte. Adjacent ones share half their syllables.
SYLLABLES = [consonant + vowel for consonant in "bdfgkmnprstж" for vowel in "aeiouä"]
LANGUAGES = {f"l{i:02}": SYLLABLES[6 * i : 6 * i + 12] for i in range(11)}


def make_corpus(seeds, num_words):
    return [
        (seed, generate_text(seed, num_words, syllables), None, lang)
        for lang, syllables in LANGUAGES.items()
        for seed in seeds
    ]


def test_held_out_accuracy_on_sample_corpus(spark, medium_tables):
    lang_by_id = {
        row["doc_id"]: row["lang"] for row in read_input(medium_tables, "documents")
    }
    rows = records(language_predictions(spark, medium_tables))
    assert len(rows) == len(lang_by_id) and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == lang_by_id[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_handles_many_languages_and_edge_cases(spark):
    invalid_rows = [
        (None, None, None, "l00"),
        (1, "", None, "empty"),
        (2, "qqq", None, None),
    ]
    train_df = with_clashing_columns(
        documents(spark, make_corpus(range(20), 100) * 2 + invalid_rows)
    )
    filters = fit_filters(train_df, max_fit_rows=10)
    assert filters.languages == tuple(LANGUAGES)

    mixed_text = (
        generate_text(0, 8_000, LANGUAGES["l00"])
        + generate_text(0, 40_000, LANGUAGES["l10"]).upper()
    )
    known_rows = [*make_corpus([100, 101, 101], 15), (None, mixed_text, None, "l10")]
    non_alpha_rows = [
        (1, None, None, "und"),
        (2, "", None, "und"),
        (3, "12 + ½ ́!", None, "und"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*known_rows, *non_alpha_rows, (4, "未知的文字", None, "l00")])
    )
    predictions = records(
        identify_languages(docs.selectExpr("*", "1 AS lang_pred"), filters)
    )
    assert all(row["lang_pred"] == row["lang"] for row in predictions)
    assert_clashing_columns_preserved(predictions)
    assert_rows(
        keep_known_languages(docs, filters).select("doc_id", "text", "source", "lang"),
        known_rows,
    )


def test_score_corrects_for_saturated_filter_false_positives(spark):
    fitted = fit_filters(
        documents(spark, [(1, generate_text(1, 500, LANGUAGES["l00"]), None, "sparse")])
    )
    noise = (np.random.default_rng(0).random(fitted.planes.shape) < 0.9).astype(
        np.uint8
    )
    filters = LanguageFilters(("sparse", "crowded"), fitted.planes | noise << 1)
    half_known_text = f"{generate_text(2, 300, LANGUAGES['l00'])} {generate_text(3, 300, SYLLABLES[20:])}"
    (row,) = records(
        identify_languages(documents(spark, [(1, half_known_text)]), filters)
    )
    assert (
        row["lang_pred"] == "sparse"
        and 0.4 < row["lang_score"] < 0.6 < filters.false_positive_rates()[1]
    )


def test_filter_size_scales_with_large_alphabet(spark):
    # A synthetic language of random ideographs, nearly all of whose n-grams are distinct.
    code_points = (
        np.random.default_rng(0).integers(0x4E00, 0x9FA0, (100, 17_000)).tolist()
    )
    ideograph_rows = [
        (doc_id, "".join(map(chr, codes)), None, "wide")
        for doc_id, codes in enumerate(code_points)
    ]
    filters = fit_filters(documents(spark, ideograph_rows + make_corpus(range(5), 100)))
    assert filters.false_positive_rates().max() <= 0.03
    predictions = records(
        identify_languages(
            documents(spark, ideograph_rows[:3] + make_corpus([100], 15)), filters
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and row["lang_score"] > 0.5
        for row in predictions
    )


def test_empty_training_set(spark):
    filters = fit_filters(documents(spark, []))
    assert_rows(
        identify_languages(documents(spark, [(1, "word")]), filters),
        [(1, "word", None, None, "und", 0.0)],
    )
    assert identify_languages(documents(spark, []), filters).isEmpty()
    filtered_df = keep_known_languages(
        documents(spark, [(1, "word"), (2, "42"), (3, None)]), filters
    )
    assert_rows(filtered_df.select("doc_id"), [(1,)])
