"""Toxicity scoring with a weighted lexicon.

Texts and terms go through the same normalization, which handles homoglyphs, leetspeak and invisible characters.
One Aho-Corasick automaton then finds all terms and exception phrases in a single pass over the whole text. The weights
of the terms outside exception phrases are summed and normalized by text length.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from kerbline.functions.expressions import double, named
from kerbline.llm.arrays import CharacterMap, batch_slices, iter_texts
from kerbline.llm.toxic_terms import (
    EXCEPTION_PHRASES,
    HOMOGLYPHS,
    SEED_TERMS,
    SUBSTITUTIONS,
)
from kerbline.sources.scratch import spill_with_totals

# Length normalization has little effect on texts up to about this many words.
SHORT_TEXT_WORDS = 100
# Score growth rate: one full-weight term scores 0.5 in a short text and 0.3 in a 340-word text.
STEEPNESS = 0.75
# Priors: the odds that a term is abusive, and the toxic fraction of documents containing an abusive term.
PRIOR_ODDS, TOXIC_SHARE_IF_ABUSIVE = 1e-3, 0.95
# Posterior log-odds thresholds for keeping a term, and for accepting a word without pooling it by stem.
LIKELY_LOG_ODDS, SURE_LOG_ODDS = -1.5, 3
# Stem length bounds, and the minimum number of distinct endings a stem must have in toxic documents.
SHORTEST_STEM = 5
LONGEST_STEM = 12
LEAST_ENDINGS = 3
# Stems also match unseen words, so a stem match gets half the weight of a whole-word match.
STEM_CONFIDENCE = 0.5

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_BARE_NUMBER = re.compile(r"[0-9](?<![\w@$!].)[0-9]*+(?![@$!]?\w)")
_TRAILING_SYMBOLS = re.compile(r"[@$!](?<![@$!].)[@$!]*+(?!\w)")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exception phrases. Entries match whole words, or a word prefix if they end in *."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


SEED_LEXICON = Lexicon(
    {term: weight for weight, terms in SEED_TERMS.items() for term in terms},
    EXCEPTION_PHRASES,
)


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) == "Cf" or "\u0300" <= character <= "\u036f":
        return ""
    letter = _HOMOGLYPH_TO_LATIN.get(character) or character.lower()[0]
    letter = SUBSTITUTIONS.get(letter, letter)
    return letter if unicodedata.category(letter)[0] in "LMN" else " "


class TextNormalizer:
    """Normalizes text to lowercase words delimited by single spaces. Keeps accents, since they distinguish words."""

    def __init__(self) -> None:
        self._characters = CharacterMap(_normalize_character)

    def __call__(self, text: str) -> str:
        cleaned = _TRAILING_SYMBOLS.sub(
            " ", _BARE_NUMBER.sub(" ", unicodedata.normalize("NFKC", text))
        )
        return self._characters(cleaned).tobytes().decode("utf-32-le")


class ToxicityScorer:
    """Scores text against a lexicon compiled to an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        sorted_terms = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for phrase, weight in [
            *sorted_terms,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if normalized := self._fold(phrase).rstrip():
                pattern = normalized if phrase.endswith("*") else f"{normalized} "
                self._automaton.add_word(
                    pattern, (len(pattern), len(normalized), weight)
                )
        self._automaton.make_automaton()

    def __call__(self, text: str) -> float:
        """Return a score from 0 to 1 based on total term weight divided by the square root of the relative length.

        Dividing by length directly would hide an abusive paragraph in a long text. When several terms start at the
        same word, only the highest weight counts.
        """
        normalized = self._fold(text)
        matches = []
        exception_ends = Counter()
        max_weights = Counter()
        for last, (pattern_len, length, weight) in (
            self._automaton.iter(normalized) if len(self._automaton) else ()
        ):
            start = last + 1 - pattern_len
            if weight is not None:
                matches.append((start, start + length, weight))
                continue
            for position in range(start, start + length):
                exception_ends[position] = max(exception_ends[position], start + length)
        for start, end, weight in matches:
            if end > exception_ends[start]:
                max_weights[start] = max(max_weights[start], weight)
        density = max_weights.total() / math.sqrt(
            1 + (normalized.count(" ") - 1) / SHORT_TEXT_WORDS
        )
        return 1 - math.exp(-STEEPNESS * density)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. Null or empty text scores 0.

    Rows are scored independently on their full text, without a shuffle, so ids and duplicates have no effect.
    """

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ToxicityScorer(lexicon)
        for texts in batches:
            yield pa.array(map(scorer, iter_texts(texts)), pa.float64())

    return docs.withColumn("toxicity", toxicity("text"))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = SEED_LEXICON,
    max_fit_rows: int = 50_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend a lexicon with words and stems indicative of documents whose (``doc_id``, ``toxic``) label is 1.

    At most ``max_fit_rows`` labels are sampled by id hash. A term's weight is the posterior probability that it is
    abusive, times the toxic fraction of its documents, and the top ``max_terms`` by weight are kept. Counts for words
    too rare to classify individually are pooled by stem, which finds inflected insults from few labels.

    Label rows containing nulls are ignored, and an id with conflicting labels is treated as toxic. Returns the seed
    lexicon unchanged unless both classes are present.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        *named(toxic="max(CAST(toxic AS INT)) = 1")
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_fit_rows)
    labelled = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    term_usage = labelled.mapInArrow(
        _count_term_usage, "term string, context long, in_toxic long, in_clean long"
    )
    term_counts = term_usage.groupBy("term").agg(
        *named(
            contexts="count(DISTINCT context)",
            in_toxic="sum(in_toxic)",
            in_clean="sum(in_clean)",
        )
    )
    terms, totals = spill_with_totals(
        term_counts, toxic="sum(in_toxic)", clean="sum(in_clean)"
    )
    if not (totals["toxic"] and totals["clean"]):
        return seed_lexicon

    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    toxic_log_ratio = double(math.log(TOXIC_SHARE_IF_ABUSIVE / base_rate))
    clean_log_ratio = double(
        min(0, math.log((1 - TOXIC_SHARE_IF_ABUSIVE) / (1 - base_rate)))
    )
    log_odds = f"{double(math.log(PRIOR_ODDS))} + contexts * {toxic_log_ratio} + in_clean * {clean_log_ratio}"
    stems = _aggregate_by_stem(
        terms.filter(f"{log_odds} < {SURE_LOG_ODDS}")
    ).withColumn("trust", lit(STEM_CONFIDENCE))
    candidates = terms.withColumn("trust", lit(1.0)).unionByName(stems)
    accepted = candidates.filter(
        f"{log_odds} > {LIKELY_LOG_ODDS} AND in_toxic > in_clean"
    )
    weight = f"trust * in_toxic / (in_toxic + in_clean) / (1 + exp(-({log_odds})))"
    top_terms = (
        accepted.selectExpr("term", f"{weight} AS weight")
        .orderBy(desc("weight"), "term")
        .limit(max_terms)
    )
    learned = {
        term: max(weight, seed_lexicon.weights.get(term, 0))
        for term, weight in top_terms.collect()
    }
    return Lexicon({**seed_lexicon.weights, **learned}, seed_lexicon.exceptions)


def _aggregate_by_stem(words: DataFrame) -> DataFrame:
    """Sum word counts by prefix, returning each stem as a term ending in *."""
    prefixes = f"transform(sequence({SHORTEST_STEM}, least(length(term), {LONGEST_STEM})), n -> left(term, n) || '*')"
    stems = words.filter(f"length(term) >= {SHORTEST_STEM}").withColumn(
        "term", explode(expr(prefixes))
    )
    sum_exprs = {name: f"sum({name})" for name in ("contexts", "in_toxic", "in_clean")}
    stem_counts = stems.groupBy("term").agg(
        *named(**sum_exprs, endings="count_if(in_toxic > 0)")
    )
    return stem_counts.filter(f"endings >= {LEAST_ENDINGS}").drop("endings")


def _count_term_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's document frequency, recording the context of its first occurrence in toxic documents.

    Only distinct contexts count as evidence. Otherwise every rare word in a heavily duplicated toxic text would look
    abusive.
    """
    normalize = TextNormalizer()
    for batch in batches:
        for row_slice in batch_slices(len(batch), 2000):
            in_toxic, in_clean = Counter(), Counter()
            for text, is_toxic in zip(
                iter_texts(batch["text"][row_slice]),
                batch["toxic"][row_slice].to_pylist(),
            ):
                words = normalize(text).split()
                if is_toxic:
                    in_toxic.update(_first_occurrence_contexts(words).items())
                else:
                    in_clean.update(set(words))
            columns = {
                "term": pa.array(
                    [*(term for term, _ in in_toxic), *in_clean], pa.string()
                ),
                "context": pa.array(
                    [context for _, context in in_toxic] + [None] * len(in_clean),
                    pa.int64(),
                ),
                "in_toxic": pa.array(
                    [*in_toxic.values()] + [0] * len(in_clean), pa.int64()
                ),
                "in_clean": pa.array(
                    [0] * len(in_toxic) + [*in_clean.values()], pa.int64()
                ),
            }
            yield pa.record_batch(columns)


def _first_occurrence_contexts(words: list[str]) -> dict[str, int]:
    contexts = {}
    for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""]):
        if word not in contexts:
            contexts[word] = zlib.crc32(f"{prev_word} {next_word}".encode())
    return contexts
