"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are interleaved so that each slot holds one bit per
language, and the AND of an n-gram's slots is a bitmask of the languages that contain it. A text's hits are counted per
language and corrected for each filter's false positive rate, and the highest-scoring language is predicted.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from kerbline.functions.expressions import (
    double,
    named,
    unique_column_name,
    string_literals,
)
from kerbline.functions.hashing import uniform_fraction
from kerbline.llm.arrays import CharacterMap, batch_slices, iter_texts
from kerbline.llm.documents import use_small_batches
from kerbline.operators.ordering import first_per_group
from kerbline.sources.scratch import spill

UNDETERMINED = "und"
SHORTEST_GRAM, LONGEST_GRAM = 2, 4
NUM_HASHES = 2
MAX_LANGUAGES = 512
# The filters grow from 2 ** MIN_SLOT_BITS slots until none exceeds MAX_FALSE_POSITIVE_RATE.
MIN_SLOT_BITS = 20
MAX_FALSE_POSITIVE_RATE = 0.03
# Minimum rate for an n-gram to be typical of a language, relative to its highest rate in any language.
# This keeps quotations and shared boilerplate out of the other languages' filters.
MIN_RELATIVE_RATE = 0.2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHAR_BATCH_SIZE = 65_536
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``i % 8`` of ``planes[i // 8, slot]`` stores that slot for ``languages[i]``."""

    languages: tuple[str, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the probability, per language, that the filter matches an n-gram that was never inserted."""
        set_bits = sum(
            popcounts(self.planes[:, chunk])
            for chunk in batch_slices(self.planes.shape[1], 1 << MIN_SLOT_BITS)
        )
        return (set_bits[: len(self.languages)] / self.planes.shape[1]) ** NUM_HASHES


def popcounts(masks: np.ndarray) -> np.ndarray:
    """Count the masks that have each language's bit set."""
    return np.concatenate(
        [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in masks]
    )


def _letter_or_space(character: str) -> str:
    category = unicodedata.category(character)[0]
    return character.lower()[0] if category in "LM" else " "


def _hash_ngrams(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of all n-grams in batches of bounded size."""
    for chunk in batch_slices(len(code_points), _CHAR_BATCH_SIZE):
        codes = code_points[chunk.start : chunk.stop + LONGEST_GRAM - 1].astype(
            np.uint64
        )
        hashes = codes * _HASH_MULTIPLIER
        hashes_by_length = []
        for length in range(2, LONGEST_GRAM + 1):
            hashes = (hashes[:-1] + codes[length - 1 :]) * _HASH_MULTIPLIER
            if length >= SHORTEST_GRAM:
                hashes_by_length.append(hashes[:_CHAR_BATCH_SIZE])
        yield np.concatenate(hashes_by_length)


def _slots(hashes: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    signed = hashes.view(np.int64)
    return [
        signed >> 64 - slot_bits * (index + 1) & (1 << slot_bits) - 1
        for index in range(NUM_HASHES)
    ]


def slot_bits_for(num_ngrams: int) -> int:
    """Return the slot index width, in bits, needed to store ``num_ngrams`` within ``MAX_FALSE_POSITIVE_RATE``."""
    num_slots = math.ceil(
        NUM_HASHES * num_ngrams / MAX_FALSE_POSITIVE_RATE ** (1 / NUM_HASHES)
    )
    slot_bits = max(MIN_SLOT_BITS, (num_slots - 1).bit_length())
    if NUM_HASHES * slot_bits > 64:
        raise ValueError(
            f"A 64-bit hash cannot address a filter of {num_ngrams} n-grams."
        )
    return slot_bits


def fit_filters(labelled_df: DataFrame, max_fit_rows: int = 2_000) -> LanguageFilters:
    """Fit the filters on (``text``, ``lang``) rows, sizing them for the language with the most distinct n-grams.

    At most ``max_fit_rows`` distinct texts per language are sampled by hash. Rows with null or empty text or a null
    language are ignored. If no rows remain, the result contains no languages.
    """
    valid_df = labelled_df.filter("lang IS NOT NULL AND text <> ''").select(
        "lang", "text"
    )
    counts = (
        valid_df.groupBy("lang")
        .agg(*named(texts="approx_count_distinct(text)"))
        .limit(MAX_LANGUAGES + 1)
    )
    counts = dict(sorted(counts.collect()))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The filters hold at most {MAX_LANGUAGES} languages.")
    if not counts:
        return LanguageFilters((), np.zeros((1, 1 << MIN_SLOT_BITS), np.uint8))
    fractions = ", ".join(
        double(1.2 * max_fit_rows / count) for count in counts.values()
    )
    indexed_df = valid_df.selectExpr(
        f"int(array_position(array({string_literals(counts)}), lang) - 1) AS language",
        "text",
    )
    candidates = indexed_df.filter(
        f"{uniform_fraction('text', 0, 'language sample')} < array({fractions})[language]"
    ).distinct()
    sample = spill(
        first_per_group(
            candidates, ["language"], [xxhash64("text")], max_fit_rows, "place"
        )
    )
    ngrams = spill(_select_typical_ngrams(sample))
    slot_bits = slot_bits_for(
        max(
            (count for _, count in ngrams.groupBy("language").count().collect()),
            default=0,
        )
    )
    planes = np.zeros((-(-len(counts) // 8), 1 << slot_bits), np.uint8)
    for plane_index, plane in enumerate(planes):
        slot_masks = _build_bit_plane(
            ngrams.filter(f"language div 8 = {plane_index}"), slot_bits
        ).toArrow()
        plane[slot_masks["slot"].to_numpy()] = slot_masks["mask"].to_numpy()
    return LanguageFilters(tuple(counts), planes)


def _select_typical_ngrams(sample: DataFrame) -> DataFrame:
    """Return the distinct n-gram hashes (``gram``) that are typical of each ``language``."""
    sizes = dict(sample.groupBy("language").agg(F.sum(F.length("text"))).collect())
    rates = sample.mapInArrow(
        partial(_compute_ngram_rates, sizes=sizes),
        "language long, gram long, rate double",
    )
    rates = (
        rates.repartition("gram")
        .groupBy("gram", "language")
        .agg(*named(rate="sum(rate)"))
    )
    with_top_rate = rates.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("gram"))
    )
    return with_top_rate.filter(f"rate >= {MIN_RELATIVE_RATE} * top_rate").select(
        "language", "gram"
    )


def _build_bit_plane(ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Return the non-zero bytes of the bit plane for up to eight languages, as (``slot``, ``mask``) rows."""
    slots = (
        f"shiftright(gram, {64 - slot_bits * (index + 1)}) & {(1 << slot_bits) - 1}"
        for index in range(NUM_HASHES)
    )
    bits = ngrams.selectExpr(
        "shiftleft(1, language % 8) AS bit",
        f"explode(array({', '.join(slots)})) AS slot",
    )
    return bits.groupBy("slot").agg(*named(mask="bit_or(bit)"))


def _compute_ngram_rates(
    batches: Iterator[pa.RecordBatch], sizes: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    char_map = CharacterMap(_letter_or_space)
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            texts = batch["text"].filter(languages == language)
            for chunk in batch_slices(len(texts), 100):
                for hashes in _hash_ngrams(
                    char_map(" ".join(map(_normalize_nfc, iter_texts(texts[chunk]))))
                ):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    columns = [
                        np.full(len(ngrams), language),
                        ngrams,
                        counts / sizes[language],
                    ]
                    yield pa.record_batch(columns, ["language", "gram", "rate"])


def _normalize_nfc(text: str) -> str:
    return unicodedata.normalize("NFC", text)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language (``lang_pred``) and its false-positive-corrected n-gram hit rate (``lang_score``).

    Each row is scored independently on its full text, without a shuffle. Ties are broken alphabetically. The result is
    ``und`` with a score of 0 if the text is null or has no letters, or if the filters contain no languages.
    """
    prediction_col = unique_column_name(docs, "_verdict")
    scored_df = docs.withColumn(prediction_col, _predict_language(docs, filters))
    columns = {
        "lang_pred": scored_df[prediction_col].language,
        "lang_score": scored_df[prediction_col].score,
    }
    return scored_df.withColumns(columns).drop(prediction_col)


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Drop documents that are ``und`` or score below ``min_score`` in every language, leaving the schema unchanged.

    If the filters contain no languages, scoring is not possible and only documents without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        _predict_language(docs, filters).score >= max(min_score, math.ulp(0))
    )


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    use_small_batches(docs)
    languages = filters.languages
    fp_rates = filters.false_positive_rates()
    broadcast_planes = docs.sparkSession.sparkContext.broadcast(filters.planes)

    def classify_text(text: str, char_map: CharacterMap) -> tuple[str, float]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        planes = broadcast_planes.value
        hits = 0
        num_ngrams = 0
        for hashes in _hash_ngrams(char_map(_normalize_nfc(text))):
            slots = _slots(hashes, planes.shape[1].bit_length() - 1)
            hits += popcounts(
                np.bitwise_and.reduce([planes.take(slot, axis=1) for slot in slots])
            )
            num_ngrams += len(hashes)
        scores = (
            (hits[: len(languages)] / num_ngrams - fp_rates)
            / np.maximum(1 - fp_rates, 1e-9)
        ).clip(0, 1)
        return languages[scores.argmax()], scores.max()

    @arrow_udf("struct<language: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_map = CharacterMap(_letter_or_space)
        result_type = pa.struct({"language": pa.string(), "score": pa.float64()})
        for batch in batches:
            yield pa.array(
                [classify_text(text, char_map) for text in iter_texts(batch)],
                result_type,
            )

    return identify("text")
