"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kerbline.llm import language_id, mixing, queries, simhash, suffix_dedup
from kerbline.llm.documents import read_corpus_table
from kerbline.sources.scratch import spill


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column."""
    return language_id.keep_known_languages(docs, language_id.fit_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of SimHash near duplicates."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages that meet the byte or word length threshold, and drop documents left empty."""
    return _recompute_n_chars(
        suffix_dedup.remove_repeats(
            docs, queries.REPEAT_BYTES, min_words=queries.REPEAT_WORDS
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. A document appears once per epoch it contributes words to."""
    return _recompute_n_chars(
        mixing.plan_mix(
            docs, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS
        ).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign their chunks to sequences using best-fit packing.

    The chunks keep their token ``ids``, so ``packing.assemble_sequences`` can build the training rows from them alone.
    """
    return queries.pack_documents(docs, keep_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
