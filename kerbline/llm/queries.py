"""Corpus jobs. Each runs one operator with its production settings on a full table from the input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from kerbline.llm import (
    embedding_dedup,
    html_text,
    language_id,
    mixing,
    neighbours,
    sharding,
    simhash,
    toxicity,
)
from kerbline.llm.documents import read_corpus_table
from kerbline.llm.packing import pack_sequences
from kerbline.llm.suffix_dedup import mark_repeats
from kerbline.llm.tokens import MAX_CACHED_WORDS, token_pieces, tokenizer_file
from kerbline.operators.joins import LookupTable
from kerbline.sources.folders import make_folder, remove_at_exit
from kerbline.sources.scratch import new_scratch_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOXICITY_THRESHOLD = 0.3
REPEAT_BYTES, REPEAT_WORDS = 400, 50
NEIGHBOURS, QUERY_EVERY = 5, 50
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
# Storing token ids fills the executor heap, leaving its Python workers less memory for the word cache.
WORD_CACHE_SIZE_WITH_IDS = 100_000
DUPLICATE_COSINE_THRESHOLD = 0.9
SHARD_BYTES = 32 * 2**20


def _fold(num_folds: int) -> str:
    return f"crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {num_folds}"


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the ids from training. Null ids are never held out."""
    docs = read_corpus_table(spark, input_dir, "documents")
    held_out = f"{_fold(4)} <=> 2"
    lexicon = toxicity.learn_lexicon(
        docs,
        spark.read.parquet(f"{input_dir}/labels.parquet").filter(f"NOT ({held_out})"),
    )
    return toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and the SHA-256 of its remaining bytes."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    return mark_repeats(docs, REPEAT_BYTES).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "CAST(size(removed_spans) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {QUERY_EVERY} = 0"), NEIGHBOURS
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the ids from training. Null ids are in neither split."""
    docs = read_corpus_table(spark, input_dir, "documents")
    filters = language_id.fit_filters(docs.filter(f"{_fold(5)} <> 0"))
    return language_id.identify_languages(
        docs.select("doc_id", "text"), filters
    ).selectExpr(
        "doc_id", f"{_fold(5)} <=> 0 AS held_out", "lang_pred", "lang_score AS score"
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = html_text.extract_main_text(read_corpus_table(spark, input_dir, "pages"))
    return pages.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return mixing.plan_mix(docs, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS).usage()


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_corpus_table(spark, input_dir, "documents"))


def pack_documents(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Tokenize, chunk and pack documents. Each chunk has a token id checksum, plus its ``ids`` if ``keep_ids``."""
    path = tokenizer_file(TOKENIZER)
    cache_size = WORD_CACHE_SIZE_WITH_IDS if keep_ids else MAX_CACHED_WORDS
    chunks = token_pieces(
        docs, path, SEQUENCE_TOKENS, END_ID, by_word=True, remembered_words=cache_size
    )
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    return pack_sequences(chunks if keep_ids else chunks.drop("ids"), SEQUENCE_TOKENS)


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the smallest id in its group."""
    vectors = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    return embedding_dedup.find_near_duplicate_vectors(
        vectors, DUPLICATE_COSINE_THRESHOLD
    )


def document_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to shards of at most 32 MiB of text, then read them back to build a per-document manifest.

    Without ``output_dir``, shards go to the shared checkpoint directory and are deleted when the application exits.
    """
    if not (output_path := output_dir):
        output_path = new_scratch_path(spark, "shards")
        make_folder(spark, output_path)
        remove_at_exit(spark, output_path)
    written_df = sharding.write_shards(
        spark.read.parquet(f"{input_dir}/documents.parquet"), output_path, SHARD_BYTES
    )
    manifest = written_df.selectExpr(
        "doc_id",
        "shard_id",
        f"{sharding.TEXT_BYTES} AS n_bytes",
        "crc32(CAST(text AS BINARY)) AS text_crc32",
    )
    shards = LookupTable.of_stored(sharding.read_directory(spark, output_path))
    return shards.join(manifest, "shard_id").select(
        *manifest.columns, "depth", "shard_bytes", "oversized"
    )
