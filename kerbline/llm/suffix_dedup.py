"""Exact substring deduplication (Lee et al., 2022) using a distributed merge sort of suffixes.

Tasks sort the anchored suffixes of their documents into front-coded runs, one per prefix bucket. Spark shuffles the
runs, and a loser tree merges each bucket's runs into a partition of the suffix array with its LCP array, which is
scanned for repeats. Matching is byte-exact; hashes are only used to choose anchors and buckets.

Skew from passages shared by much of the corpus is mitigated in three ways. Identical suffixes are deduplicated before
the shuffle. Anchors avoid common n-grams, so a passage's differing contexts spread across buckets. Finally, a bucket
that is still oversized is repartitioned by longer prefixes instead of being merged.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.functions.expressions import (
    double,
    case_when,
    let,
    named,
    unique_column_name,
)
from kerbline.functions.hashing import uniform_fraction
from kerbline.llm import suffix_words
from kerbline.llm.arrays import iter_with_memory_release, iter_utf8
from kerbline.llm.documents import ROW_KEY, join_results, use_small_batches
from kerbline.llm.suffix_anchors import (
    RANK_BITS,
    Span,
    anchored_suffixes,
    ngram_ranks,
    overlapping_chunks,
    read_repeats,
    repeated_spans,
    whole_span,
    reanchor_suffix,
)
from kerbline.llm.suffix_runs import Suffix, decode_run, encode_run, merge_runs
from kerbline.operators.joins import LookupTable
from kerbline.session import temporary_settings
from kerbline.sources.scratch import spill_with_totals

GRAM_BYTES, GRAM_WORDS = 24, 13
# Only used to estimate the number of buckets.
TYPICAL_WORD_BYTES = 6
SUFFIXES_PER_RUN = 25_000
USUAL_BUCKET, FULLEST_BUCKET = 22_000, 200_000
BUCKETS_PER_TASK = 4
# Avoid small files: each task finds few spans, and without Hadoop's native library an executor forks several times for
# each file it writes.
TASKS_PER_FILE = 8
# Group count and documents per group when sampling for common n-grams. Affects load balancing only, never the result.
SAMPLE_GROUPS, SAMPLE_GROUP_DOCUMENTS = 8, 500

# A shuffle is larger than the input text, so delete its files once its result is stored, before the next one starts.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Each row holds either a sorted run with its suffix count, or a block of spans already known to be repeated.
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "run": pa.binary(),
        "suffixes": pa.int64(),
        "spans": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class _Pass:
    """Configuration for one shuffle pass.

    A window starts at most ``reach`` bytes before its anchor, so suffixes that contain the same window share a prefix
    of at least ``length - reach`` bytes.
    """

    length: int
    reach: int
    buckets: int
    fullest_bucket: int

    @property
    def prefix(self) -> int:
        return self.length - self.reach

    def following(self) -> _Pass:
        return replace(self, reach=self.reach // 4, buckets=4 * self.buckets + 1)

    def bucket(self, text: bytes) -> int:
        return zlib.crc32(text[: self.prefix]) % self.buckets

    def suffixes(
        self, text: bytes, key: tuple[int, int], is_common: np.ndarray
    ) -> Iterator[Suffix]:
        return anchored_suffixes(text, key, self.length, self.prefix, is_common)

    def within_reach(self, suffix: Suffix) -> Iterator[Suffix]:
        return reanchor_suffix(suffix, self.length, self.reach)

    def compare(
        self, suffixes: Sequence[Suffix], lcps: Sequence[int]
    ) -> Iterator[Span]:
        return repeated_spans(suffixes, lcps, self.length)


class _WordPass(_Pass):
    """A shuffle pass with ``length`` and ``reach`` measured in words. ``prefix`` is still in bytes."""

    @property
    def prefix(self) -> int:
        return suffix_words.min_bytes_for_words(self.length - self.reach)

    def bucket(self, text: bytes) -> int:
        num_words = self.length - self.reach
        return (
            zlib.crc32(
                text.removesuffix(
                    b"".join(text.split(None, num_words)[num_words:])
                ).rstrip()
            )
            % self.buckets
        )

    def suffixes(
        self, text: bytes, key: tuple[int, int], is_common: np.ndarray
    ) -> Iterator[Suffix]:
        return suffix_words.anchored_suffixes(
            text, key, self.length, self.reach, is_common
        )

    def within_reach(self, suffix: Suffix) -> Iterator[Suffix]:
        return suffix_words.with_nearer_anchors(suffix, self.length, self.reach)

    def compare(
        self, suffixes: Sequence[Suffix], lcps: Sequence[int]
    ) -> Iterator[Span]:
        return suffix_words.repeated_spans(suffixes, self.length, self.reach)


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    fullest_bucket: int = FULLEST_BUCKET,
    min_words: int | None = None,
) -> DataFrame:
    """Mark every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    If ``min_words`` is set, repeated passages of that many whole words also count, even if shorter than ``min_bytes``.

    Adds ``n_bytes`` (the text length), ``removed_spans`` (the maximal ``start``, ``end`` ranges of marked bytes) and
    ``kept_bytes`` (the bytes outside them). All rows are returned. Null text is treated as empty, null ids get no
    special handling, and duplicate rows count as repeats of each other.
    """
    marked_df, spans_col, bytes_col = _with_spans(
        docs, min_bytes, fullest_bucket, min_words
    )
    exprs = {
        "n_bytes": f"CAST(length({bytes_col}) AS BIGINT)",
        "removed_spans": f"coalesce({spans_col}, array())",
        "kept_bytes": f"nvl2({spans_col}, CAST({_remove_spans(bytes_col, spans_col, whole_characters=False)} AS BINARY), {bytes_col})",
    }
    return marked_df.withColumns(
        {name: F.expr(expr) for name, expr in exprs.items()}
    ).drop(spans_col, bytes_col)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    fullest_bucket: int = FULLEST_BUCKET,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text``, including the first occurrence of each repeat.

    A character split by a span boundary is removed too, and documents that lose all their text are dropped. Documents
    without repeats are unchanged.
    """
    marked_df, spans_col, bytes_col = _with_spans(
        docs, min_bytes, fullest_bucket, min_words
    )
    deduped_df = marked_df.withColumn(
        "text",
        F.expr(
            f"nvl2({spans_col}, {_remove_spans(bytes_col, spans_col, whole_characters=True)}, text)"
        ),
    )
    return deduped_df.where(f"{spans_col} IS NULL OR text <> ''").drop(
        spans_col, bytes_col
    )


def _with_spans(
    docs: DataFrame, min_bytes: int, fullest_bucket: int, min_words: int | None
) -> tuple[DataFrame, str, str]:
    """Add columns for the merged spans (null if none) and the text bytes. Return the DataFrame and both names."""
    bounds = "named_struct('starts', sort_array(collect_list(start)), 'ends', sort_array(collect_list(end)))"
    ranges = find_repeats(docs, min_bytes, fullest_bucket)
    if min_words is not None:
        ranges = ranges.union(find_repeated_words(docs, min_words, fullest_bucket))
    per_row = (
        ranges.distinct()
        .groupBy("row_key")
        .agg(*named(bounds=bounds))
        .coalesce(max(1, len(ranges.inputFiles())))
    )
    marked_df, spans_col = join_results(
        docs,
        LookupTable.spilled(
            per_row.selectExpr("row_key", f"{_merge_ranges('bounds')} AS finding")
        ),
    )
    bytes_col = unique_column_name(marked_df, "_bytes")
    return (
        marked_df.withColumn(bytes_col, F.expr("CAST(coalesce(text, '') AS BINARY)")),
        spans_col,
        bytes_col,
    )


def _merge_ranges(bounds: str) -> str:
    """Build SQL to merge ranges from separately sorted starts and ends. A start past the previous end marks a gap."""
    starts = f"{bounds}.starts"
    ends = f"{bounds}.ends"
    return f"""zip_with(
        filter({starts}, (at, i) -> coalesce(at > get({ends}, i - 1), true)),
        filter({ends}, (at, i) -> coalesce(get({starts}, i + 1) > at, true)),
        (a, b) -> named_struct('start', a, 'end', b))"""


def _remove_spans(bytes_col: str, spans_col: str, whole_characters: bool) -> str:
    """Build SQL to concatenate the bytes outside the spans into a string."""

    def align(offset: str, direction: int) -> str:
        if not whole_characters:
            return offset
        candidates = [f"{offset} + {direction * distance}" for distance in range(4)]
        return case_when(
            {
                f"substring({bytes_col}, {pos} + 1, 1) NOT BETWEEN X'80' AND X'BF'": pos
                for pos in candidates
            },
            offset,
        )

    segment = let(
        {"first": align("a", 1), "last": align("b", -1)},
        f"substring({bytes_col}, first + 1, last - first)",
    )
    starts = f"array_prepend({spans_col}.end, 0)"
    ends = f"array_append({spans_col}.start, length({bytes_col}))"
    return f"concat_ws('', zip_with({starts}, {ends}, (a, b) -> CAST({segment} AS STRING)))"


def find_repeats(
    docs: DataFrame, min_bytes: int = 400, fullest_bucket: int = FULLEST_BUCKET
) -> DataFrame:
    """Return possibly overlapping (``row_key``, ``start``, ``end``) ranges covering exactly the repeated substrings.

    A task buffers at most ``fullest_bucket`` suffixes. A larger bucket is streamed into another shuffle, which
    deduplicates its suffixes and repartitions them by longer prefixes.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long.")
    max_lookback = min_bytes - min(GRAM_BYTES, (min_bytes + 1) // 2)
    return _find_repeated_ranges(
        docs, _Pass(min_bytes, max_lookback, 1, fullest_bucket), min_bytes, unit_bytes=1
    )


def find_repeated_words(
    docs: DataFrame, min_words: int = 50, fullest_bucket: int = FULLEST_BUCKET
) -> DataFrame:
    """Like ``find_repeats``, but for passages of ``min_words`` whole words with identical whitespace between them."""
    if min_words < 1:
        raise ValueError("A repeat must be at least one word long.")
    config = _WordPass(
        min_words, min_words - min(GRAM_WORDS, (min_words + 1) // 2), 1, fullest_bucket
    )
    return _find_repeated_ranges(
        docs, config, suffix_words.min_bytes_for_words(min_words), TYPICAL_WORD_BYTES
    )


def _find_repeated_ranges(
    docs: DataFrame, config: _Pass, min_text_bytes: int, unit_bytes: int
) -> DataFrame:
    """Size the bucket count for the input, then run shuffle passes starting from ``config`` until none overflows."""
    use_small_batches(docs)
    sc = docs.sparkSession.sparkContext
    eligible_docs = docs.where(f"octet_length(text) >= {min_text_bytes}")
    df = eligible_docs.selectExpr(f"{ROW_KEY} AS key", "text").select("key.*", "text")
    num_docs, text_bytes = df.selectExpr(
        "count(1)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    estimated_anchors = 2 * text_bytes / unit_bytes / (config.reach + 2)
    num_tasks = max(
        sc.defaultParallelism,
        math.ceil(estimated_anchors / USUAL_BUCKET / BUCKETS_PER_TASK),
    )
    config = replace(config, buckets=num_tasks * BUCKETS_PER_TASK)
    messages = _build_sorted_runs(
        df, config, sc.broadcast(_common_ranks(df, num_docs, config.prefix))
    )
    results = []
    num_files = max(sc.defaultParallelism, num_tasks // TASKS_PER_FILE)
    while True:
        with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            output_df = _shuffle_and_merge(messages, config, num_tasks).repartition(
                num_files
            )
            merged_df, totals = spill_with_totals(output_df, runs="count(run)")
        results.append(merged_df.where("spans IS NOT NULL"))
        if not totals["runs"]:
            break
        messages = merged_df.where("run IS NOT NULL")
        config = config.following()
    span_expr = """named_struct('row_key', named_struct('id_hash', spans[at], 'text_hash', spans[at + 1]),
                           'start', int(spans[at + 2]), 'end', int(spans[at + 3]))"""
    blocks = reduce(DataFrame.union, results)
    return blocks.selectExpr(
        f"inline(transform(sequence(0, size(spans) - 1, 4), at -> {span_expr}))"
    )


def _common_ranks(df: DataFrame, num_docs: int, ngram_size: int) -> np.ndarray:
    """Return a bitmap of the ranks of n-grams with a document frequency of roughly 1% or more."""

    def find_common_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(2**RANK_BITS, np.int32)
        for batch in iter_with_memory_release(batches):
            for text in iter_utf8(batch["text"]):
                for _, chunk in overlapping_chunks(text, ngram_size):
                    doc_freq[ngram_ranks(chunk, ngram_size)] += 1
        yield pa.record_batch(
            [np.flatnonzero(doc_freq > 3 + 2 * doc_freq.mean())], ["rank"]
        )

    fraction = SAMPLE_GROUPS * SAMPLE_GROUP_DOCUMENTS / max(num_docs, 1)
    sample = df.where(
        f"{uniform_fraction('id_hash, text_hash', 0, 'common grams')} < {double(fraction)}"
    ).select("text")
    ranks = (
        sample.repartition(SAMPLE_GROUPS)
        .mapInArrow(find_common_ngrams, "rank long")
        .toArrow()
    )
    is_common = np.zeros(2**RANK_BITS, bool)
    is_common[ranks["rank"].to_numpy()] = True
    return np.packbits(is_common)


def _build_sorted_runs(df: DataFrame, config: _Pass, common_ranks) -> DataFrame:
    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _SuffixBuffer(config)
        is_common = np.unpackbits(common_ranks.value)
        for batch in iter_with_memory_release(batches):
            keys = zip(batch["id_hash"].to_pylist(), batch["text_hash"].to_pylist())
            for key, text in zip(keys, iter_utf8(batch["text"])):
                yield from buffer.add_suffixes(config.suffixes(text, key, is_common))
        yield from buffer.flush()

    return df.mapInArrow(sort_partition, from_arrow_schema(_MESSAGE_SCHEMA))


def _shuffle_and_merge(messages: DataFrame, config: _Pass, num_tasks: int) -> DataFrame:
    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_config = config.following()
        buffer = _SuffixBuffer(next_config)
        runs = []
        num_suffixes = 0
        for batch in iter_with_memory_release(batches):
            yield batch.filter(batch["spans"].is_valid()).cast(_MESSAGE_SCHEMA)
            runs += map(decode_run, batch["run"].drop_null().to_pylist())
            num_suffixes += sum(batch["suffixes"].drop_null().to_pylist())
            while runs and num_suffixes > config.fullest_bucket:
                for _, suffix in runs.pop():
                    yield from buffer.add_suffixes(next_config.within_reach(suffix))
        buffer.add_spans(read_repeats(merge_runs(runs), config.prefix, config.compare))
        yield from buffer.flush()

    return (
        messages.repartition(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_bucket, from_arrow_schema(_MESSAGE_SCHEMA))
    )


class _SuffixBuffer:
    """Buffers a bounded number of suffixes, deduplicates them and emits them as sorted runs."""

    def __init__(self, config: _Pass) -> None:
        self._step = config
        self._origins = {}
        self._spans = set()

    def add_spans(self, spans: Iterable[Span]) -> None:
        self._spans.update(spans)

    def add_suffixes(self, suffixes: Iterable[Suffix]) -> Iterator[pa.RecordBatch]:
        for text, left_context, origin in suffixes:
            if (
                first_seen := self._origins.setdefault((text, left_context), origin)
            ) is not origin:
                self.add_spans(
                    [
                        whole_span((text, left_context, first_seen)),
                        whole_span((text, left_context, origin)),
                    ]
                )
            if len(self._origins) + len(self._spans) >= SUFFIXES_PER_RUN:
                yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        runs = defaultdict(list)
        spans = defaultdict(list)
        num_buckets = self._step.buckets
        for (text, left_context), origin in self._origins.items():
            runs[self._step.bucket(text)].append((text, left_context, origin))
        for id_hash, text_hash, start, end in sorted(self._spans):
            block = spans[(id_hash ^ text_hash) % num_buckets]
            if block[-4:-2] == [id_hash, text_hash] and start <= block[-1]:
                block[-1] = max(block[-1], end)
            else:
                block += id_hash, text_hash, start, end
        self._origins, self._spans = {}, set()
        rows = [
            {"bucket": key, "run": encode_run(sorted(run)), "suffixes": len(run)}
            for key, run in runs.items()
        ]
        rows += [{"bucket": key, "spans": block} for key, block in spans.items()]
        yield pa.RecordBatch.from_pylist(rows, _MESSAGE_SCHEMA)
