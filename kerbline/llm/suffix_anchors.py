"""Minimizer-based suffix sampling, and detection of repeated windows in the sorted suffixes.

A window is any ``length`` consecutive bytes of a document. Its anchor is the start of its n-gram with the lowest hash
(a minimizer; Roberts et al., 2004), so identical windows have their anchor at the same offset. Only the suffixes at
anchors are sorted, each with just enough context on both sides to cover its windows. No repeat is missed, and the
shuffle moves about three bytes per byte of text instead of ``length``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from kerbline.llm.arrays import run_starts, batch_slices
from kerbline.llm.suffix_runs import Suffix, common_prefix

RANK_BITS = 22
_WINDOW_BATCH_SIZE = 32_768
_SUFFIX_BATCH_SIZE = 4_096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# (id_hash, text_hash, start, end): a row key and a byte range in that row's text.
Span = tuple[int, int, int, int]


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from 1 to ``width`` positions by doubling."""
    covered = 1
    while covered < width:
        yield (shift := min(covered, width - covered))
        covered += shift


def ngram_ranks(text: bytes, ngram_size: int) -> np.ndarray:
    """Return a ``RANK_BITS``-bit hash of every n-gram of ``ngram_size`` bytes."""
    hashes = np.frombuffer(text, np.uint8).astype(np.uint64)
    for shift in _doubling_shifts(ngram_size):
        mixed = hashes[:-shift] * _HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> np.uint64(29)) + hashes[shift:]
    return (
        (hashes + np.uint64(1)) * _HASH_MULTIPLIER >> np.uint64(64 - RANK_BITS)
    ).view(np.int64)


def overlapping_chunks(text: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """Yield bounded-size chunks with their offsets, so that every window of ``width`` bytes is in exactly one."""
    for batch in batch_slices(len(text) - width + 1, _WINDOW_BATCH_SIZE):
        yield batch.start, text[batch.start : batch.stop + width - 1]


def minimizers(
    ranks: np.ndarray, width: int, is_common: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield each minimizer's position and the start offset range of the windows of ``width`` ranks that select it.

    Ranks flagged in ``is_common`` compare greater than all others.
    """
    minima = (
        ranks + (is_common.take(ranks).astype(np.int64) << RANK_BITS)
    ) << 32 | np.arange(len(ranks))
    for shift in _doubling_shifts(width):
        minima = np.minimum(minima[:-shift], minima[shift:])
    run_offsets = np.flatnonzero(run_starts(minima))
    anchors = (minima[run_offsets] & 0xFFFFFFFF).tolist()
    starts = run_offsets.tolist()
    return zip(anchors, starts, [*starts[1:], len(minima)])


def anchored_suffixes(
    text: bytes,
    key: tuple[int, int],
    length: int,
    ngram_size: int,
    is_common: np.ndarray,
) -> Iterator[Suffix]:
    """Yield the suffix at every anchor. An n-gram whose rank is flagged in ``is_common`` is only a fallback anchor."""
    for offset, chunk in overlapping_chunks(text, length):
        for anchor, start, stop in minimizers(
            ngram_ranks(chunk, ngram_size), length - ngram_size + 1, is_common
        ):
            yield chunk[anchor : stop + length - 1], chunk[start:anchor], (
                *key,
                offset + anchor,
            )


def reanchor_suffix(suffix: Suffix, length: int, max_lookback: int) -> Iterator[Suffix]:
    """Reassign a suffix's windows to earlier anchors so each starts at most ``max_lookback`` bytes before its own."""
    text, left_context, (*key, position) = suffix
    context = left_context + text
    anchor = len(left_context)
    for new_anchor in range(anchor, -1, -(max_lookback + 1)):
        first = max(0, new_anchor - max_lookback)
        last = min(new_anchor, len(context) - length)
        if first <= last:
            yield context[new_anchor : last + length], context[first:new_anchor], (
                *key,
                position - anchor + new_anchor,
            )


def whole_span(suffix: Suffix) -> Span:
    """Return the span covering a suffix and its left context."""
    text, left_context, (id_hash, text_hash, position) = suffix
    return id_hash, text_hash, position - len(left_context), position + len(text)


def read_repeats(
    suffix_array: Iterator[tuple[int, Suffix]],
    min_lcp: int,
    compare: Callable[[Sequence[Suffix], Sequence[int]], Iterator[Span]],
) -> Iterator[Span]:
    """Yield the spans of repeated windows in a merged suffix array.

    Suffixes that contain the same window have a longest common prefix (LCP) of at least ``min_lcp`` bytes. Most share
    less with their neighbours and are skipped. Exact duplicates yield their full span. The rest are passed to
    ``compare`` with their LCP array.
    """
    suffixes = []
    lcps = []
    seen = {}
    group_start = None
    for lcp, suffix in suffix_array:
        if lcp < min_lcp:
            group_start = suffix
            continue
        if group_start:
            if len(suffixes) >= _SUFFIX_BATCH_SIZE:
                yield from compare(suffixes, lcps)
                suffixes, lcps = [], []
            suffixes.append(group_start)
            lcps.append(0)
            seen = {group_start[:2]: group_start}
            group_start = None
        if (first_seen := seen.setdefault(suffix[:2], suffix)) is suffix:
            suffixes.append(suffix)
            lcps.append(lcp)
        else:
            yield from (whole_span(first_seen), whole_span(suffix))
    if suffixes:
        yield from compare(suffixes, lcps)


def repeated_spans(
    suffixes: Sequence[Suffix], lcps: Sequence[int], length: int
) -> Iterator[Span]:
    """For each sorted suffix, yield the span of its windows that also occur in another suffix.

    ``lcps`` is their LCP array. Two suffixes share the window starting ``offset`` bytes before the anchor if they match
    for ``length - offset`` bytes to the right and ``offset`` bytes to the left. Each condition defines an interval of
    an LCP array, so no pairwise comparison is needed.
    """
    reversed_contexts = [left_context[::-1] for _, left_context, _ in suffixes]
    order = sorted(range(len(suffixes)), key=reversed_contexts.__getitem__)
    neighbours = zip(order, order[1:])
    left_lcp = np.array(
        [
            -1,
            *(
                common_prefix(reversed_contexts[a], reversed_contexts[b])
                for a, b in neighbours
            ),
            -1,
        ]
    )
    right_lcp = np.array([-1, *lcps[1:], -1])
    rank = np.argsort(order)
    lower = length - np.maximum(right_lcp[1:], right_lcp[:-1])
    upper = np.maximum(left_lcp[1:], left_lcp[:-1])[rank]
    min_offset = np.full(len(suffixes), length)
    max_offset = np.full(len(suffixes), -1)
    for offset in range(max(0, lower.min()), upper.max() + 1):
        active = np.flatnonzero((lower <= offset) & (offset <= upper))
        right_ids = np.cumsum(right_lcp < length - offset)[active]
        left_ids = np.cumsum(left_lcp < offset)[rank[active]]
        _, windows, counts = np.unique(
            right_ids * len(right_lcp) + left_ids,
            return_inverse=True,
            return_counts=True,
        )
        repeated = active[counts[windows] > 1]
        min_offset[repeated], max_offset[repeated] = (
            np.minimum(min_offset[repeated], offset),
            offset,
        )
    for row in np.flatnonzero(max_offset >= 0).tolist():
        id_hash, text_hash, position = suffixes[row][2]
        yield id_hash, text_hash, position - int(max_offset[row]), position - int(
            min_offset[row]
        ) + length
