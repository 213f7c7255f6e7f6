"""Anchored suffixes for windows with a fixed word count, regardless of byte length.

A word is a run of bytes other than ASCII whitespace. A window extends from the start of one word to the end of another
and is compared byte by byte, including internal whitespace. Anchors are word starts. ``length`` and ``max_lookback``
are measured in words, while origins and spans are measured in bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from kerbline.llm.suffix_anchors import (
    Span,
    ngram_ranks,
    minimizers,
    overlapping_chunks,
)
from kerbline.llm.suffix_runs import Suffix

_IN_WORD = bytes(not bytes([byte]).isspace() for byte in range(256))


def min_bytes_for_words(num_words: int) -> int:
    """Return the byte length of ``num_words`` single-byte words, including separators."""
    return 2 * num_words - 1


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words."""
    in_word = np.frombuffer(b"\0%b\0" % text.translate(_IN_WORD), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def anchored_suffixes(
    text: bytes,
    key: tuple[int, int],
    length: int,
    max_lookback: int,
    common_ngrams: np.ndarray,
) -> Iterator[Suffix]:
    """Yield the suffix at each anchor. Each word is ranked by an n-gram short enough to fit within the window."""
    starts, ends = word_bounds(text)
    if len(starts) < length:
        return
    ngram_size = min_bytes_for_words(length - max_lookback)
    candidates = starts[: len(starts) - length + max_lookback + 1]
    ranks = []
    for offset, chunk in overlapping_chunks(text, ngram_size):
        first, stop = candidates.searchsorted(
            [offset, offset + len(chunk) - ngram_size + 1]
        )
        ranks.append(ngram_ranks(chunk, ngram_size)[candidates[first:stop] - offset])
    for anchor, first, after_last in minimizers(
        np.concatenate(ranks), max_lookback + 1, common_ngrams
    ):
        anchor_pos = int(starts[anchor])
        yield text[anchor_pos : ends[after_last + length - 2]], text[
            starts[first] : anchor_pos
        ], (*key, anchor_pos)


def with_nearer_anchors(
    suffix: Suffix, length: int, max_lookback: int
) -> Iterator[Suffix]:
    """Re-anchor a suffix's windows so that each starts at most ``max_lookback`` words before its anchor."""
    text, left_context, (*key, position) = suffix
    starts, ends = word_bounds(context := left_context + text)
    for anchor in range(len(left_context.split()), -1, -(max_lookback + 1)):
        first = max(0, anchor - max_lookback)
        last = min(anchor, len(starts) - length)
        anchor_pos = int(starts[anchor])
        if first <= last:
            origin = *key, position - len(left_context) + anchor_pos
            yield context[anchor_pos : ends[last + length - 1]], context[
                starts[first] : anchor_pos
            ], origin


def repeated_spans(
    suffixes: Sequence[Suffix], length: int, max_lookback: int
) -> Iterator[Span]:
    """For each suffix, yield the span covering its windows that also occur in another suffix.

    Equal windows have the same word offset from their anchors, so only one window per suffix is materialized at a time.
    """
    contexts = [left_context + text for text, left_context, _ in suffixes]
    window_starts, window_ends = np.zeros(
        (2, max_lookback + 1, len(suffixes)), np.int32
    )
    for row, (_, left_context, _) in enumerate(suffixes):
        starts, ends = word_bounds(contexts[row])
        first = max_lookback - len(left_context.split())
        count = len(starts) - length + 1
        window_starts[first : first + count, row] = starts[:count]
        window_ends[first : first + count, row] = ends[length - 1 :]
    span_starts, span_ends = {}, {}
    for starts, ends in zip(window_starts, window_ends):
        rows = np.flatnonzero(ends)
        window_bounds = list(
            zip(rows.tolist(), starts[rows].tolist(), ends[rows].tolist())
        )
        counts = Counter(
            windows := [contexts[row][start:end] for row, start, end in window_bounds]
        )
        for (row, start, end), window in zip(window_bounds, windows):
            if counts[window] > 1:
                span_starts.setdefault(row, start)
                span_ends[row] = end
    for row, start in span_starts.items():
        _, left_context, (id_hash, text_hash, position) = suffixes[row]
        yield id_hash, text_hash, position - len(left_context) + start, position - len(
            left_context
        ) + span_ends[row]
