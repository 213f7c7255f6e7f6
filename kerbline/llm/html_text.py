"""Main text extraction for web pages, using the line-block distribution (Chen, 2010).

After the markup is stripped, text lengths are summed over a sliding window of lines. Body text forms dense regions
where the sum is high, while blank layout lines and link lists form gaps where it is zero. The article runs from the
first dense region to the gap after the last. The ``article`` and ``main`` elements only help to choose among regions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kerbline.llm.arrays import iter_texts
from kerbline.llm.html_lines import Block, Line, extract_content_lines

# Lines with a lower ratio of non-link text are treated as having zero length.
MIN_NON_LINK_RATIO = 0.25
_BLANK = Line("", 0, Block(""))


def main_text(html: str, window: int = 3, min_peak_ratio: float = 0.5) -> str:
    """Return the article's lines joined by newlines. For scoring, panels are separated by ``window`` blank lines."""
    lines = []
    for _, panel_lines in groupby(
        extract_content_lines(html), key=lambda line: line.block.panel
    ):
        lines += [_BLANK] * window + list(panel_lines)
    lengths = [
        line.characters if line.characters >= MIN_NON_LINK_RATIO * len(line.text) else 0
        for line in lines
    ]
    blocks = [line.block for line in lines]
    panels = [block.panel.number if block.panel else 0 for block in blocks]
    article_indices = select_article_lines(
        lengths, panels, window, min_peak_ratio, blocks
    )
    return "\n".join(filter(None, (lines[index].text for index in article_indices)))


def select_article_lines(
    lengths: list[int],
    panels: list[int],
    window: int,
    min_peak_ratio: float,
    blocks: Sequence[Block] = (),
) -> np.ndarray:
    """Return the line indices from the start of the first dense region to the end of the last, excluding gaps.

    A region between two gaps is dense if its window sum reaches ``min_peak_ratio`` of the page's peak. The lines'
    ``blocks`` are used to filter the regions. All text in the panel with the highest peak counts as dense, unless that
    is panel 0, so that a list of links inside an article does not cut off a short final paragraph.
    """
    if not any(lengths):
        return np.arange(0)
    kernel = np.ones(window, int)
    lengths = np.array(lengths)
    panels = np.array(panels)
    # sums[i] covers the lines just before line i, so the first and last sums are zero.
    sums = np.convolve(np.concatenate([[0], lengths, [0]]), kernel)
    region_ids = np.cumsum(sums == 0)
    region_peaks = np.zeros(len(sums) + 1, int)
    np.maximum.at(region_peaks, region_ids, sums)
    line_scores = region_peaks[region_ids[1 : len(lengths) + 1]] * (lengths > 0)
    is_dense = line_scores >= max(1, min_peak_ratio * sums.max())
    if blocks:
        is_dense = _filter_to_main_content(is_dense, lengths, panels, blocks)
    peak_panel = panels[(line_scores * is_dense).argmax()]
    dense_indices = 1 + np.flatnonzero(
        is_dense | ((panels == peak_panel) & (panels != 0) & (lengths > 0))
    )
    gaps = np.flatnonzero(sums == 0)
    span = np.arange(
        gaps[gaps < dense_indices[0]][-1], gaps[gaps > dense_indices[-1]][0] - window
    )
    in_gap = np.convolve(sums == 0, kernel)[window:] > 0
    return span[~in_gap[span]]


def _filter_to_main_content(
    is_dense: np.ndarray,
    lengths: np.ndarray,
    panels: np.ndarray,
    blocks: Sequence[Block],
) -> np.ndarray:
    """Restrict dense lines to ``main`` or ``article`` elements if one has at least as much text as lies outside them.

    Text in those elements that shares a panel with the page's only headline is kept even if too short to be dense.
    """
    in_main, in_article, is_headline = np.array(
        [(b.in_main, b.in_article, b.tag == "h1") for b in blocks]
    ).T
    headline_panels = np.unique(panels[is_headline])
    headline_panel = headline_panels[0] if len(headline_panels) == 1 else 0
    is_under_headline = (
        (in_main | in_article)
        & (panels == headline_panel)
        & (panels != 0)
        & (lengths > 0)
    )
    if lengths[is_dense & in_main].sum() >= lengths[is_dense & ~in_main].sum():
        is_dense = is_dense & in_main
    article_chars = np.bincount(panels, lengths * (is_dense & in_article))
    other_chars = lengths[is_dense & ~in_article].sum()
    if article_chars.max() >= other_chars:
        is_dense = is_dense & in_article
    return is_dense | is_under_headline


def extract_main_text(
    pages: DataFrame, window: int = 3, min_peak_ratio: float = 0.5
) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, empty if the HTML is null or has no article.

    Rows are processed independently, without a shuffle. Malformed HTML is parsed on a best-effort basis.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, window, min_peak_ratio) for page in iter_texts(html)],
            pa.string(),
        )

    return pages.withColumn("text", extract("html"))
