"""Tests for HTML text extraction. The pages are synthetic, and some are deliberately malformed."""

import html
import re

import pyarrow as pa
import pytest

from kerbline.llm.html_text import select_article_lines, extract_main_text, main_text
from kerbline.llm.queries import page_texts
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import read_input, records

ARTICLE_LINES = [
    "A headline",
    generate_text(1, 80),
    "Short.",
    "Also short.",
    "And again.",
    "Once more.",
    generate_text(2, 60),
    "End.",
]
BODY = f"<h1>{ARTICLE_LINES[0]}</h1>" + "".join(
    f"<p>{line}</p>\n" for line in ARTICLE_LINES[1:]
)
LINKS = "".join(f'<li><a href="/{i}">{generate_text(i, 6)}</a>' for i in range(8))
COMMENTS = f"<h3>Replies</h3><article><p>{generate_text(3, 400)}</p></article>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section id=comments>{COMMENTS}</section></main><aside>{generate_text(4, 90)}</aside><footer>Legal</footer>",
    "named": f'<div class="cookieNotice">{generate_text(5, 50)}</div><div class="page has-sidebar"><div>{BODY}</div>'
    f'<div class="sidebar">{generate_text(6, 20)}</div></div><form><p>Join us<input></form>',
    "unnamed": f"<div>{generate_text(5, 9)}</div><div><ul>{LINKS}</ul></div><div>{BODY}</div>"
    f"<div><p>{generate_text(6, 8)}</p><p>{generate_text(7, 8)}</p></div><div>Legal</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>{generate_text(8, 10)}</table>",
    "flat": f"<p>Site</p><ul>{LINKS}</ul>{BODY}<ul>{LINKS}</ul><p>Legal</p>",
    "wrapped in a form": f"<form><div>{BODY}</div></form>",
    "advert inside": "<article>"
    + BODY.replace(
        "<p>End", f'<div class="ad-slot"><p>{generate_text(9, 70)}</div><p>End'
    ),
    "links inside": "<div>Site</div><div>"
    + BODY.replace("<p>End", f"<ul>{LINKS}</ul><p>End")
    + "</div><div>Legal",
    "sections": f"<p>Site<section>{BODY.replace('<p>Short', '</section><section><p>Short')}</section><p>Legal",
    "described": f'<header><h1>Site</h1></header><div class="page-with-sidebar"><article class="post tag-cookies">'
    f"{BODY.replace('h1', 'h2')}</article></div>",
    "run together": f'<div id="cookiebar">{generate_text(5, 70)}</div><div class="commentary">{BODY}</div>'
    f'<div class="usercomments">{generate_text(3, 400)}</div><div id="sitefooter">{generate_text(6, 70)}</div>',
    "unnamed comments": f"<div>{BODY}</div><div><h3>2 Comments</h3><div><h4>Ann</h4>{generate_text(3, 400)}</div>Me too",
    "comments first": f"<div><h3>Comments (1)</h3><p>{generate_text(3, 400)}</div><div>{BODY.replace('h1', 'h3')}</div>",
    "teasers": f"<article>{generate_text(10, 5)}</article><article>{BODY}</article><article>{generate_text(11, 5)}</article>",
    "only teasers marked": f"<div>{BODY}</div><article>{generate_text(10, 35)}</article><article>{generate_text(11, 35)}</article>",
    "teaser with a headline": f"<article><h1>Elsewhere</h1>{generate_text(10, 5)}</article><div>{BODY}</div>",
    "main around a teaser": f"<div>{BODY}</div><main><article>{generate_text(10, 35)}</article><article>{generate_text(11, 35)}",
    "marked beside a rival": f"<div><p>{generate_text(10, 50)}<p>{generate_text(11, 50)}</div><article>{BODY}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = '<head><title>Title</title><style>p{}</style><script>if (a<b) write("</p>x")</script></head>'
    assert main_text(
        f"<!DOCTYPE html><html>{head}<body><!-- <p>old</p> -->{LAYOUTS[layout]}"
    ) == "\n".join(ARTICLE_LINES)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a &amp;lt; b&nbsp;&#233;&#x41;\n\t &lt;p&gt; </p>", "a &lt; b éA <p>"),
        (
            '<p>un<b>bro</b>ken <a href="x" title="a>b">link</a> text<br>next',
            "unbroken link text\nnext",
        ),
        ("<p><b>left open<p>still here</b></i></div>", "left open\nstill here"),
        (
            '<p>shown<span hidden>not</span> too<p style="display: none">nor this',
            "shown too",
        ),
        ("<![bogus]><p>1 < 2", "1 < 2"),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
        (
            "<article><h2>Responses</h2><p>The study had ten.",
            "Responses\nThe study had ten.",
        ),
        ("no markup at all", "no markup at all"),
        ("<nav>Menu</nav><footer>Legal</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_markup_edge_cases(page, expected):
    assert main_text(page) == expected


def test_text_dense_teasers_do_not_displace_untagged_article():
    paragraphs = [generate_text(seed, 16) for seed in range(10)]
    teasers = "".join(
        f"<article>{generate_text(seed, 40)}</article>" for seed in range(20, 26)
    )
    assert "\n".join(paragraphs) in main_text(
        f"<div><p>{'<p>'.join(paragraphs)}</div>{teasers}"
    )


def test_keeps_short_tagged_article_next_to_longer_text():
    page = f"<article><h1>Brief</h1><p>Road shut.</article><div><p>{generate_text(1, 200)}<p>{generate_text(2, 200)}</div>"
    assert main_text(page).startswith("Brief\nRoad shut.")


def test_selects_article_lines_by_text_density():
    line_lengths = [9, 0, 0, 0, 4, 90, 0, 0, 3, 0, 0, 0, 0, 50, 0, 0, 0, 9]
    assert select_article_lines(
        line_lengths, [0] * len(line_lengths), 3, 0.5
    ).tolist() == [4, 5, 6, 7, 8, 13]


def test_sample_page_text_matches_article_elements(spark, medium_tables):
    expected = {}
    for page in read_input(medium_tables, "pages"):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        expected[page["page_id"]] = "\n".join(filter(None, lines))
    rows = records(page_texts(spark, medium_tables))
    assert {row["page_id"]: row["text"] for row in rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_handles_edge_case_rows(spark):
    long_lines = [generate_text(seed, 200) for seed in range(1000)]
    rows = [(None,), ("",), ("<p>same",), ("<p>same",), ("<p>".join(long_lines),)]
    pages = with_clashing_columns(table(spark, rows, html=pa.string())).selectExpr(
        "*", "1 AS text"
    )
    extracted = records(extract_main_text(pages))
    assert sorted(row["text"] for row in extracted) == sorted(
        ["", "", "same", "same", "\n".join(long_lines)]
    )
    assert_clashing_columns_preserved(extracted)
    assert extract_main_text(pages.limit(0)).isEmpty()
