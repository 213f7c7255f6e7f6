"""Strip the markup from an HTML page and extract its text as lines.

Pages are often minified, so lines are split on block elements rather than on line breaks in the source. Elements that
the markup identifies as boilerplate are removed along with their content.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

# Elements that have no content, and elements whose content is not rendered as body text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Page layout elements, and the other elements that start a new line.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
LAYOUT_TAGS = BOILERPLATE_TAGS | frozenset(
    "article body center div html main section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    LAYOUT_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary "
        "table tbody tfoot th thead tr ul".split()
    )
)
# Words that indicate boilerplate in a class, id or role.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead "
    "menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate markers that also match inside compound words, such as "cookiebar" or "sitefooter".
BOILERPLATE_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|newsletter|sidebar|nav$"
)
# After these words, a class name describes an element's contents or topic, not its role: "has-sidebar", "tag-cookies".
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Comment section headings in English, German, French and Spanish.
COMMENTS_HEADING = re.compile(
    r"(\d+ )?((readers?'? )?comments?|replies|responses|leave a (comment|reply)|kommentare?|commentaires?|comentarios?)"
    r"( ?\(\d+\))?:?",
    re.IGNORECASE,
)

_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Block:
    """A block element. Its totals include its descendants, and ``is_furniture`` flags it as boilerplate."""

    tag: str
    css_class: str = ""
    parent: Block | None = None
    in_article: bool = False
    in_main: bool = False
    is_furniture: bool = False
    holds_headline: bool = False
    lines: int = 0
    characters: int = 0
    # Blocks are numbered in document order, so a block's descendants immediately follow it.
    number: int = 0
    blocks: int = 1
    # The nearest container that separates multiple lines from the rest of the page. Siblings with the same tag and
    # class share a panel, and an article is not subdivided.
    panel: Block | None = None

    def holds(self, other: Block) -> bool:
        return self.number <= other.number < self.number + self.blocks


@dataclass
class Line:
    """The text between two block boundaries, with its count of non-link characters."""

    text: str
    characters: int
    block: Block


def extract_content_lines(html: str) -> list[Line]:
    """Return the non-boilerplate lines in order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    # HTMLParser can fail on marked sections, which browsers treat as comments, and on overlong numeric references.
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.replace("<![", "<! [")))
    parser.close()
    _propagate_totals_and_roles(parser.blocks)
    return _drop_comment_sections(
        [line for line in parser.lines if not line.block.is_furniture]
    )


def _drop_comment_sections(lines: list[Line]) -> list[Line]:
    """Drop each comment section, from its heading to the end of the parent element or the next higher-level heading.

    Matching headings inside an ``article`` element are treated as the author's content and kept.
    """
    content_lines, heading = [], None
    for line in lines:
        block = line.block
        if heading and (
            not heading.parent.holds(block)
            or (block.tag in HEADING_TAGS and block.tag < heading.tag)
        ):
            heading = None
        if (
            not heading
            and block.tag in HEADING_TAGS
            and block.tag != "h1"
            and not block.in_article
        ):
            heading = block if COMMENTS_HEADING.fullmatch(line.text) else None
        if not heading:
            content_lines.append(line)
    return content_lines


def _propagate_totals_and_roles(blocks: list[Block]) -> None:
    """Aggregate totals up the tree, then propagate boilerplate flags and panels down.

    A wrapper around the headline and most of the page's text is not treated as boilerplate.
    """
    root, sibling_panels = blocks[0], {}
    for block in reversed(blocks[1:]):
        block.parent.blocks += block.blocks
        block.parent.lines += block.lines
        block.parent.characters += block.characters
        block.parent.holds_headline |= block.holds_headline
    for block in blocks[1:]:
        is_wrapper = (
            block.holds_headline
            and 2 * block.characters > root.characters
            and block.tag != "header"
        )
        block.is_furniture = block.parent.is_furniture or (
            block.is_furniture and not is_wrapper
        )
        is_container = block.tag == "article" or (
            block.tag in LAYOUT_TAGS and 1 < block.lines < root.lines
        )
        if not is_container or block.parent.in_article:
            block.panel = block.parent.panel
        elif block.tag == "section" or (block.tag == "div" and block.css_class):
            block.panel = sibling_panels.setdefault(
                (block.parent, block.tag, block.css_class), block
            )
        else:
            block.panel = block


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in HEADING_TAGS or tag in ("html", "body", "main"):
        return False
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    markers = {
        word for name in names.split() for word in _find_boilerplate_words(name)
    } | BOILERPLATE_TAGS & {tag}
    return bool(markers - {"header"} if in_article else markers)


def _find_boilerplate_words(name: str) -> list[str]:
    words = takewhile(
        lambda word: word not in MODIFIER_WORDS,
        map(str.lower, _NAME_WORD.findall(name)),
    )
    return [
        word
        for word in words
        if word in BOILERPLATE_WORDS or BOILERPLATE_PATTERN.search(word)
    ]


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_INVISIBLE_STYLE.search(attributes.get("style") or ""))
    )


@dataclass
class _OpenElement:
    tag: str
    block: Block
    is_unshown: bool = False
    in_link: bool = False


class _LineParser(HTMLParser):
    """Collects lines and blocks. An end tag also closes unclosed descendants, and unmatched end tags are ignored."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks, self.lines = [Block("page")], []
        self._open = [_OpenElement("", self.blocks[0])]
        self._open_tags = Counter()
        self._pieces, self._unlinked, self._line_block = [], [], self.blocks[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str]]) -> None:
        if tag in BLOCK_TAGS:
            current_tag = self._open[-1].block.tag
            if (current_tag == "p" and tag != "br") or (
                current_tag == tag and tag in ("li", "dd", "dt", "td", "th")
            ):
                self.handle_endtag(current_tag)
            self._end_line()
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag(tag)
        if tag in VOID_TAGS:
            return
        attributes, parent = dict(attrs), self._open[-1]
        block = (
            self._new_block(tag, attributes, parent.block)
            if tag in BLOCK_TAGS
            else parent.block
        )
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _OpenElement(
                tag, block, parent.is_unshown or _is_hidden(tag, attributes), in_link
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        closes_blocks = tag in BLOCK_TAGS or tag in HIDDEN_TAGS or tag == "a"
        while self._open_tags[tag] and (
            closes_blocks or self._open[-1].tag not in BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unshown:
            self._pieces.append(data)
            self._line_block = element.block
            if not element.in_link or element.block.tag == "h1":
                self._unlinked.append(data)

    def close(self) -> None:
        super().close()
        del self._open[1:]
        self._end_line()

    def _new_block(self, tag: str, attributes: dict[str, str], parent: Block) -> Block:
        block = Block(
            tag,
            attributes.get("class") or "",
            parent,
            holds_headline=tag in ("h1", "main"),
        )
        block.number = len(self.blocks)
        block.in_article = parent.in_article or tag == "article"
        block.in_main = parent.in_main or "main" in (tag, attributes.get("role"))
        block.is_furniture = _is_boilerplate(
            tag, attributes, block.in_article or block.in_main
        )
        self.blocks.append(block)
        return block

    def _end_line(self) -> None:
        if not self._pieces or self._open[-1].is_unshown:
            return
        if text := " ".join("".join(self._pieces).split()):
            line = Line(
                text, len(" ".join("".join(self._unlinked).split())), self._line_block
            )
            line.block.lines += 1
            line.block.characters += line.characters
            self.lines.append(line)
        self._pieces, self._unlinked = [], []
