"""Parsing of an HTML page into text blocks and the hashed element subtrees that contain them.

The parser accepts any input and runs in linear time. Unclosed elements end with their parent or the
page, and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Set
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from operator import and_, mul
from typing import NamedTuple

import xxhash

# Block-level elements that delimit text blocks, and the subset that forms a single paragraph.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | {"p"}
_BLOCK_TAGS = _PARAGRAPHS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup html legend li main menu nav ol pre section summary
    table tbody td template tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLICITLY_CLOSED_TAGS |= dict.fromkeys(["dt", "dd"], {"dt", "dd"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sidebar social sponsor sponsored subscribe toolbar""".split()
)
# Markers that sites also use on full-page wrappers, as in "content-sidebar-wrap".
_LAYOUT_MARKERS = frozenset({"form", "sidebar"})
# Class names that describe the article or its state, such as "has-sidebar" or "comments-open".
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![a-z])(?:(?:has|with|no|tag|category)[-_]\S*"
    r"|(?:ads|comments)[-_](?:open|closed|enabled|disabled)(?!\S))"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9]+(?![a-z])|[0-9][a-z0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_TOKEN = re.compile(
    r"""([^<]++)
    | <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\2\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Subtree(NamedTuple):
    """An element's hash, computed from its tag path, structure and text, and its block range."""

    digest: int
    first: int
    last: int
    in_article: bool


class Outline(NamedTuple):
    """A page's text blocks in order, their markup-based content flags, and its subtrees."""

    blocks: list[str]
    is_content: list[bool]
    subtrees: list[Subtree]


@dataclass
class _Element:
    tag: str
    place: int
    first: int
    last: int = 0
    marks: Set[str] = frozenset()
    in_article: bool = False
    has_heading: bool = False
    has_title: bool = False
    has_article: bool = False
    own_chars: int = 0
    in_link: bool = False
    hiding: tuple[str, int] | None = None
    digest: int = 0
    parts: list[str] = field(default_factory=list)


def _decode_entities(text: str) -> str:
    # Truncate numeric references, because Python rejects integers with thousands of digits.
    # Eight digits are already outside the Unicode range.
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attribute string into lowercase names and decoded values."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in matches}


def block_coverage_mask(
    elements: Iterable[Subtree | _Element], n_blocks: int
) -> list[bool]:
    """Return a mask of the blocks contained in at least one of the elements."""
    depth_deltas = [0] * (n_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.last] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _find_boilerplate_markers(
    tag: str, attributes: dict[str, str], in_article: bool
) -> Set[str]:
    """Return an element's boilerplate markers. ``<html>`` and ``<body>`` never have any."""
    if tag in ("html", "body"):
        return set()
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes:
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            return {"hidden"}
        # A heading's id is generated from its text, so it says nothing about the element's purpose.
        attr_names = (
            ("class", "role") if tag in _PARAGRAPHS else ("class", "role", "id")
        )
        attr_text = _DESCRIPTIVE_NAME.sub(
            "", " ".join(attributes.get(name, "") for name in attr_names)
        )
        markers |= _BOILERPLATE_WORDS.intersection(
            map(str.lower, _NAME_WORD.findall(attr_text))
        )
    return markers - {"header"} if in_article else markers


class _OutlineParser:
    """Collects text blocks, their non-link character counts, and closed elements containing text."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self.plain_chars: list[int] = []
        self.elements: list[_Element] = []
        self.has_empty_article = False
        self._open = [_Element("", place=0, first=0)]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._after_break = False

    def read(self, html: str) -> None:
        for token in _TOKEN.finditer(html):
            text, _, is_end_tag, tag, raw_attributes, bracket = token.groups()
            if not tag:
                self._add_text(text or bracket)
            elif (tag := tag.lower()) not in _BLOCK_TAGS:
                self._pass_inline(tag, bool(is_end_tag), raw_attributes)
            elif is_end_tag:
                self._end(tag)
            else:
                self._start(
                    tag, parse_attributes(raw_attributes) if raw_attributes else {}
                )
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str | None) -> None:
        if text and not self._open[-1].hiding:
            text = _decode_entities(text)
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._open[-1].in_link:
                self._linked_chars += len(text.strip())

    def _pass_inline(self, tag: str, is_end_tag: bool, raw_attributes: str) -> None:
        parent = self._open[-1]
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            parent.in_link = not is_end_tag and "href" in raw_attributes.lower()
        if tag in _VOID_TAGS or raw_attributes.endswith("/"):
            return
        if parent.hiding:
            if parent.hiding[0] == tag:
                depth = parent.hiding[1] + (-1 if is_end_tag else 1)
                parent.hiding = (tag, depth) if depth else None
        elif not is_end_tag and not self._n_open["pre"]:
            if _find_boilerplate_markers(
                tag, parse_attributes(raw_attributes), parent.in_article
            ):
                parent.hiding = (tag, 1)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(text)
            self.plain_chars.append(max(len(text) - self._linked_chars, 0))
            self._open[-1].parts.append(text)
            self._open[-1].own_chars += self.plain_chars[-1]
        self._pieces, self._linked_chars = [], 0

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_block()
        while self._open[-1].tag == "p" or self._open[
            -1
        ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close()
        parent = self._open[-1]
        path_hash = xxhash.xxh64_intdigest(tag.encode(), parent.place)
        element = _Element(tag, path_hash, first=len(self.blocks))
        element.marks = _find_boilerplate_markers(tag, attributes, parent.in_article)
        element.has_article = tag == "main" or attributes.get("role") == "main"
        element.in_article = (
            parent.in_article or element.has_article or tag == "article"
        )
        element.in_link, element.hiding = parent.in_link, parent.hiding
        self._open.append(element)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._n_open[tag] or tag == "p":
            self._end_block()
        while self._n_open[tag] and self._close().tag != tag:
            pass

    def _close(self) -> _Element:
        element, parent = self._open.pop(), self._open[-1]
        self._n_open[element.tag] -= 1
        if element.parts:
            element.last = len(self.blocks)
            content = "\n".join(element.parts).encode()
            element.digest = xxhash.xxh64_intdigest(content, element.place) - 2**63
            element.has_heading |= element.tag in _HEADINGS
            element.has_title |= element.tag == "h1"
            element.has_article |= element.tag == "article" and element.has_title
            self.elements.append(element)
            parent.parts.append(f" {element.digest}")
            parent.has_heading |= element.has_heading
            parent.has_title |= element.has_title
            parent.has_article |= element.has_article
            parent.own_chars += element.own_chars if element.tag in _PARAGRAPHS else 0
        elif element.tag in ("article", "main"):
            self.has_empty_article = True
        return element


def _make_range_sum(values: Iterable[int]) -> Callable[[_Element], int]:
    """Return a function that sums the per-block ``values`` over an element's block range."""
    prefix_sums = [0, *accumulate(values)]
    return lambda element: prefix_sums[element.last] - prefix_sums[element.first]


def _find_article_elements(
    candidates: list[_Element], count_prose_chars: Callable[[_Element], int]
) -> list[_Element]:
    """Return the ``<article>`` elements, excluding teasers, or fall back to ``<main>`` content."""
    articles = [e for e in candidates if e.tag == "article"]
    if any(map(count_prose_chars, candidates)):
        articles = list(filter(count_prose_chars, articles))
    titled_articles = [e for e in articles if e.has_title]
    if 2 * sum(map(count_prose_chars, titled_articles)) > sum(
        map(count_prose_chars, articles)
    ):
        return titled_articles
    if articles:
        return articles + [
            e
            for e in candidates
            if e.tag == "h1" and e.in_article and count_prose_chars(e)
        ]
    return [e for e in candidates if e.in_article and count_prose_chars(e)]


def _classify_blocks(
    page: _OutlineParser, boilerplate: list[_Element]
) -> tuple[list[bool], list[bool]]:
    """Return two masks: whether each block is content, and whether it is inside the article."""
    n_blocks = len(page.blocks)
    is_candidate = [
        not is_boilerplate
        for is_boilerplate in block_coverage_mask(boilerplate, n_blocks)
    ]
    is_prose = [
        is_eligible and 3 * n_plain_chars > len(text)
        for is_eligible, n_plain_chars, text in zip(
            is_candidate, page.plain_chars, page.blocks, strict=True
        )
    ]
    candidates = list(filter(_make_range_sum(is_candidate), page.elements))
    article_elements = _find_article_elements(
        candidates, _make_range_sum(map(mul, is_prose, page.plain_chars))
    )
    in_article = block_coverage_mask(
        article_elements or sorted(candidates, key=lambda e: -e.own_chars)[:1], n_blocks
    )
    return (
        list(map(and_, is_candidate, in_article)) if article_elements else is_prose
    ), in_article


def read_outline(html: str) -> Outline:
    """Parse a page into an outline, collapsing whitespace and single ``<br>`` tags to one space.

    Content is any text not marked as boilerplate by a tag or attribute. Markers are ignored on
    elements that wrap the article. If the page has ``<article>`` or ``<main>`` elements, only these
    are content. Otherwise blocks with high link density are excluded, and the element with the most
    paragraph text is treated as the article. If no content remains, a form or sidebar-named element
    is treated as the page wrapper, provided that it contains a heading and most of the text.
    """
    page = _OutlineParser()
    page.read(html.removeprefix("\N{BYTE ORDER MARK}"))
    count_chars = _make_range_sum(page.plain_chars)
    half_page_chars = sum(page.plain_chars) / 2

    def wraps_article(element: _Element) -> bool:
        return element.has_article or (
            element.has_title and count_chars(element) > half_page_chars
        )

    def wraps_page(element: _Element) -> bool:
        return (
            element.marks <= _LAYOUT_MARKERS
            and element.has_heading
            and count_chars(element) > half_page_chars
        )

    boilerplate = [e for e in page.elements if e.marks and not wraps_article(e)]
    is_content, in_article = _classify_blocks(page, boilerplate)
    if not any(is_content) and not page.has_empty_article:
        is_content, in_article = _classify_blocks(
            page, [e for e in boilerplate if not wraps_page(e)]
        )
    count_article_blocks = _make_range_sum(in_article)
    subtrees = [
        Subtree(e.digest, e.first, e.last, count_article_blocks(e) > 0)
        for e in page.elements
    ]
    return Outline(page.blocks, is_content, subtrees)
