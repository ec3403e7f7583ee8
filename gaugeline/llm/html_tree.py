"""Fault-tolerant HTML parser that builds a tree of block elements and extracts text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Tag names, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "p pre li dt dd address caption figcaption summary".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog search".split())
_CONTAINER_TAGS = frozenset(
    """html body main article section div center blockquote figure details hgroup fieldset
    ul ol dl table thead tbody tfoot tr td th""".split()
)
_BLOCK_TAGS = PARAGRAPHS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_WIDGET_TAGS = frozenset(
    "button select datalist svg canvas audio video object template".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript noframes iframe".split()
}
# Maps a start tag to the open elements it implicitly closes (their end tags are optional).
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar
    header masthead banner footer contentinfo copyright sidebar aside complementary widget
    cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    related recommended share sharing social comment comments reply replies disqus""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Names with these prefixes (e.g. "has-sidebar") don't describe the element itself and are ignored.
_MODIFIERS = frozenset("has with without no tag category".split())

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None
    classes: str = ""
    is_furniture: bool = False
    is_content: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


class Page:
    """A parsed page, with ``elements`` and ``blocks`` in document order (parents first)."""

    def __init__(self, html: str):
        self.elements = [Element("", None)]
        self.blocks: list[Block] = []
        self._element = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._muted = 0
        self._pieces: list[str] = []
        self._link_chars = 0

        html = html.removeprefix("\N{BYTE ORDER MARK}")
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END and not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).start()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLIED_END_TAGS.get(tag, HEADINGS)
            ):
                self._end(self._element.tag)
            classes, is_boilerplate, is_content = _parse_attribute_hints(attributes)
            is_boilerplate = is_boilerplate or tag in _BOILERPLATE_TAGS
            self._element = Element(
                tag, self._element, classes, is_boilerplate, is_content
            )
            self.elements.append(self._element)
            self._push(tag, mutes=False)
        elif tag == "a" or not (tag in _VOID_TAGS or attributes.endswith("/")):
            if tag == "a":
                self._end("a")
            self._push(
                tag, mutes=tag in _WIDGET_TAGS or _parse_attribute_hints(attributes)[1]
            )

    def _push(self, tag: str, mutes: bool) -> None:
        self._open.append((tag, mutes))
        self._open_counts[tag] += 1
        self._muted += mutes

    def _end(self, tag: str) -> None:
        """Close ``tag`` and its open descendants. An unmatched end tag closes no elements."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
        target_count = self._open_counts[tag] - 1
        while 0 <= target_count < self._open_counts[tag]:
            innermost_tag, mutes = self._open[-1]
            if innermost_tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and tag != "a" and not self._muted:
                    return
                self._end_block()
                self._element = self._element.parent
            self._open.pop()
            self._open_counts[innermost_tag] -= 1
            self._muted -= mutes

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            self._pieces.append(unescape(text))
            if self._open_counts["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._element, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _parse_attribute_hints(attributes: str) -> tuple[str, bool, bool]:
    """Parse an element's attributes into ``(classes, is_boilerplate, is_content)``."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    words: set[str] = set()
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        parts = [word.lower() for word in _NAME_WORD.findall(name)]
        if parts and parts[0] not in _MODIFIERS:
            words.update(parts)
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", "")) is not None
    )
    is_boilerplate = is_hidden or not words.isdisjoint(_BOILERPLATE_WORDS)
    return attrs.get("class", ""), is_boilerplate, not words.isdisjoint(_CONTENT_WORDS)
