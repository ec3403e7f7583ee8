"""Extract the main text of web pages by scoring their DOM elements.

Paragraphs are scored by length and comma count. Their scores propagate to their ancestors, whose
totals are penalized by link density. The highest-scoring container is kept, along with any siblings
that appear to continue its content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, make_valid_utf8

from gaugeline.llm.cluster import with_text_columns
from gaugeline.llm.html_tree import HEADINGS, PARAGRAPHS, Block, Element, Page

# Fraction of a paragraph's score propagated to its container and each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_TAG_SCORES = {
    "article": 30,
    "main": 20,
    "section": 5,
    "div": 5,
    "td": 3,
    "ul": -3,
    "ol": -3,
}
_CONTENT_BONUS = 25
_COMMAS = ",，、،"
_SENTENCE_ENDS = tuple('.!?:。！？"”')
_TEXT_BLOCK_TAGS = PARAGRAPHS | {"ul", "ol", "dl", "blockquote", "figure"}

_FULL_PARAGRAPH_CHARS = 25
_LONG_PARAGRAPH_CHARS = 80
_SIBLING_POINTS, _SIBLING_SHARE = 10, 0.2
_FEW_LINKS, _ONLY_LINKS = 0.25, 0.7


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace ``text`` and ``n_chars`` by parsing the full HTML in ``html_col``.

    Pages are processed independently, without a shuffle. Null, empty and boilerplate-only pages
    produce an empty string. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def extract(markup: pa.Array) -> dict:
        return {
            "text": pa.array(
                [main_text(page or "") for page in markup.to_pylist()], "string"
            )
        }

    extracted = with_text_columns(
        pages, make_valid_utf8(html_col), extract, "text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the main content blocks in document order, separated by blank lines.

    If several containers tie for the highest score, the first is used.
    """
    page = Page(html)
    boilerplate = _find_boilerplate(page)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    scores = _ElementScores(page, blocks)
    if not scores.points:
        return ""
    best = scores.widened(
        max((e for e in page.elements if e in scores.points), key=scores.of)
    )

    content = {best}
    for element in page.elements[1:]:
        is_sibling = element.parent is best.parent
        if element.parent in content or (
            is_sibling and scores.continues(element, best)
        ):
            content.add(element)
    return "\n\n".join(
        block.text
        for block in blocks
        if (
            not _is_link_list(block)
            if block.element in content
            else _is_sibling_prose(block, best)
        )
    )


class _ElementScores:
    """The content score, text length and link text length of each element."""

    def __init__(self, page: Page, blocks: list[Block]):
        self.points: Counter[Element] = Counter()
        self.chars: Counter[Element] = Counter()
        self.link_chars: Counter[Element] = Counter()
        for block in blocks:
            element = block.element
            self.chars[element] += len(block.text)
            self.link_chars[element] += block.link_chars
            if not _is_link_list(block):
                text_score = _score_text(block.text)
                container = element.parent if element.tag in PARAGRAPHS else element
                for ancestor, weight in zip(
                    _iter_self_and_ancestors(container), _ANCESTOR_WEIGHTS
                ):
                    self.points[ancestor] += text_score * weight
        for element in reversed(page.elements):
            self.chars[element.parent] += self.chars[element]
            self.link_chars[element.parent] += self.link_chars[element]

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def of(self, element: Element) -> float:
        """Return the element's score, adjusted for markup hints and link density.

        Markup hints get full weight only for an ``<article>`` or an element that scores at least
        as much as a substantial paragraph.
        """
        text_score = self.points[element]
        markup_score = (
            _TAG_SCORES.get(element.tag, 0) + _CONTENT_BONUS * element.is_content
        )
        markup_weight = 1 if element.tag == "article" else min(text_score / 2, 1)
        return (text_score + markup_score * markup_weight) * (
            1 - self.link_density(element)
        )

    def widened(self, best: Element) -> Element:
        """Expand ``best`` to its enclosing ``<article>``, if there is one.

        Otherwise, walk up while the element is a text block or its parent adds no text.
        """
        for ancestor in _iter_self_and_ancestors(best):
            if ancestor.tag == "article":
                return ancestor
        while best.parent and (
            best.tag in _TEXT_BLOCK_TAGS or self.chars[best.parent] == self.chars[best]
        ):
            best = best.parent
        return best

    def continues(self, sibling: Element, best: Element) -> bool:
        """Return whether ``sibling`` continues the content of ``best``.

        An ``<article>`` can only be continued by another ``<article>``.
        """
        if sibling not in self.points or self.link_density(sibling) > _FEW_LINKS:
            return False
        if best.tag == "article":
            meets_threshold = self.points[sibling] >= _SIBLING_SHARE * self.points[best]
            return sibling.tag == "article" and meets_threshold
        has_same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        if has_same_markup and (best.classes or best.tag == "section"):
            return True
        return self.of(sibling) >= max(_SIBLING_POINTS, _SIBLING_SHARE * self.of(best))


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements in boilerplate such as menus, sidebars and comments.

    Wrappers around the main content are treated as layout regardless of their names, as is a form
    that wraps a whole article. An article's headline is kept even if it is in a separate header.
    """
    content_wrappers: set[Element | None] = {None}
    enclosing_article: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        article = enclosing_article[element.parent]
        enclosing_article[element] = element if element.tag == "article" else article
        is_headline = element.tag == "h1" and article and not article.is_furniture
        wrapper = (
            article
            if is_headline
            else element if element.tag in ("body", "main") else None
        )
        while wrapper not in content_wrappers:
            content_wrappers.add(wrapper)
            wrapper = wrapper.parent

    boilerplate: set[Element] = set()
    non_form_boilerplate: set[Element] = set()
    for element in page.elements:
        is_flagged = element.is_furniture and element not in content_wrappers
        if element.parent in non_form_boilerplate or (
            is_flagged and element.tag != "form"
        ):
            non_form_boilerplate.add(element)
        if element.tag == "article" and element not in non_form_boilerplate:
            continue
        if is_flagged or (
            element.parent in boilerplate
            and not _is_content_header(element, boilerplate)
        ):
            boilerplate.add(element)
    return boilerplate


def _is_content_header(element: Element, boilerplate: set[Element]) -> bool:
    if element.tag != "h1":
        return False
    *_, outermost = takewhile(
        boilerplate.__contains__, _iter_self_and_ancestors(element.parent)
    )
    is_header = outermost.tag == "header" or "header" in outermost.classes.lower()
    return is_header and (outermost.parent.tag == "article" or outermost.is_content)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _score_text(text: str) -> float:
    if len(text) < _FULL_PARAGRAPH_CHARS:
        return len(text) / _FULL_PARAGRAPH_CHARS / 2
    return 1 + sum(map(text.count, _COMMAS)) + min(len(text) // 100, 3)


def _is_link_list(block: Block) -> bool:
    is_prose = block.element.tag == "p" or block.element.tag in HEADINGS
    return not is_prose and block.link_chars > _ONLY_LINKS * len(block.text)


def _is_sibling_prose(block: Block, best: Element) -> bool:
    """Return whether ``block`` is a headline or paragraph that is a sibling of ``best``."""
    element = block.element
    if element.parent is not best.parent or block.link_chars > _FEW_LINKS * len(
        block.text
    ):
        return False
    if best.tag == "article":
        return element.tag == "h1" and best.parent.tag == "main"
    is_sentence = len(block.text) > _LONG_PARAGRAPH_CHARS or block.text.endswith(
        _SENTENCE_ENDS
    )
    return element.tag in ("h1", "h2") or (element.tag == "p" and is_sentence)
