"""HTML extraction tests. All pages, including reader comments and broken markup, are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import queries
from gaugeline.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import with_conflicting_columns

FIRST_PARAGRAPH = "The pump ran hot all night, and by morning, the bearing had to be replaced by the crew."
SECOND_PARAGRAPH = (
    "Spare parts were at hand, so the line was running again before noon, as planned."
)
BOILERPLATE = (
    "Buy now, save more, tell a friend, and never miss another offer from us, ever again. "
    * 3
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{n}">Another long headline, number {n}</a>' for n in range(9)
)

PAGES = {
    "marked furniture": (
        f"<header><h1>Site</h1></header><nav>{BOILERPLATE}</nav><div class=cookieNotice>{BOILERPLATE}</div>"
        f"<main><article>{ARTICLE_HTML}<form><p>{BOILERPLATE}</form><div class='ad-slot'>{BOILERPLATE}</div></article>"
        f"<section id=comments><article><p>{BOILERPLATE}<p>{BOILERPLATE}</article></section></main>"
        f"<aside><p>{BOILERPLATE}</aside><footer>{BOILERPLATE}</footer>"
    ),
    "no hints": f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
    "table layout": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "siblings": f"<div class=a><p>{FIRST_PARAGRAPH}</div><div class=ad>{BOILERPLATE}</div><div class=a>{SECOND_PARAGRAPH}</div>",
    "sections": f"<article><section><p>{FIRST_PARAGRAPH}</section><section><div>{SECOND_PARAGRAPH}</section></article>",
    "wrappers": f"<form><div class=sidebar-layout><main>{ARTICLE_HTML}</main></div></form>",
    "links inside": f"<article><p>{FIRST_PARAGRAPH}<ul>{LINKS}</ul><p>{SECOND_PARAGRAPH}</article>",
    "unseen": (
        f"<title>{BOILERPLATE}</title><div><script>'</p>{BOILERPLATE}'</SCRIPT><style>p>a{{}}</style>{ARTICLE_HTML}"
        f"<!-- <p>{BOILERPLATE} --><p hidden>{BOILERPLATE}<p style='display: none'>{BOILERPLATE}</p>"
        "<svg><text>x</text></svg><button>Share</button></div>"
    ),
    "unclosed": f"<div></span><p title='a>b'><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</b></div></div><a href='cut",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    assert main_text(PAGES[name]) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = (
        "<article><header><h1> A &amp; B </h1><p>By someone</header>"
        "<p>x &lt;p&gt;\n\t y<br>un<i>broken</i> 1 < 2 &#233;<p><a href=#>Linked line</a>"
        "<ul><li>One<li>Two</ul><blockquote>Quote</blockquote>tail</article>"
    )
    blocks = [
        "A & B",
        "x <p> y unbroken 1 < 2 é",
        "Linked line",
        "One",
        "Two",
        "Quote",
        "tail",
    ]
    assert main_text(page).split("\n\n") == blocks


def test_extracts_only_article_headline_from_headers():
    page = (
        "<div id=main><header><h1>Site</h1></header><div class=post>"
        f"<div class=post-header><h1>Title</h1>Today</div>{ARTICLE_HTML}<aside><h1>More</h1></aside>"
    )
    assert main_text(page).split("\n\n") == ["Title", FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_selects_first_container_on_tie():
    page = "<div><article>one</article>.</div><div><article>two</article>.</div>"
    assert main_text(page) == "one"


TAGS = "p div li td tr h1 a b svg nav article main form script br".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *"<>\"'=&x ",
    "<!--",
    "<![",
    FIRST_PARAGRAPH,
]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_yields_normalized_text(page):
    text = main_text(page)
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_edge_case_rows(spark):
    pages = [None, "", "<nav>Menu</nav>", "plain", "plain"]
    pages += ["<div>" * 20_000 + "deep", ARTICLE_HTML * 10_000]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([[page] for page in pages], "html string"), "text"
    )
    expected = [
        "",
        "",
        "",
        "plain",
        "plain",
        "deep",
        "\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000),
    ]
    actual = extract_main_text(pages_df).select("text", "n_chars").collect()
    assert actual == [(text, len(text)) for text in expected]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, small_dir):
    expected = {}
    for page in queries.read_corpus_table(spark, small_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page.page_id] = "\n\n".join(filter(None, blocks))
    result_df = queries.page_texts(spark, small_dir).select("page_id", "text")
    assert dict(result_df.collect()) == expected
