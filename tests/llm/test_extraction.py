"""Tests for main-text extraction from synthetic pages, including deliberately malformed HTML."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadresync.llm.extraction import extract_main_text, main_text
from cadresync.llm.queries import page_texts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_dataframe

FIRST_PARAGRAPH = "The river rose overnight, flooded the lower town, and left mud, branches and fish in every street."
SECOND_PARAGRAPH = "By noon, volunteers had cleared the square, the school and the bridge, although the rain went on."
BOILERPLATE = "This is not part of the story, although it is long, has commas, and reads like a sentence, too."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{number}">Another page, number {number}</a></li>'
    for number in range(9)
)
FRAGMENTS = "<p> </p> <li> <tr> <td> <a> <article> <br/> <![ <!-- <? < > & &# 9 x </html>".split()


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{BOILERPLATE}</header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer><p>{BOILERPLATE}</footer>",
        f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>Short notice.</div><div><p>© Somebody</p></div>",
        f"<div>{ARTICLE_HTML}</div><div id=userComments>{f'<p>{BOILERPLATE}</p>' * 20}</div>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{BOILERPLATE}</div><form>{BOILERPLATE}</form><p>{SECOND_PARAGRAPH}<ul>{LINKS}</ul></article>",
        f"<main><script>'</p>{BOILERPLATE}'</script><p hidden>{BOILERPLATE}</p><!-- {BOILERPLATE} -->{ARTICLE_HTML}<aside>{BOILERPLATE}</aside>",
        f"<body class=sidebar><form><div class='page has-sidebar'><main>{ARTICLE_HTML}</main></div></form>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f"<div><section><div><p>{FIRST_PARAGRAPH}</div></section><div class=promo>{BOILERPLATE}</div><section><div><p>{SECOND_PARAGRAPH}</div>",
        f"<div class=content><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><div role=navigation>{BOILERPLATE}</div>",
        f"<![if old]><article><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></span></article><a href='cut short",
        f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
    ],
)
def test_extracts_article_from_any_layout(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_preserves_all_article_content_in_document_order():
    page = """<title>Site</title><article><h1>Fish &amp;\n chips</h1><p>Un<em>believ</em>able&nbsp;&#233;&lt;p&gt;
        <a href=x>link</a>.</p><ul><li>One<li>Two</ul><pre>a   <span class=comment># b</span></pre>
        <h2 id=related-work>Ok"""
    assert main_text(page) == "Fish & chips Unbelievable é<p> link. One Two a # b Ok"


def test_keeps_heading_and_lead_adjacent_to_best_container():
    assert main_text(
        f"<div><h1>Flood</h1><p>A lead.</p><div>{ARTICLE_HTML * 2}</div><div>Print</div></div>"
    ) == " ".join(
        [
            "Flood",
            "A lead.",
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
            FIRST_PARAGRAPH,
            SECOND_PARAGRAPH,
        ]
    )


@pytest.mark.parametrize("wrapper", ["form", "nav", "div class='post comments-open'"])
def test_element_with_headline_and_most_text_is_not_boilerplate(wrapper):
    assert (
        main_text(f"<div class=menu>Home</div><{wrapper}><h1>Flood</h1>{ARTICLE_HTML}")
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<div id=header><h1>Site</h1><p>{BOILERPLATE}</div><nav>{LINKS}</nav><footer>Imprint</footer>"
        )
        == ""
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><b>" * 30_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert main_text(f"<article>{ARTICLE_HTML * 10_000}") == " ".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_arbitrary_malformed_markup(fragments):
    text = main_text("".join(fragments) + "&#" + "9" * 5000)
    assert text == " ".join(text.split())


def test_edge_case_rows_return_empty_text(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "<nav>Home</nav>")]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, rows, "page_id long, html string"), "text"
    )
    results = extract_main_text(pages_df).collect()
    assert [row.text for row in results] == [""] * 4
    assert_conflicting_columns_preserved(results)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_returns_article_text_for_every_sample_page(spark, sample_dir):
    def extract_article(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_sample_rows(sample_dir, "pages")
    ]
    assert to_multiset(page_texts(spark, sample_dir)) == to_multiset(
        (*row, len(row[-1])) for row in expected
    )
