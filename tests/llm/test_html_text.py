"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import time

import pytest

from casewatch.llm.html_text import extract_main_text, main_text
from tests.builders import make_df, rows
from tests.llm.corpus import generate_words, text, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
FIRST, SECOND, THIRD = (text(generate_words(seed, 40)) for seed in range(3))
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in generate_words(9, 12)
)


def test_removes_boilerplate_around_and_inside_article():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{ margin: 0 }}</style>
        <script>var end = "</p>";</script></head><body><header>Site name</header>
        <nav><ul>{LINKS}</ul></nav><div class="cookie-notice">{THIRD}</div><!-- {THIRD} -->
        <article><h1>Head line</h1><p>{FIRST}</p><div class="ad">Buy now</div><p>Yes.</p>
        <form><p>Sign up</p></form><p>{SECOND}</p><section id="comments"><p>{THIRD}</p></section>
        </article><aside>{THIRD}</aside><footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == f"Head line {FIRST} Yes. {SECOND}"


def test_extracts_main_text_without_semantic_tags_or_class_names():
    page = f"""<div><div>Site name</div><ul>{LINKS}</ul></div>
        <div class="c1"><div><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p></div></div>
        <div class="x"><div>A teaser of a few words</div><ul>{LINKS}</ul></div>
        <div class="y">All rights reserved</div>"""
    assert main_text(page) == f"{FIRST} Short. {SECOND}"


STORY = f"<h1>Head</h1><p>{FIRST}</p><h2>Sub</h2><ul><li>One</li></ul><p>{SECOND}</p><p>End.</p>"
REPLIES = f"<div><b>Ana</b><p>{THIRD}</p></div>" * 2
LAYOUTS = {
    "nameless": f"<div>{THIRD}</div><div>{STORY}</div><div>{REPLIES}</div><p>Imprint</p>",
    "numbered": f'<div class="c1"><p>{THIRD}</div><div class="c2">{STORY}</div>{REPLIES}',
    "table": f"<table><tr><td><ul>{LINKS}</ul>{THIRD}<td>{STORY}<tr><td>Imprint</table>",
    "replies inside": f'<div id="page"><div>{STORY}</div><div>{REPLIES * 3}</div></div>',
    "div per block": "<div>"
    + STORY.replace("p>", "div>")
    + f"</div><div>{THIRD}</div>",
    "in parts": '<div class="a">'
    + STORY.replace("<h2>", '</div><div class="a"><h2>')
    + "</div>",
    "tagged": f'<h1>Site</h1><article class="post comments-open">{STORY}</article>{REPLIES}',
    "in a form": f"<form><div><ul>{LINKS}</ul></div><div>{STORY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_across_layouts(layout):
    assert main_text(LAYOUTS[layout]) == f"Head {FIRST} Sub One {SECOND} End."


def test_main_text_ends_at_link_dense_block():
    assert main_text(
        f"<ul>{LINKS}</ul><p>{FIRST}</p><p>{SECOND}</p><ul>{LINKS}</ul>"
    ) == (f"{FIRST} {SECOND}")


def test_excludes_short_isolated_text_blocks():
    page = (
        f"<p>Site name</p><ul>{LINKS}</ul><p>{FIRST}</p><ul>{LINKS}</ul><p>Imprint</p>"
    )
    assert main_text(page) == FIRST


def test_main_text_resumes_after_link_dense_block():
    assert (
        main_text(f"<p>{FIRST}</p><ul>{LINKS}</ul><p>{SECOND}</p>")
        == f"{FIRST} {SECOND}"
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;lt; b &#233;&#x20AC; &lt;p&gt;</p>", "a &lt; b é€ <p>"),
        (
            "<p> un<b>bro</b>ken\n\t words </p><p>next<br>line</p>",
            "unbroken words next line",
        ),
        ('<P title="a > b">upper case<P>never closed', "upper case never closed"),
        ("<p>1 < 2 and 3 > 2</p>", "1 < 2 and 3 > 2"),
        ("<article><p>kept</p><script>never closed <p>lost", "kept"),
        ('<p>read <a href="/x">this</a> with care</p>', "read this with care"),
        ('<p>seen</p><p style="display: none">unseen</p>', "seen"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{LINKS}</nav><footer>Imprint</footer>", ""),
    ],
)
def test_blocks_are_decoded_and_joined(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize(
    "unit", ["<div>x", "<", "<a b='", "<script ", "<!--", "</p", "<b><p>x"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 10_000
    records = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>é😀</p>"),
        (4, "u", long_page),
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [*records, records[0]])
    )
    long_text = " ".join([FIRST] * 10_000)
    assert rows(extract_main_text(pages)) == [
        (None, "u", "é😀", 2),
        (1, "u", "", 0),
        (1, "u", "", 0),
        (2, None, "", 0),
        (4, "u", long_text, len(long_text)),
    ]
    assert rows(extract_main_text(pages.limit(0))) == []
