"""Test main text extraction on synthetic pages in several layouts, with and without semantic markup."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import LONG_TEXT, generate_text
from wreckon.llm import queries
from wreckon.llm.html_text import (
    extract_main_text,
    main_text,
    smooth,
    two_means_threshold,
)
from wreckon.runtime import create_local_df
from wreckon.sources.tables import read_table

BLOCKS = [
    "A title",
    generate_text(1),
    "Short.",
    generate_text(2, 200),
    generate_text(3, 30),
    "End.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
HEADING = f"<h2>{BLOCKS[0]}</h2>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENT = f"<p>{generate_text(4, 300)}</p>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><main><article>{TITLE}{BODY}</article></main>"
    f"<aside>{COMMENT}</aside><footer>{generate_text(5)}</footer>",
    "classes": f'<div id="cookieNotice">{generate_text(6)}</div><div class="post has-sidebar">{TITLE}{BODY}</div>'
    f'<div class="user-comments"><article>{COMMENT}</article>{COMMENT}</div>',
    "bare divisions": f"<div>{MENU}</div><div>Welcome back</div><div>{TITLE}{BODY}</div><div>{MENU}</div>"
    "<div><p>All rights reserved.</p></div>",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<td>{MENU}Buy now</table>",
    "flat": f"{MENU}<div>Log in</div>{TITLE}{BODY}{MENU}<div>Imprint</div>",
    "inside a form": f"<form><nav>{MENU}</nav><div>{TITLE}{BODY}</div></form>",
    "title apart": f"<div>{TITLE}</div><div>{BODY}</div><form><p>{generate_text(7)}</p></form>",
    "interrupted": f"<article><header>{TITLE}<p>Share</p></header><div class='ad'>{generate_text(8)}</div>{BODY}"
    f"<script>var a = '<p>no</p>';</script><p hidden>no</p><section id=comments>{COMMENT}</section></article>",
    "layout named after its sidebar": f"<div class=content-sidebar-wrap><div>{TITLE}{BODY}</div>"
    f"<div class=sidebar>{COMMENT}</div></div>",
    "layout below the site's name": "<div class=site-header><h1>Site</h1><p>Our motto</p></div>"
    f"<div class='layout sidebar-right'><article>{HEADING}{BODY}</article></div>",
    "form without a title": f"<form><div>{HEADING}{BODY}</div><div id=footer>{generate_text(5)}</div></form>",
    "topics as classes": f"<article class='post category-social tag-search'>{HEADING}{BODY}</article>",
    "longer sidebar": f"<div>{TITLE}{BODY}</div><div class=left-sidebar><article>{COMMENT * 4}</article></div>",
    "longer comments": f"<div>{HEADING}{BODY}</div><div class=comment-list><h3>Replies</h3>{COMMENT * 4}</div>",
    "comments without a class": f"<div>{TITLE}{BODY}</div><div><h3>Comments</h3>{COMMENT * 4}</div>",
    "counted comments": f"<article>{TITLE}{BODY}<section><h2>4 Kommentare</h2>{COMMENT * 4}</section></article>",
    "Spanish classes": f"<div>{TITLE}<div class=publicidad>{generate_text(8)}</div>{BODY}</div>"
    f"<div id=lista-comentarios>{COMMENT * 4}</div>",
    "anchors": f"<article><h2 id=social-history>{BLOCKS[0]}</h2><section id=binary-search-trees>{BODY}</article>",
    "inline adverts": f"<article>{TITLE}<span class=advert>Buy</span><ins class=adsbygoogle>now</ins>{BODY}</article>",
    "site name as a link": f"<div><h1><a href=/>Site</a></h1></div><article><header>{HEADING}</header>{BODY}</article>",
    "unclosed": f"<title>Tab</title><nav>{MENU}</nav><article>{TITLE}{BODY.replace('</p>', '<b>')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split("\n") == BLOCKS
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a &amp;\n\t b&#233;&lt;i&gt; <b>bo</b>ld <a href=x>link</a>. </p>",
            "a & bé<i> bold link.",
        ),
        (
            "<article><p>one<br>two<ul><li>three<li>four</ul></article>",
            "one\ntwo\nthree\nfour",
        ),
        (
            "<article><p>Hi</p></article><div class=ad>" + generate_text(9) + "</div>",
            "Hi",
        ),
        ("plain text", "plain text"),
        ("</div></p><![odd]><p>a<!-- no --></b>b", "ab"),
        (f"<nav>{MENU}</nav><footer>Imprint</footer>", ""),
        (MENU, ""),
        ("", ""),
    ],
)
def test_small_pages(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{TITLE}<section><h2>Comments</h2>{BODY}</section></article>",
        f"<div>{TITLE}<div><h2>Comments on the draft</h2>{BODY}</div></div>",
        f"<div>{TITLE}<h4>12 comments</h4>{BODY}</div>",
        f"<div><h4>12 comments</h4>{TITLE}{BODY}</div>",
    ],
    ids=[
        "the author's section",
        "a longer heading",
        "a count below the title",
        "a count above the title",
    ],
)
def test_comments_heading_does_not_exclude_article(page):
    assert set(BLOCKS) <= set(main_text(page).split("\n"))


def test_smoothing_and_threshold():
    smoothed = smooth(np.array([0, 0, 0, 0, 1.0, 0, 0, 0, 0]))
    assert smoothed.sum() == pytest.approx(1) and smoothed[3] / smoothed[
        4
    ] == pytest.approx(np.exp(-0.5))
    assert two_means_threshold(np.array([1, 9, 0, 2, 7, 8.0])) == 7


def test_long_and_deeply_nested_pages():
    assert main_text(f"<p>{LONG_TEXT}</p><p>last</p>") == f"{LONG_TEXT}\nlast"
    assert main_text("<div><b>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"
    assert main_text("<p>a&#" + "9" * 5000 + ";") == "a\ufffd"


TAGS = "p div article main nav h1 li a b td tr form script title br body".split()
MALFORMED_HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<",
    "<!",
    "<![",
    "&#",
    "x ",
    "<p hidden>",
]
MALFORMED_HTML_FRAGMENTS += ["<div class=left-sidebar>", "<span class=ad>", "</span>"]


@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)).map("".join))
@settings(max_examples=1000)
def test_malformed_html_yields_trimmed_lines(page):
    text = main_text(page)
    assert text == "" or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_nulls_duplicates_and_extra_columns(spark):
    schema = "page_id bigint, html string, text int, result string"
    rows = [
        (None, "<p>a</p>", 0, "x"),
        (1, None, 0, None),
        (2, "", 0, "y"),
        (2, "", 0, "y"),
    ]
    actual = (
        extract_main_text(create_local_df(spark, rows, schema)).drop("html").collect()
    )
    assert sorted(map(tuple, actual), key=str) == [
        (1, "", None),
        (2, "", "y"),
        (2, "", "y"),
        (None, "a", "x"),
    ]
    assert extract_main_text(create_local_df(spark, [], schema)).collect() == []


def test_query_returns_text_of_each_article_element(spark, data_dir):
    expected = []
    for page in read_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(
        map(tuple, queries.html_main_text(spark, data_dir).collect())
    ) == sorted(expected)
