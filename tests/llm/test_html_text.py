"""All HTML pages in these tests are synthetic, including the malformed ones."""

import random
import re
from html import unescape

import pytest

from reelstage.llm.html_text import (
    extract_main_text,
    find_line_block_regions,
    extract_page_text,
    page_texts,
)
from tests.support import to_multiset, frame

ONE, TWO, THREE = (
    f"Paragraph {n} tells its story at some length. " * 4 + "End." for n in (1, 2, 3)
)
BOILERPLATE = "This site keeps a few notes about visitors, and tells them so in a sentence of some length."
MENU = "<ul>" + "<li><a href='/x'>Another page</a></li>" * 9 + "</ul>"
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = "\n\n".join(["Title", ONE, "Short.", TWO, THREE])

PAGES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<aside>{BOILERPLATE}</aside></main><footer>{BOILERPLATE}</footer>",
    "labelled": f"<div id='cookieNotice'>{BOILERPLATE}</div><div class='post'>{BODY}</div>"
    f"<div class='comments'>{f'<p>{BOILERPLATE}</p>' * 30}</div>",
    "unlabelled": f"<body><div>{MENU}</div><div><p>{BOILERPLATE}</p></div><div>{BODY}</div>"
    f"<div><div><p>{BOILERPLATE}</p></div><div><p>{BOILERPLATE}</p></div></div><div>© Someone</div></body>",
    "interrupted": f"<div class='text'><h1>Title</h1><p>{ONE}<div class='ad'>{BOILERPLATE}</div><p>Short."
    f"<script>x = '<p>no</p>'</script><form><p>{BOILERPLATE}</p></form><p>{TWO}<!-- <p>no --><p>{THREE}</div>",
    "sections": f"<h1>Title</h1><section><p>{ONE}</p></section><section><p>Short.</p></section>"
    f"<section><p>{TWO}</p><p>{THREE}</p></section><div><p>{BOILERPLATE}</p></div>",
    "wrapped": f"<form><div class='with-sidebar'><article>{BODY}{MENU}</article>"
    f"<div class='sidebar'>{BOILERPLATE}</div></div></form>",
    "table": f"<table><tr><td>{MENU}</td><td>{BODY}</td><td><p>{BOILERPLATE}</p></td></tr></table>",
    "tagged": f"<article class='post tag-social has-comments'>{BODY}</article><p>{BOILERPLATE}</p>",
    "mislabelled": f"<div class='sidebar'>{BODY}</div><div><p>{BOILERPLATE}</p></div>",
    "in a form": f"<form><div class='page with-sidebar'><div class='post'>{BODY}</div>"
    f"<div class='extra'><p>{BOILERPLATE}</p></div></div></form>",
    "misleading words": f"<article><h1>Title</h1><p>{ONE}</p><pre><span class='comment'>Short."
    f"</span></pre><section id='related-work'><p>{TWO}</p></section><p>{THREE}</p></article>",
    "lead": f"<h1>Title</h1><div class='lead'>{ONE}</div><div class='body'><p>Short.</p>"
    f"<p>{TWO}</p><p>{THREE}</p></div>",
    "flat": f"<p>{BOILERPLATE}</p><p><a href='/'>Home</a> | <a href='/x'>About</a></p>{BODY}"
    "<p>© 2020 Someone. All rights reserved.</p>",
    "nested comments": f"<article>{BODY}{f'<article><p>{BOILERPLATE}</p></article>' * 20}</article>",
    "figures": f"<div><h1>Title</h1><div><div><p>{ONE}</p></div></div><div><p>Short.</p></div>"
    f"<p>{TWO}</p>{MENU}<p>{THREE}</p></div>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<html><head><title>Tab</title></head>{PAGES[layout]}</html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("window", [1, 3, 5])
def test_line_block_regions_match_reference(window):
    rng = random.Random(window)
    for _ in range(500):
        lengths = rng.choices([0, 0, 0, 5, 30, 90], k=rng.randrange(25))
        mask = "".join("x" if length else " " for length in lengths)
        runs = [
            range(*match.span())
            for match in re.finditer(f"x( {{0,{window - 1}}}x)*", mask)
        ]
        expected = [
            run for run in runs if any(sum(lengths[k : k + window]) >= 60 for k in run)
        ]
        assert list(find_line_block_regions(lengths, window, 60)) == expected


def test_unstructured_page_falls_back_to_text_density():
    page = f"<p>{BOILERPLATE}</p>{MENU}<p>Yes.</p><p>{ONE}</p><p>No.</p>{MENU}<p>{BOILERPLATE}</p>"
    assert extract_page_text(page) == f"Yes.\n\n{ONE}\n\nNo."
    assert extract_page_text(page, window=40).count(BOILERPLATE) == 2
    assert (
        extract_page_text(f"<p>A {BOILERPLATE}</p>{MENU}<p>B {BOILERPLATE}</p>")
        == f"A {BOILERPLATE}"
    )
    assert (
        extract_page_text(f"<div class='ad'>{ONE}</div><div><p>{BOILERPLATE}</p></div>")
        == ONE
    )


def test_report_matches_article_element_of_each_page(spark, archive):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            unescape(re.sub("<[^>]*>", "", block.replace("<br>", " ")))
            for block in blocks
        )
        return "\n\n".join(" ".join(text.split()) for text in texts if text.strip())

    pages = spark.read.parquet(f"{archive}/pages.parquet").collect()
    result_df = page_texts(spark, archive).select("page_id", "text")
    assert to_multiset(result_df) == to_multiset(
        (page.page_id, extract_article_text(page.html)) for page in pages
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p title='a>b'> a &amp;lt; <b>b</b>c<br>\n&#233;&nbsp;1 < 2 <span hidden>no</span></p><P>next"
    assert extract_page_text(page) == "a &lt; bc é 1 < 2\n\nnext"


def test_prefers_short_article_over_longer_boilerplate():
    assert (
        extract_page_text(
            f"<div><p>{BOILERPLATE * 3}</p></div><article><h1>Hi</h1><p>Yes.</article>"
        )
        == "Hi\n\nYes."
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<!--", "<div>", "</p>", "<script>", "<a b='", "&"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    assert extract_page_text(f"<p>{ONE}</p>" + piece * 50_000).startswith(ONE)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{BOILERPLATE}</nav>"),
        (None, long_text),
        *[(5, "<p>🎬")] * 2,
    ]
    pages_df = frame(
        spark,
        [(*page, "old") for page in pages],
        "page_id long, html string, text string",
    )
    result_df = extract_main_text(pages_df).select("page_id", "n_chars")
    assert to_multiset(result_df) == to_multiset(
        [(1, 0), (2, 0), (3, 0), (None, len(long_text) - 1), (5, 1), (5, 1)]
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
