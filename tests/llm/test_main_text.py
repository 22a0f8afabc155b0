"""Main text of hand-written pages, made up for these tests, and of pages that mark their article."""
from __future__ import annotations

import html
import os
import re

import pytest

from hourglass.llm.main_text import extract_text, main_text

LONG = "The river rose in the night and the people of the town went up to the hill with what they could carry in their arms."
MENU = '<div class="menu"><a href="/a">Home</a> <a href="/b">News</a></div>'

POLISH = "Rzeka wezbrała nocą, mieszkańcy miasteczka poszli wysoko " * 4 + "wszyscy ocaleli."
JAPANESE = "川は夜のうちに増水し、町の人々は持てるだけの荷物を持って丘に登った。" * 10


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<body>{MENU}<h1>Flood</h1><p>{LONG}<p>{LONG}</p><footer>All rights</footer>", f"Flood\n{LONG}\n{LONG}"),
        (f"<article><h1>A &amp; B</h1><p>{LONG}</p><p>Short.</p></article><p>{LONG}</p>", f"A & B\n{LONG}\nShort."),
        (f"<main><p>{LONG}</p><section id='comments'><p>{LONG}</p></section></main>", LONG),
        (f"<p>{LONG}</p><p class='cookie-notice'>{LONG}</p><form><p>{LONG}</p></form><aside>{LONG}</aside>", LONG),
        (f"<p>{LONG}</p><script>var a = '</p>' + 1;</script><style>p {{}}</style><!-- {LONG} -->", LONG),
        ("<article><p>a\n\t b&nbsp;c<br>d</p></article>", "a b c d"),
        (f"<p>{LONG}<div><div><a href='/x'>{LONG}</a>", LONG),
        (f"<form><h1>Flood</h1><p>{LONG}</p></form>", f"Flood\n{LONG}"),
        (f"{MENU}<p>The river rose.</p><p>All are safe.</p>", "The river rose.\nAll are safe."),
        (f"<article>Read more</article><p>{LONG}</p><p>{LONG}</p>", f"Read more\n{LONG}\n{LONG}"),
        (f"{MENU}<p>{POLISH}</p>", POLISH),
        (f"{MENU}<p>{JAPANESE}</p>", JAPANESE),
        ("", ""),
        ("<nav>Only a menu</nav>", ""),
        ("<<>< &#0; </p></div>", None),
    ],
)
def test_pages(page, text):
    found = extract_text(page)
    assert text is None or found == text


def test_articles_of_the_pages_table(spark, sf_mid):
    pages = spark.read.parquet(os.path.join(sf_mid, "pages.parquet"))
    texts = dict(main_text(pages).collect())
    assert len(texts) == pages.count()
    for page, source in pages.select("page_id", "html").collect():
        article = re.search("<article>(.*?)(</article>|<footer|$)", source or "", re.S)
        words = html.unescape(re.sub("<[^>]*>", " ", article[1])).split() if article else []
        assert texts[page].split() == words


def test_enclosing_class_names_hide_nothing():
    page = f"<div class='has-sidebar'>{MENU}<article><h1>Flood</h1><p>{LONG}</p></article></div>"
    assert extract_text(page) == f"Flood\n{LONG}"


def test_odd_rows(spark):
    rows = [(None, LONG, 1), (1, None, 1), (1, "", 1), (2, f"<p>{LONG} " * 3000, 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text int")
    found = sorted((r["page_id"] or 0, len(r["text"])) for r in main_text(pages).collect())
    assert found == [(0, len(LONG)), (1, 0), (1, 0), (2, 3000 * (len(LONG) + 1) - 1)]
    assert main_text(pages.limit(0)).count() == 0
