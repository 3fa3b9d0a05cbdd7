"""Main text of pages that were made up for the test."""

from __future__ import annotations

import pytest

from cumulus.llm import html_text

STORY = "The river rose again on Monday and the old bridge had to be closed to all traffic until the evening."
MORE = "People who live near the market said that they had not seen so much water since the great flood."


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p {{}}</style><body>
      <nav><a href=/>Home</a> <a href=/n>News</a></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>High water &amp; closed bridge</h1><p>{STORY}</p><script>var x = "<p>no</p>";</script>
      <p>{MORE}   <b>It</b>
      rained.</p></article>
      <aside><p>{STORY}</p></aside><div id=comments><p>{MORE}</p></div><footer>All rights reserved</footer></body></html>"""
    assert html_text.main_text(page) == f"High water & closed bridge\n{STORY}\n{MORE} It rained."


def test_plain_page_without_sections():
    page = f"<div><a href=/>Home</a></div><div><a href=/n>News</a></div><p>{STORY}<p>{MORE}<div><a href=/x>Contact</a></div>"
    assert html_text.main_text(page) == f"{STORY}\n{MORE}"


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", "</div></p>&#0;&bogus;"), (None, "u", "<div>" * 5_000 + STORY),
            (6, "u", f"<article><p>{STORY} " * 2_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string")
    got = {r.page_id: r for r in html_text.extract_main_text(pages).collect()}
    assert len(got) == len(rows) and got[1].text == "" == got[2].text and got[1].n_chars == 0
    assert got[6].text == "\n".join([STORY] * 2_000)
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_article_in_a_wrapper_named_like_an_aside():
    for name in ("content has-sidebar", "header-wrap", "share", "notice", "comments-open"):
        page = f"<div class='{name}'><article><h1>High water</h1><p>{STORY}</p></article></div><footer>All rights reserved</footer>"
        assert html_text.main_text(page) == f"High water\n{STORY}", name
    page = f"<article><p>{STORY}</p></article><div id=comments><article class=comment><p>{MORE}</p></article></div>"
    assert html_text.main_text(page) == STORY
    assert html_text.main_text(f"<aside><article><p>{MORE}</p></article></aside><main><p>{STORY}</p></main>") == STORY


def test_left_out_end_tags():
    assert html_text.main_text(f"<article><p class=ad>Buy now<p>{STORY}<p>{MORE}</article>") == f"{STORY}\n{MORE}"
    assert html_text.main_text(f"<article><ul><li class=promo>Buy now<li>{STORY}<li>{MORE}</ul></article>") == f"{STORY}\n{MORE}"


def test_words_and_links_decide_inside_sections():
    # Links that no tag or name marks as a menu are the sources of an article, and a menu outside one.
    links = "".join(f"<li><a href=/{i}>Other story {i}</a></li>" for i in range(5))
    names = "\n".join(f"Other story {i}" for i in range(5))
    assert html_text.main_text(f"<article><p>{STORY}</p><p>{MORE}</p><ul>{links}</ul></article>") == f"{STORY}\n{MORE}\n{names}"
    assert html_text.main_text(f"<article><p>{STORY}</p><p>{MORE}</p></article><ul>{links}</ul>") == f"{STORY}\n{MORE}"
    long = f"{STORY} {MORE} {STORY}"
    assert html_text.main_text(f"<div class=widget><p>{long}</p><p>{long}</p><p>Share this</p></div>") == f"{long}\n{long}"


LONG = "<p>" + "word " * 40 + "</p>"
MENU = "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul>"


@pytest.mark.parametrize("html, kept", [
    (f"<a name=top>{LONG}{LONG}", 2),
    (f"<a name=top><article>{LONG}{LONG}</article>", 2),
    (f"<a href=x>Top{LONG}{LONG}", 2),
    (f"<form id=page>{MENU}<div><h1>The big news today</h1>{LONG}{LONG}</div></form>", 3),
    (f"<form id=page>{MENU}<article><h1>Headline</h1>{LONG}</article></form>", 2),
    (f"{LONG}{LONG}<form><p>Your name and a comment</p></form>", 2),
    (f"{MENU}<h1>Headline of the story</h1>{LONG}<p>Why?</p>{LONG}<figure><figcaption>A picture of it</figcaption></figure>{LONG}{MENU}", 6),
    (f"<article>{LONG}<ul><li><a href=a>Source one</a><li><a href=b>Source two</a><li><a href=c>Three</a></ul></article>", 4),
])
def test_articles_on_common_layouts(html, kept):
    """Pages made up for the test: open anchors, page-wide forms, headlines, captions, short paragraphs and sources."""
    found = html_text.main_text(f"<body>{html}</body>").split("\n")
    assert len(found) == kept and "Home" not in found and "Top" not in found
