"""Main text of web pages: flat text blocks, classified by a decision tree.

A page is read as a flat sequence of text blocks.  A block is described by its
number of words and link density, those of its neighbours, and the kind of
section around it.  A tree grown from the small labelled table below decides which
blocks belong to the article.
"""

from __future__ import annotations

import re
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.decision_tree import Node, fit, predict

# Blocks as they occur on common page layouts, typed by hand for training.  section: 1 in an article or main
# section, where lists of links are sources, -2 in a menu, header, footer, aside, form, comment or advert section, -1 where only a class or id such as
# "sidebar" or "notice" hints at one, 0 elsewhere.
LABELLED_BLOCKS = """
main section words links  before_words before_links  after_words after_links
1  1   8 0.0    0 0.0   60 0.0
1  1  60 0.0    8 0.0   45 0.1
1  1   1 0.0   60 0.0   30 0.0
1  1   2 0.0    9 0.0    0 0.0
1  1  12 1.0   40 0.0   35 0.0
1  1   3 1.0   50 0.0   40 0.0
1  1  90 0.2    0 0.0    0 0.0
1  1   5 0.0   12 0.0   12 1.0
1  1  30 0.0    3 1.0   25 0.0
1  1  92 0.0   70 0.0   98 0.0
1  1  26 0.0   98 0.0    8 0.0
1  1  40 0.0  110 0.0    2 0.0
1  1  23 0.0   75 0.0   23 0.0
1  1 160 0.0   90 0.0   20 0.0
1  1  25 0.0  150 0.0    1 0.0
1  1   5 0.0  120 0.0   80 0.0
1  1   3 0.0    4 0.0    5 0.0
1  1  10 0.0    6 0.0    9 0.0
1  1   3 1.0   50 0.0    4 1.0
1  1   4 1.0    3 1.0    5 1.0
1  1   8 1.0    7 1.0    9 1.0
1  1   2 1.0    2 1.0    2 1.0
1  1   5 1.0    3 0.0    6 1.0
0 -2   1 1.0    0 0.0    1 1.0
0 -2   2 1.0    1 1.0    2 1.0
0 -2   9 0.0    1 1.0   10 0.0
0 -2  70 0.0   50 0.0   40 0.0
0 -2  25 0.0   80 0.0    0 0.0
0 -2  90 0.0   60 0.0   70 0.0
0 -2  14 0.0   60 0.0   14 0.0
0 -2  40 0.1   40 0.1   40 0.1
0 -2   6 0.0    0 0.0   45 0.0
0 -2  55 0.0    8 0.0   60 0.0
0 -1   4 0.5   30 0.0    0 0.0
0 -1   9 0.0    2 1.0   60 0.0
0 -1  12 0.2    1 1.0   90 0.0
0 -1   2 0.0    2 1.0   35 0.1
0 -1  14 0.0   60 0.0   14 0.0
0 -1  25 0.0    3 1.0    8 0.0
0 -1  30 0.9   40 0.0   25 0.9
0 -1  24 0.0   70 0.0    3 0.0
0 -1  60 0.0    3 0.0    4 1.0
0 -1  50 0.0    2 1.0    2 1.0
0 -1  70 0.1    0 0.0    7 0.0
1 -1  60 0.0   45 0.0   70 0.0
1 -1  48 0.0    9 0.0   55 0.0
1 -1  58 0.0   60 0.0    2 0.0
1 -1  50 0.0   48 0.0    0 0.0
1 -1  75 0.0   70 0.0    3 0.0
1 -1  58 0.0    0 0.0   60 0.0
1 -1  70 0.0    2 0.0   55 0.0
1 -1  80 0.1   60 0.0    5 0.0
1 -1  55 0.0    4 1.0   50 0.0
1  0  55 0.0    7 0.0   48 0.0
1  0  30 0.1   45 0.0   62 0.0
1  0   6 0.0    2 1.0   70 0.0
1  0  18 0.0   40 0.0   33 0.0
1  0   4 0.0   35 0.0   41 0.0
1  0  80 0.0    0 0.0    0 0.0
1  0  25 0.0   60 0.0    3 1.0
1  0  45 0.3   30 0.0   20 0.0
1  0  22 0.0    5 0.0   28 0.0
1  0  16 0.0   12 0.0   13 0.0
1  0  20 0.0    1 1.0   18 0.0
1  0  19 0.0   20 0.0    1 1.0
1  0  60 0.0  120 0.0   70 0.0
1  0  35 0.0   90 0.0    0 0.0
1  0   1 0.0   45 0.0   50 0.0
1  0   2 0.0   60 0.0   30 0.0
1  0   1 0.0   25 0.0   28 0.0
1  0   3 0.0   30 0.0   90 0.0
1  0   9 0.0    3 1.0   45 0.0
1  0   5 0.0    1 1.0   30 0.0
1  0   8 0.0    0 0.0   35 0.0
0  0   2 1.0    0 0.0    2 1.0
0  0   1 1.0    3 1.0    8 0.0
0  0   4 1.0    2 1.0   55 0.0
0  0   3 0.0    2 1.0    3 1.0
0  0   5 0.0   40 0.0    0 0.0
0  0   7 0.6   30 0.0    2 1.0
0  0  15 0.9   12 0.9   14 0.9
0  0   6 0.0    4 1.0    5 0.0
0  0  30 0.8   40 0.0   25 0.8
0  0   8 0.3   50 0.0    0 0.0
0  0   2 0.0    3 0.0    2 0.0
"""

MAIN = {"article", "main"}
ASIDE = {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu"}
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|menu|nav|navbar|navigation|breadcrumbs?|sidebar|"
    r"footer|header|masthead|cookies?|consent|notice|newsletter|subscribe|popup|modal|comments?|disqus|replies|"
    r"related|recommended|share|sharing|social|widget|toolbar)(?:$|[\s_-])", re.I,
)
# Of these, sections of comments, teasers, adverts and requests, which may hold articles of their own.
OTHERS_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|comments?|disqus|replies|related|recommended|"
    r"cookies?|consent|newsletter|subscribe|popup|modal)(?:$|[\s_-])", re.I,
)
UNSEEN = {"script", "style", "head", "title", "noscript", "template", "iframe", "svg", "select", "button", "textarea", "object"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Start tags that end an open paragraph.
BLOCKS = {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "dd", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main",
    "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul",
}
TABLE_PARTS = {"caption", "thead", "tbody", "tfoot"}
# Elements whose end tag may be left out: by start tag, those that it ends, and those that it does not look beyond.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl", "table"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(TABLE_PARTS, (TABLE_PARTS, {"table"})),
}
PARAGRAPH_BOUNDS = (BLOCKS - {"p"}) | TABLE_PARTS | {"td", "th", "button", "object", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Kinds of section while a page is read, besides 0 and 1: named by class or id, by tag or role, one that may hold articles
# of its own, an article in such a one, and a form, which may go around the whole page.
NAMED, ASIDE_TAG, OTHERS, LIFTED, FORM = -1, -2, -3, -4, -5


class _Blocks(HTMLParser):
    """Collects (text, letters in links, letters, section) for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._found: list[tuple[str, dict[int, int], int]] = []
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._parts: list[str] = []
        # Letters of the current block by the number of their link; the number of the open link, and those with an end tag.
        self._linked: dict[int, int] = {}
        self._links, self._link, self._ended = 0, 0, set()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self._found.append((text, self._linked, self._open[-1][1]))
        self._parts, self._linked = [], {}

    @property
    def blocks(self) -> list[tuple[str, int, int, int]]:
        """A link without an end tag reaches no farther than its first block."""
        known, out = set(self._ended), []
        for text, linked, section in self._found:
            letters = sum(n for link, n in linked.items() if link in self._ended or link not in known)
            known |= linked.keys()
            out.append((text, letters, sum(map(len, text.split())), section))
        return out

    def _end_implied(self, ended: set[str], bounds: set[str]) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in ended:
                del self._open[i:]
            elif self._open[i][0] not in bounds:
                continue
            break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            # An anchor without an address is no link.
            self._links += 1
            self._link = self._links if dict(attrs).get("href") is not None else 0
        if tag == "br":
            self._parts.append(" ")
        if tag in INLINE:
            return
        self._end_block()
        if tag in BLOCKS:
            self._end_implied({"p"}, PARAGRAPH_BOUNDS)
        if tag in IMPLIED_ENDS:
            self._end_implied(*IMPLIED_ENDS[tag])
        if tag in VOID:
            return
        if tag == "body":
            # A page may leave its head open.
            self._open = self._open[:1]
        names = dict(attrs)
        _, section, unseen = self._open[-1]
        name = f"{names.get('class') or ''} {names.get('id') or ''}"
        named = tag not in ("html", "body") and ASIDE_NAME.search(name)
        if tag in MAIN or names.get("role") == "main":
            # A class or id around an article says less than the article; one that names comments or teasers
            # counts unless the page has no other article.
            if section in (OTHERS, LIFTED) or (section == NAMED and named and OTHERS_NAME.search(name)):
                section = LIFTED
            elif section != ASIDE_TAG:
                section = 1
        elif tag == "form" and section == 0:
            section = FORM
        elif (tag in ASIDE and not (tag == "header" and section in (1, LIFTED))) or names.get("role") in ASIDE_ROLES:
            section = ASIDE_TAG
        elif named and section != ASIDE_TAG:
            section = OTHERS if section in (OTHERS, LIFTED) or OTHERS_NAME.search(name) else NAMED
        self._open.append((tag, section, unseen or tag in UNSEEN))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._ended.add(self._link)
            self._link = 0
        if tag in INLINE:
            return
        self._end_block()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            if self._link:
                self._linked[self._link] = self._linked.get(self._link, 0) + sum(map(len, data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()


def page_blocks(html: str | None) -> list[tuple[str, int, int, int]]:
    """The text blocks of a page in order, with white space inside a block reduced to single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = parser.blocks
    lifted = ASIDE_TAG if any(b[3] == 1 for b in blocks) else 1
    # A form with most of the text is the frame of a page, not a part of it.
    in_forms = sum(b[2] for b in blocks if b[3] == FORM)
    settled = {OTHERS: ASIDE_TAG, LIFTED: lifted, FORM: 0 if 2 * in_forms > sum(b[2] for b in blocks) else ASIDE_TAG}
    return [(*b[:3], settled.get(b[3], b[3])) for b in blocks]


@cache
def block_tree() -> Node:
    """The tree grown from LABELLED_BLOCKS."""
    table = np.array([list(map(float, x.split())) for x in LABELLED_BLOCKS.strip().splitlines()[1:]])
    return fit(table[:, 1:], table[:, 0] > 0)


def main_text(html: str | None) -> str:
    """The blocks of the article, joined by line breaks; empty if there are none."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    words = np.array([0, *(b[0].count(" ") + 1 for b in blocks), 0], dtype=float)
    links = np.array([0, *(b[1] / max(1, b[2]) for b in blocks), 0])
    own = slice(1, -1)
    features = np.stack([
        np.array([b[3] for b in blocks], dtype=float), words[own], links[own], words[:-2], links[:-2], words[2:], links[2:],
    ], axis=1)
    return "\n".join(b[0] for b, kept in zip(blocks, predict(block_tree(), features)) if kept)


def _texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Null or empty html gives an empty text.  Nulls in other columns and repeated
    rows come back as they are; columns not named here are ignored.
    """
    text = F.pandas_udf(_texts, "string")("html")
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
