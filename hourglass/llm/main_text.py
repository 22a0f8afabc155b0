"""The main text of web pages by two passes of rules over text blocks.

A page is cut into blocks at block-level tags.  The first pass decides each block by
its place, link density, length and share of stop words (after Kohlschütter et al.,
2010, and Pomikálek, 2011).  Short blocks say too little by themselves: the second
pass gives them the label of the nearest decided block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from has have he her his i in is it its not of on or she that the their they
    this to was we were which will with you
    aber als am auch auf aus bei das dem den der des die ein eine einen einer es für hat ich im ist mit nach nicht
    noch nur sich sie sind so um und von vor war wie wird zu zum zur
    au aux avec ce cette dans de du elle en est et il je la le les leur mais ne nous ou par pas plus pour qu que qui
    sa se ses son sont sur un une vous
    al como con cuando del desde donde el ella era es esta este fue ha las lo los más muy no para pero por porque
    se si sin sobre su sus también una y ya
    alla anche che ci come da dal della di gli ha il lei lui ma nel nella o per più sono tra uno
    ao com da das do dos ela ele em foi mas na nas nos os ou pela pelo são seu sua um uma
    aan bij dat de deze dit door een en er het hij ik met naar niet ook op te uit van voor wat werd wordt zijn
    """.split()
)
#: Elements whose content is never text of the page.
UNSEEN = frozenset("head script style noscript template svg math iframe object select option button textarea canvas".split())
#: Elements around a page's content rather than in it.
SURROUNDING = frozenset("nav footer aside form dialog menu".split())
#: Words in ``class``, ``id`` and ``role`` values that mark such surroundings.
SURROUNDING_NAMES = frozenset(
    """
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer login masthead menu nav navbar navigation newsletter notice notices notification pagination
    popup promo promoted recommended related replies reply respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget
    """.split()
)
BLOCKS = frozenset(
    """
    address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul
    """.split()
)
#: Elements without content, and elements that nesting is followed for.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NESTED = (BLOCKS | UNSEEN | {"span", "a", "td", "th"}) - {"p", "li", "dd", "dt", "hr", "option"} - VOID

LINK_DENSITY = 0.5
LONG = 20  # words from which a block is judged by itself
STOP_SHARE = 0.15
LISTED_SHARE = 0.05  # a page with a smaller share of stop words is in a language without a list
WORD_LENGTH = 15  # characters counted as a word where text isn't spaced
MARKED_SHARE = 0.2  # of the page's long text; a marked article with less isn't what the page is about

_NAME = re.compile("[a-z0-9]+")


class _Blocks(HTMLParser):
    """Collects ``[text, linked characters, main, surrounding]`` for every block."""

    def __init__(self, names: bool = True):
        super().__init__(convert_charrefs=True)
        self.names = names  # whether class names and forms mark surroundings
        self.blocks: list[tuple[str, int, bool, bool]] = []
        self.open: list[tuple[str, str]] = []  # element and its kind: unseen, surrounding, main, link or nothing
        self.kinds = dict.fromkeys(("unseen", "surrounding", "main", "link"), 0)
        self.parts: list[str] = []
        self.linked = 0
        self.apart = False  # whether the block's own element, one that isn't nested, marks it as surrounding

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, self.kinds["main"] > 0, self.apart or self.kinds["surrounding"] > 0))
        self.parts, self.linked, self.apart = [], 0, False

    def kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in UNSEEN:
            return "unseen"
        if tag == "a":
            return "link"
        if tag in SURROUNDING and (self.names or tag != "form") or tag == "header" and not self.kinds["main"]:
            return "surrounding"
        if tag in ("article", "main"):
            return "main"
        if tag not in ("html", "body"):
            for name, value in attrs:
                if self.names and name in ("class", "id", "role") and not SURROUNDING_NAMES.isdisjoint(_NAME.findall((value or "").lower())):
                    return "surrounding"
                if name == "hidden" or name == "aria-hidden" and value == "true":
                    return "unseen"
                if name == "role" and value == "main" or name == "itemprop" and value == "articleBody":
                    return "main"
        return ""

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in BLOCKS - NESTED:
            self.apart = self.kind(tag, attrs) in ("surrounding", "unseen")
        if tag in NESTED:
            kind = self.kind(tag, attrs)
            self.open.append((tag, kind))
            if kind:
                self.kinds[kind] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if tag in NESTED and any(name == tag for name, _ in self.open):
            name = None
            while name != tag:  # elements left open inside end here, too
                name, kind = self.open.pop()
                if kind:
                    self.kinds[kind] -= 1

    def handle_data(self, data):
        if not self.kinds["unseen"]:
            self.parts.append(data)
            if self.kinds["link"]:
                self.linked += len(data)


def _length(text: str) -> int:
    """Words of a block; text without spaces between words counts by its characters."""
    return max(text.count(" ") + 1, 0 if text.isascii() else len(text) // WORD_LENGTH)


def _stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(word in STOP_WORDS for word in words) / len(words)


def _decided(text: str, linked: int, main: bool, surrounding: bool, listed: bool) -> bool | None:
    """Whether a block is content, or None if it is too short to tell."""
    if surrounding or linked > LINK_DENSITY * len(text):
        return False
    if _length(text) < LONG:
        return None
    return main or not listed or _stop_share(text) >= STOP_SHARE


def extract_text(html: str) -> str:
    """The blocks of a page's main text, one to a line.

    Class names and forms that enclose everything else say nothing about it: where
    nothing is left, long text inside them counts after all.
    """
    return _content(_blocks(html, True), True) or _content(_blocks(html, False), False)


def _blocks(html: str, names: bool) -> list[tuple[str, int, bool, bool]]:
    parser = _Blocks(names)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _content(blocks: list[tuple[str, int, bool, bool]], short: bool) -> str:
    """The content among a page's blocks; pages of short blocks alone have some only if ``short`` is set."""
    free = " ".join(text for text, _, _, surrounding in blocks if not surrounding)
    listed = bool(free) and _stop_share(free) >= LISTED_SHARE
    labels = [_decided(*block, listed) for block in blocks]

    # Where a page marks its article, everything else is decided.
    inside = sum(len(text) for text, _, main, surrounding in blocks if main and not surrounding)
    outside = sum(len(block[0]) for block, label in zip(blocks, labels) if label and not block[2])
    if inside and inside >= MARKED_SHARE * (inside + outside):
        labels = [label if block[2] else False for block, label in zip(blocks, labels)]
    elif inside:
        blocks = [(text, linked, False, surrounding) for text, linked, _, surrounding in blocks]
        labels = [_decided(*block, listed) for block in blocks]
    if True not in labels:  # nothing tells the short blocks apart
        return "\n".join(block[0] for block, label in zip(blocks, labels) if label is None and short)

    # The nearest decided block on either side, within the article if there is one; content wins a tie.
    before, after = _nearest(labels, blocks), _nearest(labels[::-1], blocks[::-1])[::-1]
    kept = []
    for (text, _, main, _), label, (back, past), (ahead, future) in zip(blocks, labels, before, after):
        if label is None:
            if back == ahead:
                label = bool(past or future) if past is not None or future is not None else main
            else:
                label = past if back < ahead else future
        if label:
            kept.append(text)
    return "\n".join(kept)


def _nearest(labels: list[bool | None], blocks: list[tuple]) -> list[tuple[float, bool | None]]:
    """Distance and label of the last decided block before each block in the same part of the page."""
    out, distance, last, part = [], float("inf"), None, None
    for label, block in zip(labels, blocks):
        if block[2] != part:
            distance, last, part = float("inf"), None, block[2]
        distance += 1
        out.append((distance, last))
        if label is not None:
            distance, last = 0, label
    return out


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract_text(html.as_py() or "") for html in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])


def main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(id, text)``: the main text of every page, its blocks joined by line breaks.

    Character references are decoded, and white space inside a block becomes one
    space.  One row comes back per input row; a null or empty page, or one without
    main text, has the empty text.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_extract, f"id {id_type}, text string").withColumnRenamed("id", id_col)
