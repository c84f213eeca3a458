"""The main text of web pages by block rules in two passes.

A page is read as a row of text blocks.  The first pass decides what it can
block by block: text in elements made for other things (menus, footers, forms,
adverts, reader comments) and text that is mostly links goes; blocks long enough
and with the stop words of running text stay.  Headings and short blocks are
left open.  The second pass gives them the label of the nearest decided
neighbour: the one they share the innermost element with, then the one with the
fewest blocks between.  An ``article`` or ``main`` element itself speaks for the
open blocks in it that have no decided neighbour there, so short articles stay
whole.

Defined results: a NULL or empty page, and one without text, gives an empty
text; repeated rows are read each on their own; an empty table gives an empty
result.  Broken markup is read as far as it goes: unclosed elements end with
the element around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.llm.common import load, text_or_empty

#: Frequent words of running text.
STOP_WORDS = frozenset(
    # English
    "the of and to a in is it that for was on are as with his they at be this have from or had by not but what all were we"
    # German
    " der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei"
    # French
    " de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec son aux ou cette"
    # Spanish
    " el y los se las por con una su para al lo como más o pero sus le ha me si sin sobre este ya entre cuando todo esta ser".split()
)

#: Elements whose text is never shown as text of the page.
UNSHOWN = frozenset("title script style noscript template iframe object svg math canvas audio video select textarea button datalist".split())
#: Elements made for other things than the main text.
ASIDE = frozenset("nav footer aside form dialog menu".split())
#: Names in ``class``, ``id`` and ``role`` that say the same of any element.
ASIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar complementary footer contentinfo cookie cookies consent gdpr notice notification alert popup modal overlay newsletter "
    "subscribe signup login share sharing social comment comments commentlist disqus respond reply replies related recommended "
    "widget copyright disclaimer pagination pager toolbar search skip".split()
)
#: The same, but only outside an article: there they hold its headline.
HEADER_NAMES = frozenset("header banner masthead".split())
#: Words that turn such a name into a remark on the layout, as in "with-sidebar".
LAYOUT_NAMES = frozenset("with without has no is".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var".split()
)
#: Elements that the start of any block ends.
ENDED_BY_BLOCKS = HEADINGS | {"p"}

MAX_LINK_SHARE = 0.4
#: Words from which a block is long enough to be judged by itself.
MIN_WORDS = 10
MIN_STOP_SHARE = 0.12

#: More than the depth of any element.
DEEPEST = 1 << 62

WORD = re.compile(r"[^\W\d_]+")
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    link_chars: int
    heading: bool
    aside: bool
    article: int
    """Depth of the article or main element around the block; 0 without one."""
    shared: int
    """Depth of the innermost element that also holds the block before."""


@dataclass
class Element:
    tag: str
    hidden: bool
    aside: bool
    article: int


class BlockReader(HTMLParser):
    """Cuts a page into text blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element("", False, False, 0)]
        self.tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.shared = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            at = self.open[-1]
            heading = any(self.tags[tag] for tag in HEADINGS)
            self.blocks.append(Block(text, self.link_chars, heading, at.aside, at.article, self.shared))
            self.shared = len(self.open)
        self.pieces, self.link_chars = [], 0

    def close_to(self, size: int) -> None:
        for element in self.open[size:]:
            self.tags[element.tag] -= 1
        del self.open[size:]
        self.shared = min(self.shared, size)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.pieces.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            if any(self.tags[t] for t in ENDED_BY_BLOCKS):
                at = len(self.open) - 1
                while self.open[at].tag in INLINE:
                    at -= 1
                if self.open[at].tag in ENDED_BY_BLOCKS:
                    self.close_to(at)
        around, given = self.open[-1], dict(attrs)
        article, aside = around.article, around.aside
        if tag in ("article", "main") or given.get("role") == "main":
            article = len(self.open) + 1
            aside = aside and tag == "article"
        elif tag not in ("html", "body"):
            aside = aside or tag in ASIDE or (tag == "header" and not article) or self.named_aside(given, article > 0)
        hidden = around.hidden or tag in UNSHOWN or "hidden" in given or given.get("aria-hidden") == "true"
        self.open.append(Element(tag, hidden, aside, article))
        self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # In HTML the slash means nothing: only void elements have no end tag.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.tags[tag]:
            return
        at = len(self.open) - 1
        while self.open[at].tag != tag:
            if tag in INLINE and self.open[at].tag not in INLINE:
                return
            at -= 1
        if tag not in INLINE:
            self.end_block()
        self.close_to(at)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.pieces.append(data)
            if self.tags["a"]:
                self.link_chars += len("".join(data.split()))

    @staticmethod
    def named_aside(given: dict[str, str | None], in_article: bool) -> bool:
        wanted = ASIDE_NAMES if in_article else ASIDE_NAMES | HEADER_NAMES
        for name in " ".join(given.get(key) or "" for key in ("class", "id", "role")).split():
            parts = {part.lower() for part in NAME.findall(name)}
            if parts & wanted and not parts & LAYOUT_NAMES:
                return True
        return False


def first_pass(blocks: list[Block]) -> list[bool | None]:
    """True for main text, False for the rest, None for blocks left open."""
    words = [WORD.findall(block.text.lower()) for block in blocks]
    stops = [sum(map(STOP_WORDS.__contains__, some)) for some in words]
    # A page in a language without listed stop words is judged by length and links.
    long = [i for i, b in enumerate(blocks) if not b.aside and len(words[i]) >= MIN_WORDS]
    known = sum(stops[i] for i in long) >= MIN_STOP_SHARE / 4 * sum(len(words[i]) for i in long)

    def judge(block: Block, n_words: int, n_stops: int) -> bool | None:
        if block.aside:
            return False
        if block.heading:
            return None
        if block.link_chars > MAX_LINK_SHARE * len(block.text):
            return False
        if n_words < MIN_WORDS:
            return None
        if not known or n_stops >= MIN_STOP_SHARE * n_words:
            return True
        return None if block.article else False

    return [judge(*x) for x in zip(blocks, map(len, words), stops, strict=True)]


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Labels of all blocks, open ones from their nearest decided neighbours."""

    def seen_from(order: range, step: int) -> list[tuple[int, int, bool]]:
        """For each block the last decided one before it in ``order``: depth of
        the innermost common element, blocks between (negative), label."""
        out = [(0, 0, True)] * len(blocks)
        nearest = (0, 0, True)
        for i in order:
            depth, between, label = nearest
            border = i if step > 0 else i + 1
            if border < len(blocks):
                depth = min(depth, blocks[border].shared)
            nearest = out[i] = (depth, between - 1, label)
            # An advert inside an article says nothing about the text beside it.
            if labels[i] is not None and not (blocks[i].aside and blocks[i].article):
                nearest = (DEEPEST, 0, labels[i])
        return out

    before = seen_from(range(len(blocks)), 1)
    after = seen_from(range(len(blocks) - 1, -1, -1), -1)
    article = [(block.article, -len(blocks) - 1, True) for block in blocks]
    return [
        label if label is not None else max(found)[2]
        for label, *found in zip(labels, before, after, article, strict=True)
    ]


def main_text(html: str) -> str:
    """Main text of one page, its blocks joined by one space."""
    reader = BlockReader()
    reader.feed(html)
    # What is left waits for its end; a comment without one hides the rest.
    if not reader.rawdata.startswith("<!--"):
        reader.close()
    reader.end_block()
    kept = second_pass(reader.blocks, first_pass(reader.blocks))
    return " ".join(block.text for block, keep in zip(reader.blocks, kept, strict=True) if keep)


def extract_main_text(html: str | Column) -> Column:
    """Column of main texts for a column of pages."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(text_or_empty(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
