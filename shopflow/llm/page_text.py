"""The main text of web pages.

A page is read once, as flat blocks of text split at every tag that starts a new line. A block
is described by its words, the share of them inside links, the same two figures of the blocks
before and after it, the kind of its tag, what encloses it, and whether it reads like a notice.
A decision tree, trained on the small table below, tells article text from the rest.

Forms and elements named like furniture may also enclose the article itself, as pages in one
form or in a ``content-sidebar-wrap`` do. Such wrappers are told by what they hold, and then
don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Tags within a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("script style noscript template head title iframe object svg select textarea button "
                   "canvas audio video".split())
HEAD_TAGS = frozenset("base basefont bgsound link meta title style script noscript noframes template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags that hold running text. Their end tags may be left out: the next tag of a block ends them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = frozenset("p blockquote pre dd dt td th figcaption caption".split())
ENDED_BY_SAME = frozenset("li dd dt tr td th option".split())
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog".split())
ARTICLE_TAGS = frozenset("article main".split())
FURNITURE_NAMES = re.compile(
    r"(^|[\s_-])(ad|ads\w*|ad(box|slot|unit|space|banner|wrap\w*|container)|advert\w*|banner|breadcrumbs?|comments?|cookies?|"
    r"consent|disqus|footer|login|masthead|menu|nav\w*|newsletter|notice|pager|pagination|popup|promo\w*|related|replies|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)([\s_-]|$)", re.IGNORECASE)
HEADER_NAMES = re.compile(r"(^|[\s_-])header([\s_-]|$)", re.IGNORECASE)
ARTICLE_NAMES = re.compile(r"(^|[\s_-])(article|content|entry|post|story)([\s_-]|$)", re.IGNORECASE)
CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")
UNSEEN = re.compile(r"(display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
# What copyright lines, cookie notices and calls to sign up say.
NOTICES = re.compile(
    r"\u00a9|\(c\) ?\d{4}|\bcopyright\b|\ball rights reserved\b|\b(uses?|accept|our) cookies\b|\bcookie policy\b|\bprivacy policy\b|"
    r"\bterms of (use|service)\b|\bsubscribe to\b|\bsign up\b|\bour newsletter\b|\badvertisement\b|\bsponsored\b", re.IGNORECASE)
NOTICE_WORDS = 40

# What encloses a block: nothing telling, an element named like an article, an article, or furniture.
OTHER, NAMED, ARTICLE, FURNITURE = range(4)
PLAIN, ITEM, TEXT, HEADING = range(4)
COLUMNS = ("enclosed", "kind", "notice", "words", "links", "words_before", "links_before", "words_after", "links_after")
ANY = tuple(range(4))
WORDS = (1, 2, 3, 4, 5, 6, 8, 10, 13, 17, 25, 40, 60, 100)
FEW, LINE, LONG = WORDS[:2], WORDS[2:7], WORDS[7:]
LOOSE, LINKED = (0.0, 0.1, 0.3, 0.45), (0.6, 0.8, 1.0)
BOTH = LOOSE + LINKED
# Labelled kinds of blocks: what encloses them, their tag, whether they are notices, words,
# links, the links of the blocks before and after, and whether they are article text.
LABELLED = (
    # inside an article everything is, and inside furniture nothing
    ((ARTICLE,), ANY, (0, 1), WORDS, BOTH, BOTH, BOTH, 1), ((FURNITURE,), ANY, (0, 1), WORDS, BOTH, BOTH, BOTH, 0),
    # elsewhere, notices, links and lists of them are not
    ((OTHER, NAMED), ANY, (1,), WORDS, BOTH, BOTH, BOTH, 0),
    ((OTHER, NAMED), (PLAIN, ITEM, TEXT), (0,), WORDS, LINKED, BOTH, BOTH, 0),
    # paragraphs are, however short
    ((OTHER, NAMED), (TEXT,), (0,), WORDS, LOOSE, BOTH, BOTH, 1),
    # headings are where text follows, linked or not, but those of link lists are not
    ((OTHER, NAMED), (HEADING,), (0,), WORDS, BOTH, BOTH, LOOSE, 1),
    ((OTHER, NAMED), (HEADING,), (0,), WORDS, BOTH, BOTH, LINKED, 0),
    # list items are, but for a menu's entry without a link
    ((OTHER, NAMED), (ITEM,), (0,), WORDS, LOOSE, BOTH, LOOSE, 1), ((OTHER, NAMED), (ITEM,), (0,), LONG, LOOSE, BOTH, BOTH, 1),
    ((OTHER, NAMED), (ITEM,), (0,), FEW, LOOSE, LINKED, LINKED, 0),
    # text in other tags is if it fills a line or stands among such lines; labels are not
    ((OTHER, NAMED), (PLAIN,), (0,), LONG, LOOSE, BOTH, BOTH, 1), ((OTHER, NAMED), (PLAIN,), (0,), LINE, LOOSE, LOOSE, LOOSE, 1),
    ((OTHER, NAMED), (PLAIN,), (0,), LINE, LOOSE, LINKED, LINKED, 0), ((OTHER, NAMED), (PLAIN,), (0,), FEW, LOOSE, BOTH, BOTH, 0),
)
EXAMPLES = 400  # drawn of each labelled kind


class Block(NamedTuple):
    text: str
    kind: int
    notice: bool
    words: int
    links: float
    mark: int  # the innermost telling element around it


class Mark(NamedTuple):
    """An element that tells what it encloses: ``kind`` is one of the values above. A header
    inside an article belongs to it. A ``wrapper`` may turn out to enclose the article."""
    outer: int
    kind: int
    header: bool = False
    wrapper: bool = False


class Open(NamedTuple):
    tag: str
    mark: int
    hidden: bool
    links: int
    blocks: int  # tags of blocks open, this one included


def kind_of(tag: str) -> int:
    return HEADING if tag in HEADING_TAGS else TEXT if tag in TEXT_TAGS else ITEM if tag == "li" else PLAIN


class BlockReader(HTMLParser):
    """Collects a page's flat text ``blocks`` and its telling elements, ``marks``, in time
    that grows with the page's length, however its tags are nested or broken."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.marks = [Mark(0, OTHER)]
        self.held: dict[int, set[str]] = {}  # the tags of main parts right inside each mark
        self.open = [Open("", 0, False, 0, 0)]
        self.places: dict[str, list[int]] = {}  # where each tag is open
        self.parts: list[str] = []
        self.linked = 0
        self.kind = PLAIN

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            text = " ".join(words)
            notice = len(words) <= NOTICE_WORDS and NOTICES.search(text) is not None
            self.blocks.append(Block(text, self.kind, notice, len(words), min(1.0, self.linked / len(words)), self.open[-1].mark))
        self.parts, self.linked = [], 0

    def close_from(self, place: int) -> None:
        for tag, *_ in self.open[place:]:
            self.places[tag].pop()
        del self.open[place:]

    def end_open(self, tag: str) -> None:
        """End the innermost element of a block if it is a ``tag``, with the lines open in it."""
        places = self.places.get(tag)
        if places and self.open[places[-1]].blocks == self.open[-1].blocks:
            self.close_from(places[-1])

    def mark_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> Mark | None:
        outer = self.open[-1].mark
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        names = CAPITAL.sub("-", names)  # siteFooter and site-footer say the same
        if tag in FURNITURE_TAGS:
            return Mark(outer, FURNITURE, wrapper=tag == "form")
        if tag == "header":
            return Mark(outer, FURNITURE, header=True)
        if tag in ("html", "body", *ARTICLE_TAGS) or not names:
            return Mark(outer, ARTICLE) if tag in ARTICLE_TAGS else None
        if FURNITURE_NAMES.search(names):
            return Mark(outer, FURNITURE, wrapper=True)
        if HEADER_NAMES.search(names):
            return Mark(outer, FURNITURE, header=True, wrapper=True)
        return Mark(outer, NAMED) if ARTICLE_NAMES.search(names) else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1].tag == "head" and tag not in HEAD_TAGS:
            self.handle_endtag("head")  # its end tag may be left out
        if tag not in INLINE:
            self.end_block()
            if tag not in VOID:
                self.end_open("p")
                if tag in ENDED_BY_SAME:
                    self.end_open(tag)
                self.kind = kind_of(tag)
        if tag in VOID:
            return
        mark, found = self.open[-1].mark, self.mark_of(tag, attrs)
        if tag in ("main", "article", "h1"):
            self.held.setdefault(mark, set()).add(tag)
        if found:
            if tag in INLINE:
                self.end_block()
            mark = len(self.marks)
            self.marks.append(found)
        unseen = tag in HIDDEN or any(name == "hidden" or name == "style" and UNSEEN.search(value or "") for name, value in attrs)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(Open(tag, mark, self.open[-1].hidden or unseen, self.open[-1].links + (tag == "a"),
                              self.open[-1].blocks + (tag not in INLINE)))

    def handle_endtag(self, tag: str) -> None:
        place = self.places[tag][-1] if self.places.get(tag) else 0
        if tag in INLINE and (not place or self.open[place].blocks != self.open[-1].blocks):
            return  # a line's tag doesn't close the blocks that began inside it
        if tag not in INLINE or place and self.open[place - 1].mark != self.open[-1].mark:
            self.end_block()
        if place:
            self.close_from(place)
        if tag not in INLINE:
            self.kind = kind_of(self.open[-1].tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.handle_endtag("head")
        if not self.open[-1].hidden:
            self.parts.append(data)
            if self.open[-1].links:
                self.linked += len(data.split())


def enclosures(reader: BlockReader) -> list[int]:
    """What the inside of each mark counts as.

    A wrapper doesn't count as furniture if it holds a main element, or most of the page's
    plain words and a main heading, or an article or most plain words while there is hardly
    any text outside of all furniture.
    """
    marks = reader.marks
    words, held = [0] * len(marks), [set(reader.held.get(i, ())) for i in range(len(marks))]
    for block in reader.blocks:
        words[block.mark] += round(block.words * (1 - block.links))
    # Words inside each mark that no furniture in it holds, and whether an article has some.
    free, has_article = list(words), [mark.kind == ARTICLE and n > 0 for mark, n in zip(marks, words, strict=True)]
    for i in range(len(marks) - 1, 0, -1):
        outer = marks[i].outer
        words[outer] += words[i]
        held[outer] |= held[i]
        if marks[i].kind != FURNITURE:
            free[outer] += free[i]
            has_article[outer] |= has_article[i]

    outside, article_outside, state = free[0], has_article[0], [OTHER] * len(marks)
    for i, mark in enumerate(marks[1:], 1):
        outer = state[mark.outer]
        state[i] = max(mark.kind, outer)
        if mark.kind != FURNITURE or outer == FURNITURE:
            continue
        most, alone = 2 * words[i] > words[0], not article_outside and 10 * outside < words[i]
        if mark.header and outer in (NAMED, ARTICLE) or mark.wrapper and (
                "main" in held[i] or most and "h1" in held[i] or alone and (most or "article" in held[i])):
            state[i] = outer
            outside, article_outside = outside + free[i], article_outside or has_article[i]
    return state


def describe(reader: BlockReader) -> np.ndarray:
    """One row of ``COLUMNS`` for each block."""
    state, blocks = enclosures(reader), reader.blocks
    own = np.array([(0, 0), *((b.words, b.links) for b in blocks), (0, 0)], dtype=np.float64)
    return np.hstack([[[state[b.mark], b.kind, b.notice] for b in blocks], own[1:-1], own[:-2], own[2:]])


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree by Gini impurity: a label, or (column, limit, up to it, above it)."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, column, limit, low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, column, limit, low = best
    return column, limit, grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


@lru_cache(maxsize=1)
def article_tree():
    """The tree that examples of the labelled kinds teach, with any words around them."""
    draw = np.random.default_rng(0)
    rows = []
    for enclosed, kind, notice, words, links, links_before, links_after, label in LABELLED:
        columns = (enclosed, kind, notice, words, links, WORDS, links_before, WORDS, links_after, (label,))
        rows.append(np.stack([draw.choice(values, EXAMPLES) for values in columns], axis=1))
    table = np.concatenate(rows).astype(np.float64)
    return grow_tree(table[:, :-1], table[:, -1])


def classify(rows: np.ndarray, tree) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    column, limit, below, above = tree
    low = rows[:, column] <= limit
    found = np.empty(len(rows), dtype=bool)
    found[low], found[~low] = classify(rows[low], below), classify(rows[~low], above)
    return found


def main_text(html: str | None) -> str:
    """The article's blocks, joined by single spaces; white space inside them is one space."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    if not reader.blocks:
        return ""
    chosen = classify(describe(reader), article_tree())
    return " ".join(block.text for block, keep in zip(reader.blocks, chosen, strict=True) if keep)


@F.pandas_udf(StringType())
def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(main_text, na_action=None)


def extract_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars (its code points) for each of ``pages``
    (page_id, url, html). Null and empty pages, and those without an article, have an
    empty text."""
    return (pages.select("page_id", "url", _main_texts("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
