"""Main text of web pages: text blocks classified by a small decision tree.

A page is flattened into text blocks. A block is described by its number of
words and the share of them in links, by the same of the blocks around it, and
by the element it stands in (article or page furniture). A decision tree,
trained on the labelled blocks below, keeps or drops each block.

Forms and names such as "sidebar" mark furniture, but they can also wrap a whole page.
An article or main element inside ends such a mark. On a page without one, a wrapper
that holds most of the words outside links is no furniture. Inside an article, names such
as "share" or "search" may belong to its subject; words and links decide there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKIPPED = frozenset("head title script style noscript template svg iframe textarea select button".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Start tags that end an open paragraph, and elements that a paragraph around them survives.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset "
                           "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
                           "pre section table ul".split())
CELLS = ("table", "caption", "td", "th", "button")
#: Elements that end others of their kind, unless one of the elements named last lies between.
ENDS_LIKE = {"li": (("li",), ("ul", "ol", "menu", *CELLS)), "tr": (("tr",), ("table",)),
             **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", *CELLS))),
             **dict.fromkeys(("td", "th"), (("td", "th"), ("table", "tr")))}
ARTICLE = frozenset(("article", "main"))
FURNITURE = frozenset("nav footer aside menu dialog".split())
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|menu|nav\w*|"
    r"sidebar|footer|header|comments?|replies|share|social|related|subscribe|newsletter|popup|modal|"
    r"breadcrumbs?|login|search)(?:$|[\s_-])", re.I)

#: Names that hold such a word but tell of a page's layout or an article's title.
OTHER_NAME = re.compile(r"(?:has|is|no|with|without)[_-]|(?:entry|post|article|page|content)[_-]header", re.I)
#: Names that may belong to an article's subject.
SUBJECT_NAME = re.compile(r"(?:^|[\s_-])(?:banner|notices?|menu|header|share|social|related|login|search|modal)"
                          r"(?:$|[\s_-])", re.I)
#: A line about the rights in a page, at most so many words long.
RIGHTS = re.compile(r"(?:©|\(c\)|\bcopyright\b)\W*(?:19|20)\d\d|\ball rights reserved\b", re.I)
RIGHTS_WORDS = 40
#: Share of a page's words outside links from which a wrapper is no furniture.
WHOLE_PAGE = 0.8

#: Labelled blocks: words, link share, the same of the block before and after,
#: place (1 article, 0 unknown, -1 page furniture), and 1 for main text.
LABELLED_BLOCKS = (
    (60, 0.0, 45, 0.0, 80, 0.0, 1, 1), (2, 0.0, 70, 0.0, 50, 0.0, 1, 1),
    (9, 0.0, 8, 0.0, 60, 0.0, 1, 1), (35, 0.1, 40, 0.0, 0, 0.0, 1, 1),
    (12, 0.4, 50, 0.0, 30, 0.1, 1, 1), (1, 0.0, 1, 1.0, 90, 0.0, 1, 1),
    (3, 0.0, 40, 0.0, 12, 0.3, 1, 1), (3, 1.0, 60, 0.0, 40, 0.0, 1, 1),
    (98, 0.0, 92, 0.0, 26, 0.0, 1, 1), (400, 0.0, 13, 0.0, 5, 0.0, 1, 1),
    (6, 0.0, 8, 0.0, 13, 0.0, 1, 1), (5, 0.0, 3, 0.0, 11, 0.0, 1, 1),
    (76, 0.0, 10, 0.0, 12, 0.0, 1, 1), (1, 0.0, 48, 0.0, 1, 0.0, 1, 1),
    (15, 0.0, 0, 0.0, 0, 0.0, 1, 1), (2, 1.0, 2, 1.0, 2, 1.0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (1, 1.0, 1, 1.0, 8, 0.0, -1, 0),
    (8, 0.0, 1, 1.0, 9, 0.0, -1, 0), (12, 0.0, 50, 0.0, 0, 0.0, -1, 0),
    (70, 0.0, 60, 0.0, 55, 0.0, -1, 0), (25, 0.2, 30, 0.1, 4, 0.5, -1, 0),
    (11, 0.0, 5, 0.0, 0, 0.0, -1, 0), (3, 0.0, 60, 0.0, 80, 0.0, -1, 0),
    (30, 0.0, 90, 0.0, 60, 0.0, -1, 0), (10, 0.0, 400, 0.0, 0, 0.0, -1, 0),
    (40, 0.0, 35, 0.0, 90, 0.0, -1, 0), (300, 0.0, 2, 0.0, 45, 0.0, -1, 0),
    (6, 0.0, 12, 0.0, 13, 0.0, -1, 0), (15, 0.0, 0, 0.0, 0, 0.0, -1, 0),
    (55, 0.0, 40, 0.0, 70, 0.0, 0, 1), (30, 0.1, 60, 0.0, 45, 0.0, 0, 1),
    (40, 0.0, 3, 1.0, 2, 1.0, 0, 1), (7, 0.0, 2, 1.0, 65, 0.0, 0, 1),
    (6, 0.0, 70, 0.0, 50, 0.0, 0, 1), (14, 0.0, 30, 0.0, 40, 0.0, 0, 1),
    (4, 1.0, 3, 1.0, 5, 1.0, 0, 0), (5, 0.8, 40, 0.0, 3, 1.0, 0, 0),
    (6, 0.0, 3, 1.0, 2, 1.0, 0, 0), (3, 0.0, 4, 1.0, 5, 0.5, 0, 0),
    (20, 0.9, 30, 0.0, 20, 0.9, 0, 0), (9, 0.7, 12, 0.9, 40, 0.0, 0, 0),
    (1, 0.0, 0, 0.0, 60, 0.0, 0, 1), (4, 0.0, 0, 0.0, 12, 0.0, 0, 1), (2, 0.0, 2, 1.0, 9, 0.0, 0, 1),
    (2, 0.0, 40, 0.0, 3, 0.0, 0, 1), (3, 0.0, 2, 0.0, 4, 0.0, 0, 1), (2, 0.0, 3, 0.0, 30, 0.0, 0, 1),
    (1, 0.0, 1, 0.0, 0, 0.0, 0, 1), (5, 0.0, 4, 0.0, 0, 0.0, 0, 1), (3, 0.0, 2, 0.0, 3, 1.0, 0, 1),
    (2, 1.0, 30, 0.0, 2, 1.0, 0, 0), (1, 1.0, 0, 0.0, 1, 1.0, 0, 0), (1, 0.0, 50, 0.0, 2, 1.0, 0, 0),
    (2, 0.0, 1, 1.0, 1, 1.0, 0, 0), (3, 1.0, 2, 1.0, 70, 0.0, 0, 0), (1, 1.0, 60, 0.0, 0, 0.0, 0, 0),
)


class BlockParser(HTMLParser):
    """Collects ``(text, words, link share, place)`` of a page's text blocks."""

    def __init__(self, html: str, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []     # tag, skipped, place
        self.at: dict[str, list[int]] = defaultdict(list)   # where in ``open`` each tag stands
        self.open_blocks: list[int] = []                # where in ``open`` block elements stand
        self.wrappers = wrappers                        # numbers of start tags that mark nothing
        self.tags = self.plain_words = 0
        self.marked: list[tuple[int, int, int]] = []    # depth, number and words before, while open
        self.held: dict[int, int] = {}                  # words in each marked form or named element
        self.parts: list[str] = []
        self.link_words = 0
        self.links = 0
        self.blocks: list[tuple[str, int, float, int]] = []
        self.feed(re.sub(r"<[A-Za-z/!?][^<>]*\Z", "", html))
        self.close()
        self._end_block()
        self._end_marks(0)

    def _end_marks(self, depth: int) -> None:
        while self.marked and self.marked[-1][0] >= depth:
            _, number, before = self.marked.pop()
            self.held[number] = self.plain_words - before

    def _last(self, tags: Iterable[str]) -> int:
        return max((self.at[tag][-1] for tag in tags if self.at[tag]), default=-1)

    def _end_elements(self, depth: int) -> None:
        """Ends the open elements from ``depth`` on."""
        while len(self.open) > depth:
            tag = self.open.pop()[0]
            self.at[tag].pop()
            self.links -= tag == "a"
            if tag not in INLINE:
                self.open_blocks.pop()
        self._end_marks(depth)

    def _end_unclosed(self, tag: str) -> None:
        """Ends the elements whose end tag may be left out before ``tag``."""
        ended, bounds = ENDS_LIKE.get(tag, ((), ()))
        if tag in ENDS_PARAGRAPH:
            ended, bounds = ("p",), CELLS
        at = self._last(ended)
        if at > self._last(bounds):
            self._end_elements(at)

    def _inside(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = len(text.split())
            place = max(-1, self._inside()[1])
            if place == 0 and words <= RIGHTS_WORDS and RIGHTS.search(text):
                place = -1
            self.blocks.append((text, words, min(1.0, self.link_words / words), place))
        self.parts, self.link_words = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self._end_block()
            self._end_unclosed(tag)
        if tag in VOID:
            return
        skipped, place = self._inside()
        names = dict(attrs)
        named = f"{names.get('class') or ''} {names.get('id') or ''} {names.get('role') or ''}"
        marks = [] if tag in ("html", "body") else [
            name for name in named.split() if FURNITURE_NAME.search(name) and not OTHER_NAME.match(name)]
        in_article = place >= 0 and self._last(ARTICLE) >= 0
        by_name = any(not (in_article and SUBJECT_NAME.search(name)) for name in marks)
        self.tags += 1
        if tag in FURNITURE or tag == "header" and not in_article:
            place = -2                                  # no article inside ends this mark
        elif tag in ARTICLE:
            if place == 0 or place == -1 and not by_name:
                place = 1
        elif (tag == "form" or by_name) and self.tags not in self.wrappers:
            self.marked.append((len(self.open), self.tags, self.plain_words))
            place = min(place, -1)
        elif marks and in_article:
            place = 0                                   # words and links decide
        self.links += tag == "a"
        self.at[tag].append(len(self.open))
        if tag not in INLINE:
            self.open_blocks.append(len(self.open))
        self.open.append((tag, skipped or tag in SKIPPED or "hidden" in names, place))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        at = self._last((tag,))
        if at >= 0 and (tag not in INLINE or not self.open_blocks or at > self.open_blocks[-1]):
            self._end_elements(at)                      # a stray inline end tag closes no block

    def handle_data(self, data):
        if not self._inside()[0]:
            self.parts.append(data)
            if self.links:
                self.link_words += len(data.split())
            else:
                self.plain_words += len(data.split())


def text_blocks(html: str) -> list[tuple[str, int, float, int]]:
    """The blocks of a page, read again without the marks of elements that wrap all of it."""
    page = BlockParser(html)
    wrappers = frozenset(n for n, words in page.held.items() if words >= WHOLE_PAGE * page.plain_words > 0)
    if wrappers and all(place != 1 for *_, place in page.blocks):
        page = BlockParser(html, wrappers)
    return page.blocks


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: ``(feature, limit, low, high)`` or a leaf's label."""
    if depth == 0 or y.min() == y.max():
        return bool(y.mean() >= 0.5)
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] < limit
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, limit, low)
    if best is None:
        return bool(y.mean() >= 0.5)
    _, feature, limit, low = best
    return (feature, limit, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1))


def main_text(html: str | None, tree) -> str:
    """The blocks of ``html`` that the tree keeps, one per line."""
    blocks = text_blocks(html or "")
    edge = ("", 0, 0.0, 0)
    kept = []
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge]):
        features = (*block[1:3], *before[1:3], *after[1:3], block[3])
        node = tree
        while not isinstance(node, bool):
            node = node[2] if features[node[0]] < node[1] else node[3]
        if node:
            kept.append(block[0])
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` is the article without page furniture, empty where there is none
    (NULL and empty pages too). Broken and cut-off markup is read as far as it
    goes. Repeated rows and NULL ids are returned as they are; other columns are ignored.
    """
    table = np.array(LABELLED_BLOCKS, float)
    tree = grow_tree(table[:, :-1], table[:, -1])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(html, tree) for html in batch.pop("html")]
            yield batch

    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
