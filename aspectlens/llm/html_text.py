"""The main text of web pages, from parser events and text-to-tag ratios.

The standard library's parser streams through a page once and cuts it into lines, one per
block of text, each with the number of tags in it. Lines inside menus, page headers,
footers, sidebars, notices, adverts, forms, scripts and reader comments are set aside by
the meaning of their elements. An element that is only named like one of these, but holds the
article or most of its text, is layout and stays. The text-to-tag ratios of the others are smoothed with a
Gaussian within each region of the page. Regions whose text lies mostly in lines above a
threshold are the content and are kept whole, so that short paragraphs of an article stay.
Article elements always stay. On pages without one, short regions between, directly before or
directly after the content stay too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
SKIPPED = frozenset("nav footer aside script style noscript template iframe svg canvas object button select "
                    "textarea menu dialog head title".split())
#: Elements that a page's head may hold; any other one begins the body.
HEAD = frozenset("head title meta link style script base noscript template".split())
#: Elements of running text, which only a whole name from ``MARKS`` marks.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd figcaption span a em strong b i".split())
#: Words in a class, id or role that mark the same things.
MARKS = frozenset("nav navigation navbar menu menubar breadcrumb breadcrumbs header masthead footer sidebar aside "
                  "complementary contentinfo ad ads advert advertisement advertising adsbygoogle sponsor sponsored "
                  "promo promotion banner cookie cookies consent gdpr notice alert popup modal overlay newsletter "
                  "subscribe subscription signup login search share sharing social related recommended comment "
                  "comments commentlist disqus reply replies pagination pager toolbar widget".split())
#: Marks of reader comments, which may well be longer than the article.
READERS = frozenset("comment comments commentlist disqus reply replies".split())
#: Words that make a class name tell of the page's layout or state, as in ``has-sidebar``.
LAYOUT = frozenset("has with no without open closed enabled disabled".split())
#: Elements that begin and end a line of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol optgroup option p pre "
                   "section summary table tbody td tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = frozenset("div section td body".split())

#: Share of the page's mean ratio that a line of content reaches.
THRESHOLD = 0.3
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / 1.5) ** 2)
_WORDS = re.compile(r"[a-z]+")


class _Lines(HTMLParser):
    """Collects (region, tags, pieces) for each block of text outside of skipped elements.

    A piece is the number of the innermost article or marked element around a text, the text,
    and whether it is a link. ``parents`` has the region around each region.
    ``holders`` has (parent, tag, marked, by readers) of those elements; 0 is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, int, list[tuple[int, str, bool]]]] = []
        self.holders: list[tuple[int, str, bool, bool]] = [(0, "", False, False)]
        self._open: list[tuple[str, bool, int, int, bool]] = [("", False, 0, 0, False)]  # tag, skipped, region, holder, link
        self.parents = [-1]
        self._pieces, self._tags, self._articles, self._head = [], 0, 0, False

    def _end_line(self) -> None:
        if self._pieces:
            self.lines.append((self._open[-1][2], self._tags, self._pieces))
            self._pieces = []
        self._tags = 0

    def _close(self, tag: str, within: frozenset[str] | None = None) -> None:
        """End the innermost open ``tag``; with ``within``, only up to one of those elements."""
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                self._articles -= sum(x[0] in ("article", "main") for x in self._open[at:])
                del self._open[at:]
                return
            if within and self._open[at][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._head and tag not in HEAD:
            self._close("head")
        self._head = tag == "head" or self._head and tag in HEAD
        if tag in BLOCKS:
            self._end_line()
            self._close("p", BLOCKS - {"p"})
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                self._close(tag, frozenset(("ul", "ol", "dl", "table", "select")))
        self._tags += 1
        if tag in VOID:
            if tag == "br":
                self._pieces.append((self._open[-1][3], " ", False))
            return
        _, skipped, region, holder, link = self._open[-1]
        skipped = (skipped or tag in SKIPPED or tag == "header" and not self._articles
                   or any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs))
        marks = self._marks(tag, attrs) if attrs and tag not in ("html", "body", "main") else frozenset()
        if self._articles:
            marks -= {"header"}  # the headline of an article
        if not skipped and (marks or tag in ("article", "main", "form")):
            self.holders.append((holder, tag, bool(marks) or tag == "form", not marks.isdisjoint(READERS)))
            holder = len(self.holders) - 1
        if tag in ("article", "main"):
            self._articles += 1
        if tag in REGIONS and not self._articles or tag in ("article", "main") and self._articles == 1:
            self.parents.append(region)
            region = len(self.parents) - 1
        self._open.append((tag, skipped, region, holder, link or tag == "a"))

    @staticmethod
    def _marks(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        """The ``MARKS`` in the names that an element goes by, without names that tell of layout.

        Text may be named for its subject, as in ``social-impact``, so longer names don't mark it.
        """
        names = [_WORDS.findall(part) for name, value in attrs if name in ("class", "id", "role") and value
                 for part in value.lower().split()]
        return MARKS.intersection(word for words in names if LAYOUT.isdisjoint(words) for word in words
                                  if len(words) == 1 or tag not in PROSE)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._pieces.append((self._open[-1][3], data, self._open[-1][4]))

    def close(self) -> None:
        if self.rawdata.startswith("<!--"):  # a comment that never ends is no text
            self.rawdata = ""
        super().close()
        self._end_line()


def _surroundings(page: _Lines) -> tuple[list[bool], list[bool]]:
    """Per holder of ``page``: whether its marks hold, so that its text is not the article's; and
    whether it lies in an article element that readers did not write.

    The article is the longest one not written by readers, or else the ``main`` element, or
    else the page. Marks do not count on elements around it, nor on those with most of its text.
    """
    holders = page.holders
    length = [0] * len(holders)
    for _, _, pieces in page.lines:
        for holder, text, _ in pieces:
            length[holder] += len(text.strip())
    readers = [False] * len(holders)
    for at, (parent, _, _, own) in enumerate(holders):
        readers[at] = own or readers[parent]
    for at in range(len(holders) - 1, 0, -1):
        length[holders[at][0]] += length[at]
    story = 0
    for tag in ("main", "article"):
        found = [at for at, x in enumerate(holders) if x[1] == tag and length[at] and not readers[at]]
        story = max(found, key=length.__getitem__, default=story)
    around, at = {0, story}, story
    while at:
        at = holders[at][0]
        around.add(at)
    inside, out, article = [False] * len(holders), [False] * len(holders), [False] * len(holders)
    for at, (parent, tag, marked, _) in enumerate(holders):
        article[at] = (tag == "article" or article[parent]) and not readers[at]
        inside[at] = at == story or inside[parent]
        layout = at in around or inside[at] and not readers[at] and length[at] * 2 > length[story]
        out[at] = out[parent] or marked and not layout
    return out, article


def _neighbours(regions: np.ndarray, parents: list[int], kept: set[int], menu: list[bool]) -> set[int]:
    """Numbers of the lines between or directly beside ``kept`` regions under one parent, without menus."""
    families: dict[int, list[int]] = {}
    for at, region in enumerate(regions.tolist()):
        families.setdefault(region, []).append(at)
        families.setdefault(parents[region], []).append(at)
    stay = set()
    for lines in families.values():
        content = [place for place, at in enumerate(lines) if regions[at] in kept]
        if content:
            first, last = content[0], content[-1]
            while first and lines[first - 1] == lines[first] - 1 and not menu[lines[first - 1]]:
                first -= 1
            while last + 1 < len(lines) and lines[last + 1] == lines[last] + 1 and not menu[lines[last + 1]]:
                last += 1
            stay.update(at for at in lines[first:last + 1] if not menu[at])
    return stay


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for null, empty and textless pages."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    out, article = _surroundings(parser)
    lines = [(region, tags, " ".join("".join([text for holder, text, _ in pieces if not out[holder]]).split()),
              sum(len(text.strip()) for holder, text, link in pieces if link and not out[holder]),
              any(article[holder] and not out[holder] for holder, _, _ in pieces))
             for region, tags, pieces in parser.lines]
    lines = [line for line in lines if line[2]]
    if not lines:
        return ""
    regions, tags, texts, linked, articles = zip(*lines)
    regions, length = np.array(regions), np.array([len(x) for x in texts])
    ratio = length / np.maximum(tags, 1)
    smooth = np.empty(len(ratio))
    for region in np.unique(regions):
        own = regions == region
        values = np.convolve(ratio[own], _KERNEL)[3:-3]
        smooth[own] = values / np.convolve(np.ones(own.sum()), _KERNEL)[3:-3]
    content = smooth >= THRESHOLD * np.average(smooth, weights=length)
    kept = {region for region in np.unique(regions)
            if length[(regions == region) & content].sum() * 2 >= length[regions == region].sum()}
    stay = {at for at, own in enumerate(articles) if own}
    if not any(tag in ("article", "main") for _, tag, _, _ in parser.holders):
        stay = _neighbours(regions, parser.parents, kept, [x * 2 > len(text) for x, text in zip(linked, texts)])
    return "\n".join(text for at, (region, text) in enumerate(zip(regions, texts)) if region in kept or at in stay)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``text_col``, never null.

    Character references are decoded and white space inside a block becomes one space. Null
    and empty pages, and pages without an article, give an empty text. Broken markup is read
    as far as it goes. A column named ``text_col`` is replaced.
    """
    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text, na_action=None).astype(object)

    return pages.withColumn(text_col, extract(F.col(html_col).cast("string")))
