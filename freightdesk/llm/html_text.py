"""Main text of web pages by text-to-tag ratio.

A page streams through the standard library's HTML parser. Its events become lines, one per
block of text. Long lines with few tags are content, short lines full of links are not, so
each line gets the ratio of its characters to its tags. A Gaussian kernel smooths the ratios,
which keeps an isolated notice apart from running text. The smallest element that holds all
lines above the threshold is the article's, or the ``article`` or ``main`` element around it.
It is returned whole, without blocks whose element or class says that they are menus, adverts
or the like. Such a class word can also describe the layout of what surrounds the article
("with-sidebar"), so elements that hold the article are never left out for it. Where it only
describes another word ("share-prices"), the ratio decides.

Elements are kept as a tree in which a line points at its own, so time and memory follow the length
of the page, however deep its elements lie in each other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
SKIPPED = frozenset("script style noscript template head title nav header footer aside button select "
                    "textarea iframe svg canvas object dialog menu".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
#: Elements that can hold an article.
HOLDERS = frozenset("article main section div body td".split())
#: Words in class, id or role that mark parts around an article.
AROUND = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                   "complementary contentinfo cookie cookies disqus footer header masthead menu modal nav navbar "
                   "navigation newsletter notice notices popup promo related replies share sharing sidebar "
                   "signup social sponsor sponsored subscribe toolbar widget".split())
#: Words after those of AROUND that leave their meaning as it is.
PLACES = frozenset("area articles bar block body bottom box button buttons center col column container content form "
                   "group holder icons inner item items left link links list media module outer panel posts right row "
                   "section slot space stories text thread title top unit wrap wrapper zone".split())
#: Elements that are never left out for such a word.
KEPT = frozenset("html body main article".split())
_MARKS = re.compile(r"[a-z]+")
SIGMA = 1.5


def _is_certain(name: str) -> bool:
    """Whether a name with words of AROUND ends with one, apart from words of PLACES."""
    return next((word in AROUND for word in reversed(_MARKS.findall(name)) if word not in PLACES), False)


class _Lines(HTMLParser):
    """Blocks of text as (text, number of tags, element), and the tree of elements.

    ``elements`` has the parent, tag and mark of each element, parents first. ``marks`` has, for each
    chain of marked elements around a text, the chain without its last element, that element's names,
    and whether they surely mark a part around the article. The first entry of both is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.elements: list[tuple[int, str, int]] = [(-1, "", 0)]
        self.marks: list[tuple[int, str, bool]] = [(-1, "", True)]
        self.chains: dict[tuple[int, str], int] = {}
        self.open: list[tuple[str, int, bool]] = []  # tag, element, skipped
        self.tags_open: Counter[str] = Counter()
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1] if self.open else 0))
        self.text, self.tags = [], 0

    def close_to(self, depth: int) -> None:
        for tag, _, _ in self.open[depth:]:
            self.tags_open[tag] -= 1
        del self.open[depth:]

    def marked(self, tag: str, attrs: list[tuple[str, str | None]], mark: int) -> int:
        """The chain of an element within those of ``mark``."""
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        found = [name for name in names.split() if not AROUND.isdisjoint(_MARKS.findall(name))]
        if tag == "form":
            names, certain = names or tag, True
        elif not found or tag in KEPT:
            return mark
        else:
            certain = any(map(_is_certain, found))
        if (mark, names) not in self.chains:
            self.chains[mark, names] = len(self.marks)
            self.marks.append((mark, names, certain))
        return self.chains[mark, names]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.close_to(-1)  # a paragraph ends where the next one starts
        _, parent, skipped = self.open[-1] if self.open else ("", 0, False)
        mark = self.elements[parent][2]
        skipped = skipped or tag in SKIPPED
        if not skipped and (attrs or tag == "form"):
            mark = self.marked(tag, attrs, mark)
        self.elements.append((parent, tag, mark))
        self.open.append((tag, len(self.elements) - 1, skipped))
        self.tags_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if not self.tags_open[tag]:
            return
        inline = tag in INLINE
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_to(i)
                return
            if inline and self.open[i][0] not in INLINE:
                return  # a stray </b> doesn't close the blocks around it

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


def _smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]
    return np.convolve(ratios, kernel)[reach:reach + len(ratios)] / weight


def _content(lines: list[tuple]) -> np.ndarray:
    """Which lines are running text: long for their tags, and among others that are."""
    ratios = np.array([len(line[0]) / max(1, line[1]) for line in lines])
    smooth, least = _smooth(ratios, SIGMA), ratios.mean() / 2
    found = (ratios >= least) & (smooth >= least)
    return found if found.any() else smooth >= smooth.max()


def _line_marks(page: _Lines) -> tuple[list[int], list[tuple[int, str]]]:
    """The chain of marked elements around each line, and the chains.

    Elements that are marked by a describing word alone don't count if they hold running text.
    """
    own = [page.elements[element][2] for _, _, element in page.lines]
    running = [False] * len(page.marks)
    for mark, long in zip(own, _content(page.lines), strict=True):
        running[mark] |= bool(long)
    for mark in range(len(page.marks) - 1, 0, -1):
        running[page.marks[mark][0]] |= running[mark]
    chains, ids, left = [(-1, "")], {}, [0]
    for mark, (before, names, certain) in enumerate(page.marks[1:], 1):
        before = left[before]
        if not certain and running[mark]:
            left.append(before)
            continue
        if (before, names) not in ids:
            ids[before, names] = len(chains)
            chains.append((before, names))
        left.append(ids[before, names])
    return [left[mark] for mark in own], chains


def _around_article(page: _Lines, marks: list[int], chains: list[tuple[int, str]]) -> int:
    """The chain of marked elements that hold the article; the first one if it lies outside of them.

    An ``article`` or ``main`` outside of them is the article. Else most of the running text
    decides. Comments can be longer than an article, so elements with such a word as a name
    ("comments") give way to other running text, and those without any other name to any text.
    """
    within = [False]
    for parent, tag, _ in page.elements[1:]:
        within.append(within[parent] or tag in ("article", "main"))
    sizes: dict[int, int] = {}
    for (text, _, element), mark, long in zip(page.lines, marks, _content(page.lines), strict=True):
        if not mark and within[element]:
            return 0
        sizes[mark] = sizes.get(mark, 0) + len(text) * bool(long)
    other, unnamed = [True], [True]
    for before, names in chains[1:]:
        named = not AROUND.isdisjoint(names.split())
        other.append(other[before] and (not named or any(
            AROUND.isdisjoint(_MARKS.findall(name)) for name in names.split())))
        unnamed.append(unnamed[before] and not named)
    return max(sizes, key=lambda mark: (other[mark], unnamed[mark] and sizes[mark] > 0, sizes[mark]))


def _article(page: _Lines, content: list[int]) -> int:
    """The smallest element that holds all of ``content`` and can hold an article.

    An ``article`` around it, or else a ``main``, goes before; the outermost one if there are several.
    """
    held = [0] * len(page.elements)
    for element in content:
        held[element] += 1
    for element in range(len(held) - 1, 0, -1):
        held[page.elements[element][0]] += held[element]
    smallest = max(element for element, n in enumerate(held) if n == len(content))
    around = []
    while smallest > 0:
        around.append(smallest)
        smallest = page.elements[smallest][0]
    around = [element for element in around if page.elements[element][1] in HOLDERS]
    named = [[e for e in around if page.elements[e][1] == tag] for tag in ("article", "main")]
    return next((found[-1] for found in named if found), around[0] if around else 0)


def main_text(html: str | None) -> str:
    """The article's text: its blocks in page order, joined by one space; empty if none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    marks, chains = _line_marks(page)
    mark, around = _around_article(page, marks, chains), {0}
    while mark > 0:
        around.add(mark)
        mark = chains[mark][0]
    lines = [line for line, mark in zip(page.lines, marks, strict=True) if mark in around]
    article = _article(page, [element for (_, _, element), long in zip(lines, _content(lines), strict=True) if long])
    inside = [article == 0]
    for element, (parent, _, _) in enumerate(page.elements[1:], 1):
        inside.append(inside[parent] or element == article)
    return " ".join(text for text, _, element in lines if inside[element])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` (empty if there is none) and ``n_chars``, its code points.

    A null html counts as empty. Columns of these two names are replaced.
    """
    @F.pandas_udf("string")
    def text(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([main_text(h) for h in pa.array(part, pa.large_string()).to_pylist()], dtype=object)

    return pages.withColumn("text", text("html")).withColumn("n_chars", F.length("text").cast("long"))
