"""The main text of web pages, by ratios of text and punctuation to tag paths.

Every piece of text has a tag path from the root of its page.  For each path the mean length
and the mean punctuation of its pieces are taken, smoothed over neighbouring pieces and
multiplied.  Pieces whose value reaches the standard deviation are content; the element that
holds most of that content is the article.  All of its text is returned, short blocks too, with
the page's main heading where that stands before it.  Elements that are never content, such as
menus and scripts, are left out.  So are those whose tag or name speaks against them, such as
forms, sidebars and reader comments, unless they hold most of the page by the same ratios: then
the name only says what else is in them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.chunks import arrow_column
from tessera.session import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td"}
HEADINGS = {"h1", "h2"}
# Elements that are never content.
SKIPPED_TAGS = {"button", "head", "iframe", "menu", "nav", "noscript", "object", "script", "select", "style", "svg", "template",
                "textarea", "title"}
# Elements that are content only if they hold most of it, by tag and by the words of their class, id or role.
DOUBTFUL_TAGS = {"aside", "dialog", "footer", "form"}
SKIPPED_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                 "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav",
                 "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share", "sharing",
                 "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# What these name may be longer than the article that it stands beside.
LONG_WORDS = {"aside", "comment", "comments", "consent", "cookie", "cookies", "dialog", "disqus", "footer", "notice", "related", "replies"}
# Page headers; in an article a header holds its title.
HEADER_WORDS = {"header", "masthead"}
# A start tag of the key ends open elements of its values.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
SMOOTHING = np.array([0.25, 0.5, 0.25])
MOST = 0.8


class Element:
    """An open element: its place in the tree and whether its text can be content.

    ``marks`` are the words that speak against it, and ``doubtful`` is the nearest element with
    marks, itself or around it.  ``path`` is the number of its tag path, ``article`` and ``title`` are
    the nearest element of these around it.
    """

    __slots__ = ("tag", "parent", "place", "path", "depth", "article", "title", "skipped", "marks", "doubtful")

    def __init__(self, tag: str, attributes: list[tuple[str, str | None]], parent: Element | None, place: int, path: int) -> None:
        self.tag, self.parent, self.place, self.path = tag, parent, place, path
        self.depth = parent.depth + 1 if parent else 0
        self.article: Element | None = self if tag == "article" else parent.article if parent else None
        self.title = tag == "h1" or bool(parent and parent.title)
        words = {w for name, value in attributes if name in ("class", "id", "role") for w in re.split(r"[^a-z]+", (value or "").lower())}
        header = (tag == "header" or words & HEADER_WORDS) and not (parent and parent.article)
        self.skipped = bool(parent and parent.skipped or tag in SKIPPED_TAGS)
        self.marks = frozenset({tag} & DOUBTFUL_TAGS | ({"header"} if header else set())
                               | (words & SKIPPED_WORDS if tag not in ("html", "body", "main") else set()))
        self.doubtful: Element | None = self if self.marks else parent.doubtful if parent else None

    def around(self) -> Iterator[Element]:
        at: Element | None = self
        while at:
            yield at
            at = at.parent


class Page(HTMLParser):
    """The blocks of a page that may be content, each as pieces of text with their elements."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.at = Element("", [], None, 0, 0)
        self.elements = [self.at]  # every element after the one around it
        self.paths: dict[tuple[int, str], int] = {}
        self.open: dict[str, int] = defaultdict(int)
        self.text: list[tuple[Element, str]] = []
        self.blocks: list[list[tuple[Element, str]]] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.text:
            self.blocks.append(self.text)
            self.text = []

    def leave(self, tags: set[str], inside: set[str]) -> None:
        """Close the nearest open element with one of the tags, unless one of ``inside`` is nearer."""
        if not any(self.open[tag] for tag in tags):
            return
        for element in self.at.around():
            if element.tag in tags and element.parent:
                while self.at is not element.parent:
                    self.open[self.at.tag] -= 1
                    self.at = self.at.parent
                return
            if element.tag in inside:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            self.leave({"p", *HEADINGS} if tag == "p" else {"p"}, CONTAINERS)
            if tag in ENDS:
                self.leave(ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        elif tag == "br":
            self.text.append((self.at, " "))
        if tag not in VOID:
            path = self.paths.setdefault((self.at.path, tag), len(self.paths) + 1)
            self.at = Element(tag, attributes, self.at, len(self.elements), path)
            self.elements.append(self.at)
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave({tag}, set() if tag in CONTAINERS else CONTAINERS)

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.text.append((self.at, data))


def path_values(blocks: list[tuple[Element, str]]) -> np.ndarray:
    """For each block, the smoothed text ratio of its path times the smoothed punctuation ratio."""
    by_path = defaultdict(list)
    for element, text in blocks:
        by_path[element.path].append((len(text), 1 + len(PUNCTUATION.findall(text))))
    means = {path: np.mean(found, axis=0) for path, found in by_path.items()}
    ratios = np.array([means[element.path] for element, _ in blocks])
    edges = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = sum(w * edges[k:k + len(ratios)] for k, w in enumerate(SMOOTHING))
    return smooth[:, 0] * smooth[:, 1]


def joined(blocks: list[list[tuple[Element, str]]], left_out: set[Element]) -> list[tuple[Element, str]]:
    """The text of each block without what stands in elements of ``left_out``, and its element."""
    found = []
    for pieces in blocks:
        if left_out:
            pieces = [(e, text) for e, text in pieces if left_out.isdisjoint(doubts(e))]
        if text := " ".join("".join([text for _, text in pieces]).split()):
            found.append((pieces[0][0], text))
    return found


def doubts(element: Element) -> Iterator[Element]:
    """The elements with marks that an element stands in, from the inside out."""
    at = element.doubtful
    while at:
        yield at
        at = at.parent.doubtful if at.parent else None


def minor(blocks: list[tuple[Element, str]], marked: set[Element]) -> set[Element]:
    """The elements of ``marked`` that do not hold most of the page; none if no text stands elsewhere.

    Elements with the same marks beside each other count as one.  The largest come first; each
    is compared with the text that is known to stay.
    """
    if not blocks:
        return marked
    values = path_values(blocks).tolist()
    ordered, inside = sorted(values), defaultdict(list)
    for k, (element, _) in enumerate(blocks):
        for key in {(x.parent, x.marks) for x in doubts(element)}:
            inside[key].append(k)
    stay: set[tuple] = set()

    def kept(rows: Iterable[int]) -> float:
        return sum(values[k] for k in rows if all((x.parent, x.marks) in stay for x in doubts(blocks[k][0])))

    held = {key: sum(values[k] for k in rows) for key, rows in inside.items()}
    known = kept(range(len(blocks)))
    for key in sorted(inside, key=lambda x: (-held[x], x[0].depth)):
        if held[key] < MOST * (held[key] + known):
            break
        outer = key[0].doubtful
        if outer and (outer.parent, outer.marks) not in stay:
            continue
        if key[1] & LONG_WORDS:  # text half as rich beside it is the article
            rich = max(values[k] for k in inside[key]) / 2
            if len(values) - bisect_left(ordered, rich) > sum(values[k] >= rich for k in inside[key]):
                continue
        stay.add(key)
        known += kept(inside[key])
    return {x for x in marked if (x.parent, x.marks) not in stay} if known else set()


def sums(elements: list[Element], blocks: list[tuple[Element, str]], values: np.ndarray) -> np.ndarray:
    """For each element the sum of the values of all blocks in it, added up from the inside out."""
    held = np.zeros(len(elements))
    np.add.at(held, [element.place for element, _ in blocks], values)
    held = held.tolist()
    for element in reversed(elements[1:]):
        held[element.parent.place] += held[element.place]
    return np.array(held)


def article(elements: list[Element], blocks: list[tuple[Element, str]]) -> Element:
    """The element that holds the content."""
    values = path_values(blocks)
    content = values >= min(values.std(), values.max())
    most = sums(elements, blocks, values * content) >= MOST * values[content].sum()
    found = max((x for x in elements if most[x.place] and (x.tag in CONTAINERS or not x.parent)), key=lambda x: x.depth, default=elements[0])
    if found.article:
        return found.article
    other = sums(elements, blocks, np.array([not c and e.tag not in HEADINGS for (e, _), c in zip(blocks, content)]))
    while found.parent and other[found.parent.place] == other[found.place]:  # up to where text begins that is neither content nor the title
        found = found.parent
    return found


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by line feeds; empty if the page has no text."""
    page = Page(html or "")
    pieces = page.blocks
    marked = {x for block in pieces for element, _ in block for x in doubts(element)}
    blocks = joined(pieces, minor(joined(pieces, set()), marked) if marked else marked)
    if not blocks:
        return ""
    root, inside = article(page.elements, blocks), [False] * len(page.elements)
    for element in page.elements:
        inside[element.place] = element is root or bool(element.parent and inside[element.parent.place])
    first = next((k for k, (element, _) in enumerate(blocks) if inside[element.place]), 0)
    return "\n".join(text for k, (element, text) in enumerate(blocks) if inside[element.place] or element.title and k < first)


def extract_text(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of each page.

    Character references are decoded, white space in a block becomes one space.  Null and empty
    pages, and pages without text, give an empty text.  A column already called ``to`` is
    replaced.
    """
    ship_package(pages.sparkSession)

    @arrow_column("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(x.as_py()) for x in batch], pa.string())

    return pages.withColumn(to, texts(html_col))
