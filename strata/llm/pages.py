"""The main text of web pages.

Paragraphs of a page pass points for their length and commas to the elements
around them, less the share of their text that is links.  The element with the
most points is in the article: the whole article or main element around it is
taken, or else the element and all text beside it that is not mostly links.
Parts that are never article text, such as menus, forms and comments, are left
out before anything is scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
NEVER_TEXT = {
    "head", "title", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "button", "select", "menu",
    "iframe", "object", "svg", "canvas", "dialog", "audio", "video",
}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p",
    "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# What may stand in a head; anything else ends it, since its end tag may be left out.
IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Opening one of these ends an open one of the same row.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table", "menu"}
# Names in class, id and role of parts beside the article.
BESIDE = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alerts?|popup|modal|comments?|"
    r"disqus|replies|respond|sidebar|side|nav\w*|menu|breadcrumbs?|footer|masthead|share|sharing|social|related|"
    r"recommended|newsletter|subscribe|signup|login|search|pagination|pager|toolbar|complementary|contentinfo)")
WHOLE_NAME = re.compile(rf"(?:^|\s){BESIDE}(?:$|\s)", re.IGNORECASE)
PART_OF_NAME = re.compile(rf"(?:^|[\s_-]){BESIDE}(?:$|[\s_-])", re.IGNORECASE)
# What a name such as has-sidebar leaves of an element's points: more than the half that the element around it gets.
DOUBT = 0.75
# What stands beside the best element is kept up to this share of links in its text.
MAX_LINK_SHARE = 0.5


class _Element:
    __slots__ = ("tag", "parent", "parts", "out", "in_link", "points", "length", "links", "own", "commas", "named", "doubtful")

    def __init__(self, tag: str, parent: _Element | None, out: bool):
        self.tag, self.parent, self.out = tag, parent, out
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.parts: list[_Element | str] = []
        # Whether a whole name, or a part of one, is that of something beside the article.
        self.named = self.doubtful = False
        self.clear()

    def clear(self) -> None:
        self.points = 0.0
        # Characters of text, and of text in links.
        self.length = self.links = 0
        # Characters and commas that count for the paragraph around or at this element.
        self.own = self.commas = 0


class _Tree(HTMLParser):
    """Builds the elements; text outside any possible article is not kept."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = _Element("html", None, False)
        # In page order, so every element comes after those around it.
        self.elements = [self.root]
        self.n_open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.open.tag == "head" and tag not in IN_HEAD):
            self._close_within({"head"}, set())
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close_within({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self._close_within(ENDS[tag], LISTS)
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        out = self.open.out or hidden or tag in NEVER_TEXT
        # A page's header is beside the article, an article's own header has its title.
        out = out or (tag == "header" and not (self.n_open["article"] or self.n_open["main"]))
        element = _Element(tag, self.open, out)
        element.named = bool(names and WHOLE_NAME.search(names))
        element.doubtful = bool(names and PART_OF_NAME.search(names))
        self.open.parts.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.open = element
            self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close_within({tag}, set() if tag in BLOCKS or tag in NEVER_TEXT else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.open.tag == "head" and data.strip():
            self._close_within({"head"}, set())
        if not self.open.out:
            self.open.parts.append(data)

    def _close_within(self, tags: set[str], barrier: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``barrier`` is inside of it."""
        if not any(self.n_open[tag] for tag in tags):
            return
        at = self.open
        while at.tag not in tags:
            if at.tag in barrier:
                return
            at = at.parent
        while self.open is not at.parent:
            self.n_open[self.open.tag] -= 1
            self.open = self.open.parent


def _blocks(parts: list[_Element | str]) -> list[str]:
    """Texts of the blocks in page order, white space turned into single spaces."""
    blocks: list[list[str]] = [[]]
    left = [(iter(parts), False)]
    while left:
        inside, is_block = left[-1]
        part = next(inside, None)
        if part is None:
            left.pop()
            if is_block:
                blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif not part.out:
            if part.tag in BLOCKS:
                blocks.append([])
            left.append((iter(part.parts), part.tag in BLOCKS))
    return [text for text in (" ".join("".join(b).split()) for b in blocks) if text]


def _leave_out_named(elements: list[_Element]) -> None:
    """Leave out elements with the name of something beside the article, unless they hold the article.

    That is a main element, or where no article element stands outside of such
    names, half of all text that is not in links.
    """
    if not any(e.named and not e.out for e in elements):
        return
    _measure(elements)
    half = (elements[0].length - elements[0].links) / 2
    holds, below = set(), set()
    for at in elements:
        if at.named or at.parent in below:
            below.add(at)
        if at.tag == "main" and at.length and not at.out:
            up = at
            while up is not None and up not in holds:
                holds.add(up)
                up = up.parent
    clear = any(e.tag in ("article", "main") and e.length and not e.out and e not in below for e in elements)
    for at in elements:
        beside = at.named and at not in holds and (clear or at.length - at.links <= half)
        at.out = at.out or beside or (at.parent is not None and at.parent.out)
        at.clear()


def _measure(elements: list[_Element]) -> None:
    """Scores all elements, the innermost first."""
    for at in reversed(elements):
        if at.out:
            continue
        for part in at.parts:
            if isinstance(part, str):
                size = len(part.strip())
                at.own, at.commas = at.own + size, at.commas + part.count(",")
                at.length, at.links = at.length + size, at.links + size * at.in_link
        around = at.parent
        if around is None:
            continue
        around.length, around.links = around.length + at.length, around.links + at.links
        if at.tag not in BLOCKS:
            around.own, around.commas = around.own + at.own, around.commas + at.commas
        elif at.own:
            points = (1 + min(3.0, at.own / 100) + at.commas) * (1 - at.links / max(1, at.length))
            # Text that stands in a container without a paragraph counts for the container itself.
            to = at if at.tag in ("div", "article", "section", "main", "td") else around
            to.points += points
            if to.parent is not None:
                to.parent.points += points / 2


def _beside(best: _Element) -> list[_Element | str]:
    """The element and what reads like text beside it: blocks, and lines of bare text with what is in them."""
    lines: list[list[_Element | str]] = [[]]
    for part in best.parent.parts:
        if isinstance(part, str) or part.tag not in BLOCKS:
            lines[-1].append(part)
        else:
            lines += [[part], []]
    kept = []
    for line in lines:
        inside = [p for p in line if isinstance(p, _Element) and not p.out]
        bare = 0 if best.parent.in_link else sum(len(p.strip()) for p in line if isinstance(p, str))
        length, links = bare + sum(p.length for p in inside), sum(p.links for p in inside)
        if best in inside or links <= MAX_LINK_SHARE * length:
            kept += line
    return kept


def main_text(html: str | None) -> str:
    """Blocks of the main text, one per line; empty for a page without any."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _leave_out_named(tree.elements)
    _measure(tree.elements)
    best = max((e for e in tree.elements if not e.out), key=lambda e: e.points * (DOUBT if e.doubtful else 1))
    if best.parent is None:
        return "\n".join(_blocks(best.parts))
    whole, at = None, best
    while at is not None:
        whole, at = at if at.tag in ("article", "main") else whole, at.parent
    return "\n".join(_blocks([whole] if whole else _beside(best)))


def _extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pd.Series([main_text(html) for html in pages], dtype="object")


def extract_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each row in ``out``; a null page has an empty text."""
    return pages.withColumn(out, F.pandas_udf(_extract, "string").asNondeterministic()(F.col(html_col)))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
