"""The main text of web pages, found by scoring the page's tree.

Every stretch of text gives points for its length and commas to the elements
around it, less the further away they are. An element's points are discounted
by the share of its text that stands in links. The element with most points is
the article's container; siblings that read like text are kept with it. Page
furniture (menus, headers, footers, sidebars, notices, adverts, forms and reader
comments) is recognised by its element or by the names it bears, and left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article's text.
HIDDEN = frozenset("script style template noscript title svg canvas iframe object select option textarea "
                   "button form nav footer aside dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that end an open paragraph.
SECTIONS = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form "
                     "header hr main menu nav ol p pre section table ul".split()) | HEADINGS
# Elements that begin a new block of text.
BLOCKS = SECTIONS | frozenset("body br caption dd dt legend li summary tbody td tfoot th thead tr".split())
# Elements that an end tag does not look beyond, unless it names such an element itself.
BARRIERS = frozenset("article aside blockquote body div footer header main nav ol section table td th ul".split())
# What an opening tag closes, and where the search for it stops.
CLOSES = {tag: ({"p"}, BARRIERS) for tag in SECTIONS} | {
    "a": ({"a"}, BARRIERS), "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"})}
MOST_NESTED = 500     # elements nested deeper are read as siblings, as browsers do

# Elements that can hold an article, and how many of them around a text get points for it.
CONTAINERS = frozenset("article body div main section td".split())
REACH = 5
SIBLING_SHARE = 0.2   # points that a container beside the article's needs, as a share of that one's
MOST_LINKS = 0.5      # share of link text above which a block is a list of links

# Words in class, id or role that mark furniture.
FURNITURE = frozenset("""
ad ads advert adverts advertisement advertising adsense alert announcement banner breadcrumb breadcrumbs comment comments
commentlist complementary consent contentinfo cookie cookies discussion disqus footer gdpr masthead menu modal nav navbar
navigation newsletter notice notices notification pagination pager popup promo promoted recommended related replies respond
responses search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget
""".split())
# The few that also mark an element which usually holds an article.
NO_ARTICLE = frozenset("ad ads advert comment comments promo related reply sponsored".split())


class Node:
    """One element: its children in page order (nodes and pieces of text), text sizes and points."""

    __slots__ = ("tag", "names", "parent", "depth", "container", "children", "points", "chars", "linked", "headline",
                 "furniture")

    def __init__(self, tag: str, names: frozenset = frozenset(), parent: Node | None = None):
        self.tag, self.names, self.parent = tag, names, parent
        self.depth = parent.depth + 1 if parent else 0
        self.container = self if tag in CONTAINERS else parent.container
        self.children, self.points, self.chars, self.linked, self.headline = [], 0.0, 0, 0, tag == "h1"
        self.furniture = is_furniture(self)

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def _names(attributes: list) -> frozenset:
    """The words in an element's class, id and role, with camelCase split; "no-sidebar" and the like name nothing."""
    if not attributes:
        return frozenset()
    values = " ".join(v for k, v in attributes if v and k in ("class", "id", "role"))
    values = re.sub(r"\b(?:has|no|with|without)[-_][\w-]+", " ", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", values))
    return frozenset(re.findall(r"[a-z]+", values.lower()))


def _invisible(attributes: list) -> bool:
    return any(k == "hidden" or (k == "style" and re.search(r"display\s*:\s*none", v or "")) for k, v in attributes)


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing what its author left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("body")

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        child = Node(tag, _names(attributes), self.node)
        child.furniture |= _invisible(attributes)
        self.node.children.append(child)
        if tag not in VOID and child.depth < MOST_NESTED:
            self.node = child

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, () if tag in BARRIERS else BARRIERS)

    def handle_data(self, data: str) -> None:
        self.node.children.append(data)

    def _close(self, tags, barriers) -> None:
        """Leave the nearest open element of ``tags``, unless one of ``barriers`` stands before it."""
        node = self.node
        while node.parent is not None and node.tag not in tags:
            if node.tag in barriers:
                return
            node = node.parent
        self.node = node.parent or self.node


def _outermost(node: Node | None, tag: str) -> Node | None:
    """The outermost element of a kind that holds ``node`` or is it."""
    found = None
    while node is not None:
        found, node = node if node.tag == tag else found, node.parent
    return found


def is_furniture(node: Node) -> bool:
    """Whether an element is page furniture. An article's own header is part of the article."""
    if node.tag in HIDDEN:
        return True
    if node.tag in ("article", "main"):
        return bool(node.names & NO_ARTICLE)
    if node.tag == "header" or "header" in node.names:
        return not (_outermost(node, "article") or _outermost(node, "main"))
    return bool(node.names & FURNITURE)


def _children(node: Node) -> list:
    """Pieces of text and elements in ``node`` that are not furniture."""
    return [c for c in node.children if isinstance(c, str) or not c.furniture]


def _score(root: Node) -> list[Node]:
    """Give every element its text sizes and points; returns the possible containers in page order."""
    containers, stack = [], [(root, False)]
    while stack:
        node, done = stack.pop()
        if not done:
            containers += [node] if node.tag in CONTAINERS else []
            stack.append((node, True))
            stack.extend((c, False) for c in reversed(_children(node)) if isinstance(c, Node))
            continue
        text = " ".join("".join(c for c in node.children if isinstance(c, str)).split())
        node.chars += len(text)
        node.linked = node.chars if node.tag == "a" else node.linked
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.headline |= node.headline
        # the nearest container gets all points, the next half of them, then a third ...
        points, above = len(text) / 100 + len(re.findall("[,،、，]", text)), node.container
        for distance in range(1, REACH + 1):
            above.points += points / distance
            if above.parent is None:
                break
            above = above.parent.container
    return containers


def _belongs(sibling: Node, best: Node) -> bool:
    """Whether an element beside the container is part of the article: it reads like text or holds the headline."""
    if not sibling.chars or sibling.linked > MOST_LINKS * sibling.chars:
        return False
    return (sibling.tag not in CONTAINERS or sibling.headline or (sibling.tag, sibling.names) == (best.tag, best.names)
            or sibling.score() >= SIBLING_SHARE * best.score())


def _text(roots: list[Node]) -> str:
    """The text of some elements: white space in a block becomes one blank, as does the gap between blocks."""
    pieces, stack = [], roots[::-1]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            pieces.append(item)
        else:
            gap = [" "] if item.tag in BLOCKS else []
            stack += [*gap, *reversed(_children(item)), *gap]
    return " ".join("".join(pieces).split())


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order, joined by blanks. Null gives an empty text."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    best = max(_score(builder.root), key=Node.score)
    whole = _outermost(best, "article") or _outermost(best, "main")
    if whole or best.parent is None:
        return _text([whole or best])
    return _text([c for c in _children(best.parent) if c is best or (isinstance(c, Node) and _belongs(c, best))])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and its length ``n_chars`` to pages with a column ``html``.

    A null or empty page, or one of furniture alone, has an empty text. Each row
    is judged by itself, so repeated rows get the same text and an empty table
    stays empty. Other columns are kept; earlier ones named ``text`` or
    ``n_chars`` are replaced.
    """
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(html) for html in pages], dtype=object)

    return pages.withColumn("text", texts("html")).withColumn("n_chars", F.length("text").cast("long"))
