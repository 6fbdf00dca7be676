"""Extract the main text of web pages by scoring the elements that hold paragraphs.

A page is parsed into a tree. Scripts, forms, menus, footers and the like are cut off by their element. Words in class,
id and role only raise a suspicion: whether such a part goes depends on how much of the text it holds and how much of
that lies in links. Every remaining paragraph then passes points for its length and its commas to its ancestors, half as
many with each step up, and a container loses the share of its text that lies in links. The best container is kept,
with all text that stands beside it, whatever its length, but for what consists mostly of links.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements that never hold main text.
DROPPED = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe input label map menu nav noscript object option "
    "script select style svg template textarea title video".split())
#: Words in class, id or role of parts that never belong to the text.
FOREIGN_WORDS = frozenset(
    "ad ads adslot advert advertisement adverts advertising comment comments consent cookie cookies discussion disqus gdpr login "
    "modal newsletter popup promoted replies reply respond signup sponsored widget".split())
#: Words of places around the text. They also occur in the names of wrappers around a whole page.
PLACE_WORDS = frozenset(
    "breadcrumb breadcrumbs complementary contentinfo footer masthead menu nav navbar navigation pager pagination sidebar toolbar".split())
#: Words that mark a part beside the text if they end a name or if the part consists of links: "share", but not "share-price".
TOPIC_WORDS = frozenset(
    "alert banner copyright disclaimer notice notices notification promo promotion recommended related search share sharing social "
    "sponsor subscribe subscription".split())
#: An opening tag ends these elements where they are still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
#: An element of these isn't ended by what opens within it.
SCOPES = frozenset("article aside blockquote body button dl div footer header html main nav ol section table td th ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre blockquote".split())


class Element:
    __slots__ = ("tag", "parent", "children", "dropped", "suspect", "points", "text_length", "link_length")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, suspect: str = ""):
        self.tag, self.parent, self.dropped, self.suspect = tag, parent, dropped, suspect
        self.children: list[Element | str] = []
        self.points = 0.0
        self.text_length = self.link_length = 0


def _beside_the_text(tag: str, attributes: list[tuple[str, str | None]], open_element: Element) -> bool:
    """Whether an element can't hold main text, whatever is in it."""
    if tag in DROPPED or any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attributes):
        return True
    if tag == "header":
        while open_element and open_element.tag not in ("article", "main"):
            open_element = open_element.parent
        return open_element is None
    return False


def _suspicion(tag: str, attributes: list[tuple[str, str | None]]) -> str:
    """What the names of an element say about it: ``foreign``, ``place``, ``topic`` or nothing."""
    if tag in ("html", "body", "article", "main"):
        return ""
    found = ""
    for name in " ".join(value or "" for key, value in attributes if key in ("class", "id", "role")).split():
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        if FOREIGN_WORDS.intersection(words):
            return "foreign"
        if PLACE_WORDS.intersection(words) or {"side", "bar"}.issubset(words) or words and words[-1] in TOPIC_WORDS:
            found = "place"
        elif TOPIC_WORDS.intersection(words):
            found = found or "topic"
    return found


class TreeBuilder(HTMLParser):
    """Builds the tree, ending elements whose closing tag is missing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_open({"p"} | (HEADINGS if tag in HEADINGS else set()), SCOPES)
        if tag in CLOSES:
            self._end_open(CLOSES[tag], {"table", "ul", "ol", "dl", "select"})
        if tag in VOID:
            self.open.children.append(Element(tag, self.open))
            return
        made = Element(tag, self.open, _beside_the_text(tag, attributes, self.open), _suspicion(tag, attributes) if attributes else "")
        self.open.children.append(made)
        self.open = made

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self._end_open({tag}, frozenset() if tag in SCOPES else SCOPES)

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)

    def _end_open(self, tags: set[str], until: frozenset[str] | set[str]) -> None:
        at = self.open
        while at.parent is not None:
            if at.tag in tags:
                self.open = at.parent
                return
            if at.tag in until:
                return
            at = at.parent


def _in_order(top: Element) -> list[Element]:
    """Elements below and with ``top`` that aren't dropped, parents first."""
    found, waiting = [], [top]
    while waiting:
        element = waiting.pop()
        if not element.dropped:
            found.append(element)
            waiting += [c for c in reversed(element.children) if not isinstance(c, str)]
    return found


def _blocks(top: Element) -> list[str]:
    """Lines of text in page order: white space within one is a single space, and none is empty."""
    lines: list[list[str]] = [[]]
    waiting: list[Element | str | None] = [top]
    while waiting:
        item = waiting.pop()
        if item is None:
            lines.append([])
        elif isinstance(item, str):
            lines[-1].append(item)
        elif item.tag == "br":
            lines[-1].append(" ")
        elif not item.dropped:
            block = item.tag in BLOCKS
            if block:
                lines.append([])
                waiting.append(None)
            waiting.extend(reversed(item.children))
    return [line for parts in lines if (line := " ".join("".join(parts).split()))]


def _measure(root: Element) -> list[Element]:
    """Set how much text, and how much text in links, every element holds; elements that aren't dropped, parents first."""
    elements = _in_order(root)
    for element in elements:
        element.text_length = element.link_length = 0
    for element in reversed(elements):
        element.text_length += sum(len(c.strip()) for c in element.children if isinstance(c, str))
        if element.tag == "a":
            element.link_length = element.text_length
        if element.parent is not None:
            element.parent.text_length += element.text_length
            element.parent.link_length += element.link_length
    return elements


def _mostly_links(element: Element) -> bool:
    return 2 * element.link_length >= element.text_length


def _drop_suspects(elements: list[Element]) -> None:
    """Drop suspected parts, but not those that hold most of the text around them: those are wrappers with such a name."""
    articles = [e for e in elements if e.tag in ("article", "main")]
    wrappers = set()
    for element in articles:
        while element is not None and element not in wrappers:
            wrappers.add(element)
            element = element.parent
    for element in elements:
        if not element.suspect or element in wrappers:
            continue
        around = element.parent
        while around.parent is not None and around.tag not in ("article", "main"):
            around = around.parent
        outside = articles and around.parent is None
        own, whole = (e.text_length - e.link_length for e in (element, around))
        element.dropped = (element.suspect == "foreign" or element.suspect == "place" and (outside or 2 * own <= whole)
                           or element.suspect == "topic" and _mostly_links(element))


def _score(elements: list[Element]) -> list[Element]:
    """Pass each paragraph's points up, discount links, and return the elements that have points."""
    for element in elements:
        holds_text = element.tag in BLOCKS and any(
            isinstance(c, str) and c.strip() or not isinstance(c, str) and c.tag not in BLOCKS and c.text_length for c in element.children)
        if holds_text and element.text_length:
            text = "".join(_blocks(element)) if element.tag in PARAGRAPHS else ""
            points = 1 + text.count(",") + min(element.text_length / 100, 3)
            above = element.parent or element
            while above is not None and points > 0.1:
                above.points += points
                above, points = above.parent, points / 2
    for element in elements:
        element.points *= 1 - element.link_length / max(element.text_length, 1)
    return [e for e in elements if e.points > 0]


def _text_beside(items: list[Element | str]) -> list[str]:
    """Lines of what stands beside the best container: loose text and all elements but those made of links."""
    kept = Element("div", None)
    kept.children = [c for c in items if isinstance(c, str) or c.tag in HEADINGS or c.tag in VOID or not _mostly_links(c)]
    return [line for line in _blocks(kept) if not line.startswith("©")]


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    _drop_suspects(_measure(builder.root))
    scored = _score(_measure(builder.root))
    if not scored:
        return ""
    best = max(scored, key=lambda e: e.points)
    outer = best
    while outer is not None and outer.tag not in ("article", "main"):
        outer = outer.parent
    if outer is not None:  # an article or main element says itself where the text ends
        return "\n".join(_blocks(outer))
    parts, at = deque([_blocks(best)]), best
    while at.parent is not None:
        beside = at.parent.children
        place = next(i for i, c in enumerate(beside) if c is at)
        parts.appendleft(_text_beside(beside[:place]))
        parts.append(_text_beside(beside[place + 1:]))
        at = at.parent
    return "\n".join(line for part in parts for line in part)


def extract_text(pages: DataFrame, html_column: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every page as ``out``, replacing a column of that name.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by a
    line feed in page order. Pages are read whole. NULL, empty and textless pages give an empty text; markup that
    isn't closed is closed where the next block begins. Each row is worked on alone.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None).astype(object)

    return pages.withColumn(out, extract(F.coalesce(F.col(html_column), F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of all stored pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
