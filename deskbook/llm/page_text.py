"""Extract the main text of web pages by scoring the page's tree.

Paragraphs give points for length and commas to the elements around them, less the
share of text in links. The element with the most points is the article; siblings that read
like a part of it are kept with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm.text import read

# Elements that never hold article text.
SKIPPED = {"script", "style", "noscript", "template", "iframe", "svg", "canvas", "object", "head", "title",
           "nav", "footer", "aside", "button", "select", "textarea", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "td", "th", "time", "tt", "u", "var", "wbr"}
# An opening tag closes an open element of these kinds.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
# Words in a class, id or role that mark the parts around an article.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|overlay|"
    r"comments?|disqus|repl(?:y|ies)|sidebar|side|menu|nav\w*|breadcrumbs?|footer|header|masthead|toolbar|"
    r"related|recommended|share|sharing|social|newsletter|subscribe|signup|login|search|widget|navigation|"
    r"complementary|contentinfo|alert)(?:$|[\s_-])", re.I)
# Of these, the parts that are never the article, however much text they hold.
EXTRA = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|comments?|disqus|repl(?:y|ies)|"
    r"related|recommended|newsletter)(?:$|[\s_-])", re.I)
# Inside an article, a paragraph of this name may be part of the text, if it is no list of links.
READ_ON = re.compile(r"(?<!\S)(?:related|recommended)(?!\S)", re.I)
# Names that tell of a layout, such as no-sidebar, and those of an article's own header.
LAYOUT = re.compile(r"(?<!\S)(?:no|has|with|without)[_-]\S+", re.I)
OWN_HEADER = re.compile(r"(?<!\S)(?:entry|post|article|page|content|story)[_-]+header(?!\S)", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
SPACE = re.compile(r"\s+")
OPEN_END = re.compile(r"<[A-Za-z/!?][^<>]*$")


class Node:
    """An element. ``block`` is the nearest one that is not inline, ``beside`` the one next to the best."""
    __slots__ = ("tag", "parent", "skipped", "aside", "article", "block", "link", "weight", "points", "chars", "linked",
                 "dropped", "inside", "beside", "in_text")

    def __init__(self, tag: str, parent: Node | None, skipped: bool, aside: bool = False):
        self.tag, self.parent, self.skipped, self.aside = tag, parent, skipped, aside
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        inline = parent is not None and tag in INLINE
        self.block = parent.block if inline else self
        self.link = tag == "a" or (inline and parent.link)
        self.weight, self.points, self.chars, self.linked = 0.0, 0.0, 0, 0
        self.dropped, self.inside, self.beside, self.in_text = False, False, None, False

    def density(self) -> float:
        """The share of the text outside links. An article counts even if it is all link."""
        outside = 1 - min(1.0, self.linked / max(self.chars, 1))
        return max(outside, 0.1) if self.article else outside


class PageReader(HTMLParser):
    """Collects the page's blocks of text, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = Node("", None, False)
        self.nodes = [self.at]      # each after its parent
        self.open = Counter()       # open elements by tag
        self.blocks: list[tuple[Node, str, int]] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.holder = self.at

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.pieces)).strip()
        if text:
            self.blocks.append((self.holder, text, self.linked))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            self.pieces.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            self.leave({"p"} | CLOSES.get(tag, set()))
        elif tag in CLOSES:
            self.pieces.append(" ")
            self.leave(CLOSES[tag])
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" for k, _ in attrs)
        own_header = bool(OWN_HEADER.search(names))
        names = OWN_HEADER.sub("", LAYOUT.sub("", names))
        aside = tag not in ("html", "body", "article", "main") and bool(names and ASIDE.search(names))
        in_text = tag == "p" and self.at.article and bool(READ_ON.search(names))
        aside = (aside or tag == "form") and not in_text
        skipped = (self.at.skipped or hidden or tag in SKIPPED
                   or (tag == "header" and not self.at.article and not own_header)
                   or (aside and (tag in INLINE or bool(EXTRA.search(names)))))
        self.at = Node(tag, self.at, skipped, aside)
        self.at.in_text = in_text
        self.nodes.append(self.at)
        self.open[tag] += 1

    def leave(self, tags: set[str]) -> None:
        """Close the open elements of these kinds, up to the next block of another kind."""
        if not any(self.open[t] for t in tags):
            return
        node, top = self.at, None
        while node.parent and (node.tag in tags or node.tag in INLINE):
            if node.tag in tags:
                top = node
            node = node.parent
        if top:
            self.close_until(node)

    def close_until(self, node: Node) -> None:
        while self.at is not node:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
        if self.open[tag]:
            node = self.at
            while node.tag != tag:
                node = node.parent
            self.close_until(node.parent)

    def handle_data(self, data):
        if self.at.skipped:
            return
        if not self.pieces:
            self.holder = self.at.block
        self.pieces.append(data)
        if self.at.link:
            self.linked += len(data)


def points_of(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def without_asides(page: PageReader) -> list[tuple[Node, str, int]]:
    """The blocks outside elements named like the parts around an article. An element that
    holds most of the page's text is no such part, whatever its name."""
    for holder, text, _ in page.blocks:
        holder.weight += points_of(text) * (3 if holder.article else 1)
    for node in reversed(page.nodes[1:]):
        node.parent.weight += node.weight
    total = page.nodes[0].weight
    for node in page.nodes[1:]:
        node.dropped = node.parent.dropped or (node.aside and node.weight <= total / 2)
    return [(holder, text, linked) for holder, text, linked in page.blocks
            if not holder.dropped and not (holder.in_text and linked >= len(text) / 4)]


def main_text(html: str | None) -> str:
    """The article of one page, a line per block; empty if there is none."""
    page = PageReader()
    page.feed(OPEN_END.sub("", html or ""))
    page.close()
    page.end_block()
    blocks = without_asides(page)
    for holder, text, linked in blocks:
        node = holder.parent if holder.tag == "p" and holder.parent else holder
        node.points += points_of(text)
        node.chars += len(text)
        node.linked += linked
    # the element around a paragraph gets its points, the next ones less
    for node in reversed(page.nodes[1:]):
        node.parent.points += node.points / 2
        node.parent.chars += node.chars
        node.parent.linked += node.linked
    best, most, seen = None, 0.0, set()
    for holder, _, _ in blocks:
        node = holder
        while node and node not in seen:
            seen.add(node)
            score = node.points * node.density() * (3 if node.tag in ("article", "main") else 1)
            if score > most:
                best, most = node, score
            node = node.parent
    if best is None:
        return ""
    for node in page.nodes:
        node.inside = node is best or bool(node.parent and node.parent.inside)
        if node.parent:
            node.beside = node if node.parent is best.parent else node.parent.beside

    def belongs(holder: Node, text: str, linked: int) -> bool:
        node = holder.beside
        if holder.inside:
            return True
        if node and node is not holder:
            # the headline, or a list that is no menu
            if holder.tag == "h1" or (node.tag in ("ul", "ol") and node.linked < node.chars / 4):
                return True
            return node.points * (1 - node.linked / max(node.chars, 1)) >= most / 5
        return node is holder and (
            holder.tag in HEADINGS or (holder.tag == "p" and len(text) > 80 and linked < len(text) / 4))

    return "\n".join(text for holder, text, linked in blocks if belongs(holder, text, linked))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``pages`` (any columns, among them html), replacing a column of that
    name. A null or empty page has an empty text."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text, na_action=None)

    return pages.withColumn("text", extracted("html"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
