"""Main text of web pages by composite text density.

Every block element of a page gets a density: its characters per tag,
adjusted for links.  The subtree whose children's densities have the largest
sum holds the main text.  The least density on the path from the body down
to it is the threshold that other parts of the page must reach to be kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tardy.session import ship_package
from tardy.tables import table_path

# A quote opens a value only right after "="; elsewhere it is an ordinary character of the tag.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
      | <(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b{ATTRIBUTES}(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>{ATTRIBUTES})(?:>|\Z)
      | </?[a-z][^>]*\Z""",
    re.I | re.S | re.X)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A new block ends an open paragraph; these also end an open element of their own kind.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
               "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("ul ol dl table article section div body main".split())
# Elements, and words of class, id or role, that mark what surrounds an article.
SURROUNDINGS = set("head nav header footer aside form button select menu dialog object".split())
SURROUNDING_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar "
    "menu nav navbar navigation breadcrumb breadcrumbs header footer notice cookie cookies consent popup "
    "modal newsletter subscribe signup login share sharing social related recommended comment comments "
    "disqus replies respond widget alert complementary contentinfo search toolbar pagination".split())
# Such parts can hold more text than the article: they are kept only around a page's title or main part.
WORDY = set("cookie cookies consent notice comment comments disqus replies respond".split())
# With one of these, a name such as "with-sidebar" tells what an element has, not what it is.
POSSESSIVE = set("with without has no hide show".split())
# Words that say where or in what form surroundings stand.
FILLERS = set("area block bottom box button buttons container content form global inner left links list main outer "
              "page posts primary right secondary section site slot text thread top unit wrapper".split())
ROOTS = {"html", "body", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# These hold an article's text: an id on them is a place to link to.
PROSE = HEADINGS | {"p", "pre", "blockquote", "figure", "li", "dt", "dd", "td", "th", "tr", "table"}


def named_surroundings(tag: str, attrs: str) -> tuple[set[str], set[str]]:
    """Words for surroundings in an element's class or role, and in its id.

    Only labels that say what the element is count.  An id often names a topic:
    it counts if it has no other words, and never on headings and paragraphs.
    Neither do other labels on headings.  Within a line, a class may name a
    value, such as a share price, so there too all words have to fit.
    """
    by_class, by_id = set(), set()
    for name, value in ATTRIBUTE.findall(attrs):
        name = name.lower()
        if name not in ("class", "role", "id") or tag in HEADINGS or name == "id" and tag in PROSE:
            continue
        for label in value.strip("\"'").split():
            words = {w.lower() for w in LABEL_WORD.findall(label)}
            whole = words <= SURROUNDING_WORDS | FILLERS
            if words.isdisjoint(POSSESSIVE) and (whole or name != "id" and tag not in INLINE):
                (by_id if name == "id" else by_class).update(words & SURROUNDING_WORDS)
    return by_class, by_id


class Page:
    """Block elements of a page in page order, with their text.

    Node 0 is the page.  ``blocks`` holds (node, text) for each stretch of text
    between two block boundaries.
    """

    def __init__(self, html: str):
        self.tag, self.parent, self.outside = ["body"], [-1], [False]
        self.named: list[set[str]] = [set()]  # surroundings that an element's class or role names
        self.named_by_id: list[set[str]] = [set()]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [0], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self._stack: list[tuple[str, int]] = [("body", 0)]
        self._open: Counter[str] = Counter()  # elements of the stack by name, without the page
        self._muted: int | None = None  # place in the stack of an open inline advert or the like
        self._text: list[str] = []
        self._links = 0
        at = 0
        for token in TOKEN.finditer(html):
            self._add(html[at:token.start()])
            at = token.end()
            if token["tag"]:
                self._element(token["tag"].lower(), token["attrs"], bool(token["end"]))
        self._add(html[at:])
        self._flush()
        if any(self.named) or any(self.named_by_id):
            self._judge_ids()
            self._exclude_named()
        self._add_up()

    def _add_up(self) -> None:
        """Add the counts of every element to those around it."""
        for node in range(len(self.tag) - 1, 0, -1):
            if not self.outside[node]:
                for counts in (self.chars, self.tags, self.link_chars, self.link_tags):
                    counts[self.parent[node]] += counts[node]

    def _judge_ids(self) -> None:
        """Let an id in an article count only where the element also looks like surroundings.

        It does if it holds a form or comments, or if half of its text is links.
        """
        if not any(self.named_by_id):
            return
        chars, links = list(self.chars), list(self.link_chars)
        telling = [tag == "form" or bool(named & WORDY) for tag, named in zip(self.tag, self.named)]
        for node in range(len(self.tag) - 1, 0, -1):
            parent = self.parent[node]
            chars[parent] += chars[node]
            links[parent] += links[node]
            telling[parent] |= telling[node]
        in_article = [False] * len(self.tag)
        for node in range(1, len(self.tag)):
            in_article[node] = in_article[self.parent[node]] or self.tag[self.parent[node]] == "article"
            by_id = self.named_by_id[node]
            if by_id and (not in_article[node] and self.tag[node] != "section" or telling[node]
                          or 2 * links[node] >= chars[node] or self.tag[node] == "div" and by_id & WORDY):
                self.named[node] = self.named[node] | by_id

    def _exclude_named(self) -> None:
        """Put elements outside whose labels name surroundings, but none that holds the densest subtree."""
        titled = [tag in ("h1", "main") for tag in self.tag]
        for node in range(len(self.tag) - 1, 0, -1):
            titled[self.parent[node]] |= titled[node]
        own, tags_only = [self.chars, self.tags, self.link_chars, self.link_tags], self.outside
        self.outside = self._inherited([out or bool(named & WORDY) and not title for out, named, title in
                                        zip(tags_only, self.named, titled)])
        self.chars, self.tags, self.link_chars, self.link_tags = (list(counts) for counts in own)
        self._add_up()
        holders = set(self.path(self.densest(self.densities())))
        self.chars, self.tags, self.link_chars, self.link_tags = own
        self.outside = self._inherited([out or bool(named) and node not in holders for node, (out, named) in
                                        enumerate(zip(tags_only, self.named))])

    def _inherited(self, outside: list[bool]) -> list[bool]:
        for node in range(1, len(outside)):
            outside[node] |= outside[self.parent[node]]
        return outside

    def _add(self, text: str) -> None:
        if text and self._muted is None:
            text = unescape(text)
            self._text.append(text)
            if self._links:
                self.link_chars[self._stack[-1][1]] += len(text.strip())

    def _flush(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            self._text = []
            if text:
                node = self._stack[-1][1]
                self.chars[node] += len(text)
                self.blocks.append((node, text))

    def _element(self, tag: str, attrs: str, end: bool) -> None:
        if tag not in INLINE:
            self._flush()
        if end:
            if self._open[tag]:
                depth = len(self._stack) - 1
                while self._stack[depth][0] != tag:
                    depth -= 1
                self._pop(depth)
            return
        if tag in VOID:
            self.tags[self._stack[-1][1]] += 1
            return
        if tag in INLINE:
            node = self._stack[-1][1]
            self.tags[node] += 1
            self.link_tags[node] += tag == "a"
            self._links += tag == "a"
            if self._muted is None and attrs and any(named_surroundings(tag, attrs)):
                self._muted = len(self._stack)
            self._push(tag, node)
            return
        self._muted = None  # an inline element left open does not reach into the next block
        ends = SELF_ENDING.get(tag, set()) | {"p"}
        for depth in range(len(self._stack) - 1, 0, -1) if any(self._open[name] for name in ends) else ():
            name = self._stack[depth][0]
            if name in ends:
                self._pop(depth)
                break
            if name in SCOPES:
                break
        parent = self._stack[-1][1]
        self.tag.append(tag)
        self.parent.append(parent)
        self.outside.append(self.outside[parent] or tag in SURROUNDINGS)
        by_class, by_id = named_surroundings(tag, attrs) if attrs and tag not in ROOTS else (set(), set())
        self.named.append(by_class)
        self.named_by_id.append(by_id)
        for counts, first in ((self.chars, 0), (self.tags, 1), (self.link_chars, 0), (self.link_tags, 0)):
            counts.append(first)
        self._push(tag, len(self.tag) - 1)

    def _push(self, tag: str, node: int) -> None:
        self._stack.append((tag, node))
        self._open[tag] += 1

    def _pop(self, depth: int) -> None:
        for name, _ in self._stack[depth:]:
            self._open[name] -= 1
            self._links -= name == "a"
        if self._muted is not None and self._muted >= depth:
            self._muted = None
        del self._stack[depth:]

    def density(self, node: int) -> float:
        """Characters per tag, lower the more of them are links."""
        chars, tags = self.chars[node], max(self.tags[node], 1)
        if not chars:
            return 0.0
        links, link_tags = max(self.link_chars[node], 1), max(self.link_tags[node], 1)
        plain = max(chars - self.link_chars[node], 1)
        share = self.link_chars[0] / max(self.chars[0], 1)
        base = math.log(chars / plain * links + share * chars + math.e)
        adjusted = math.log(max(chars / links * tags / link_tags, 1.0)) / math.log(max(base, 1.001))
        return chars / tags * adjusted

    def densities(self) -> list[float]:
        return [0.0 if out else self.density(node) for node, out in enumerate(self.outside)]

    def densest(self, density: list[float]) -> int:
        """The element whose children's densities have the largest sum."""
        sums = [0.0] * len(density)
        for node in range(1, len(density)):
            sums[self.parent[node]] += density[node]
        return max(range(len(sums)), key=lambda n: (sums[n], -n))

    def path(self, node: int) -> list[int]:
        """``node`` and all elements around it."""
        path = [node]
        while path[-1]:
            path.append(self.parent[path[-1]])
        return path


def main_text(html: str | None) -> str:
    """The text of the densest part of a page, its blocks joined by one space."""
    if not html:
        return ""
    page = Page(html)
    density = page.densities()
    best = page.densest(density)
    path = page.path(best)
    threshold = min(density[n] for n in path)
    # An article counts as a whole, however its sections are nested.
    best = next((n for n in reversed(path) if page.tag[n] in ("article", "main")), best)
    own = set(path)
    kept = [False] * len(density)
    for node in range(len(density)):
        parent = page.parent[node]
        titles = page.tag[node] in HEADINGS and parent in own
        dense = node not in own and density[node] >= threshold > 0
        kept[node] = not page.outside[node] and bool(
            node == best or node and kept[parent] or titles or dense)
    return " ".join(text for node, text in page.blocks
                    if kept[node] or node in own and not page.outside[node])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  Character references are decoded and
    white space inside a block becomes one space.  A null, empty or tag-only
    page has the text "".  Repeated rows each return their own result.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
