"""The main text of web pages, with each host's pages agreeing on where it stands.

Every page names the container of its whole main text, as a path of tags and classes
with numbers left out. The pages of a host vote on these paths, and
all of them are read again by the winning one; a page with little text there, or
without a host, goes by its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, text_of

#: A quote opens a value only after an equals sign; any other belongs to the tag, which ends at the next ``>``.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
#: Elements that never belong to the main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
#: Words that say the same in a class, id or role, at its beginning or end: ``comment-list``, ``user-comments``.
ASIDE_WORD = re.compile(
    r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo[a-z]*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget"
)
#: With one of these at either end a name describes the page around it: ``with-sidebar``, ``comments-open``.
STATE_WORDS = {"no", "not", "with", "without", "has", "is", "hide", "show", "open", "closed", "enabled", "disabled", "on", "off"}
WORDS_OF_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that are no asides, whatever their names say.
NEVER_ASIDE = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"main", "article", "section", "div", "table", "tbody", "tr", "td", "ul", "ol", "dl", "blockquote", "figure", "center"} | ASIDE
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: The search for the main text starts at the innermost container with this share of the page's text.
MOST = 0.6
#: Share of a page's distinct words that the host's path must hold to be used for it.
FAIR = 0.5


def _names_aside(name: str) -> bool:
    """Whether a class, id or role names an aside."""
    words = [w.lower() for w in WORDS_OF_NAME.findall(name)]
    ends = {words[0], words[-1]} if words else set()
    return not ends & STATE_WORDS and any(map(ASIDE_WORD.fullmatch, ends))


class Page:
    """A page's text outside of asides, in page order, on the tree of its containers.

    Containers with the same path of tags and classes are one node. Parents come before
    their children, so sums over whole branches take one pass, however deep the page is.
    An aside by name, or a form, that holds most of the page's running text is none,
    unless it stands apart from the page's article or main element.
    """

    def __init__(self, html: str) -> None:
        self.parent, self.step, self.depth = [0], [""], [0]
        self.known: dict[tuple[int, str], int] = {}
        self.marked = [False]  # inside of an article or main element
        self.parts: list[tuple[int, str]] = []
        found, doubts = self._read(html)

        running = [0] * len(doubts)
        for _, text, linked, doubt in found:
            running[doubt] += 0 if linked else len(text.strip())
        for n in range(len(doubts) - 1, 0, -1):
            running[doubts[n]] += running[n]
        kept = [True] * len(doubts)
        for n in range(1, len(doubts)):
            kept[n] = kept[doubts[n]] and 2 * running[n] > running[0]
        marked = any(self.marked[node] and text.strip() for node, text, _, _ in found)

        size = len(self.parent)
        self.text, links = [0] * size, [0] * size
        for node, text, linked, doubt in found:
            if not doubt or (kept[doubt] and (self.marked[node] or not marked)):
                self.parts.append((node, text))
                (links if linked else self.text)[node] += len(text.strip())
        # of each branch: its characters, its nodes with text and those of them that are mostly links
        self.size = [a + b for a, b in zip(self.text, links)]
        self.filled = [int(s > 0) for s in self.size]
        self.linked = [int(b > a) for a, b in zip(self.text, links)]
        for n in range(size - 1, 0, -1):
            for sums in (self.size, self.filled, self.linked):
                sums[self.parent[n]] += sums[n]

    def _node(self, parent: int, name: str, classes: str) -> int:
        step = re.sub(r"\d+", "0", f"{name}.{classes}" if classes else name).replace(">", "")
        node = self.known.setdefault((parent, step), len(self.parent))
        if node == len(self.parent):
            self.parent.append(parent)
            self.step.append(step)
            self.depth.append(self.depth[parent] + 1)
            self.marked.append(self.marked[parent] or name in ("article", "main"))
        return node

    def _read(self, html: str) -> tuple[list[tuple[int, str, bool, int]], list[int]]:
        """Pieces of text with their node, whether they are links, and the innermost doubtful
        aside around them (0: none); and for each doubtful aside the one around it."""
        found: list[tuple[int, str, bool, int]] = []
        doubts = [0]
        open_tags: list[tuple[str, int, int, bool]] = []  # tag, node and doubtful aside around it, whether it is surely an aside
        still_open: Counter[str] = Counter()
        node, doubt, hidden, at, linked = 0, 0, 0, 0, False

        def add(text: str) -> None:
            if text and not hidden:
                found.append((node, text, linked, doubt))

        while tag := TAG.search(html, at):
            add(unescape(html[at : tag.start()]))
            at, name = tag.end(), (tag[2] or "").lower()
            if not name:
                continue
            if name not in INLINE:
                add(" ")
                linked = linked and not tag[1]  # a link left open ends with its block
            elif name == "a":
                linked = not tag[1] and "href" in tag[3].lower()
            if tag[1]:
                closing = still_open[name] > 0
                while closing:
                    last, node, doubt, sure = open_tags.pop()
                    still_open[last] -= 1
                    hidden -= sure
                    closing = last != name
            elif name in RAW:
                close = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = close.end() if close else len(html)
            elif name not in VOID and not tag[3].endswith("/"):
                names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(tag[3])} if tag[3] else {}
                sure = name in ASIDE and name != "form"
                doubtful = name == "form" or (not sure and name not in NEVER_ASIDE and any(map(_names_aside, " ".join(names.values()).split())))
                if name not in CONTAINERS and not doubtful:
                    continue
                open_tags.append((name, node, doubt, sure))
                still_open[name] += 1
                hidden += sure
                node = self._node(node, name, ".".join(sorted(names.get("class", "").split())))
                if doubtful:
                    doubts.append(doubt)
                    doubt = len(doubts) - 1
        add(unescape(html[at:]))
        return found, doubts

    def _way(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        way = [node]
        while way[-1]:
            way.append(self.parent[way[-1]])
        return way[::-1]

    def path(self, node: int) -> str:
        return ">".join(self.step[n] for n in self._way(node)[1:])

    def find(self, path: str) -> int | None:
        node: int | None = 0
        for step in path.split(">") if path else ():
            node = self.known.get((node, step))
            if node is None:
                return None
        return node

    def whole(self, node: int) -> int:
        """The container of the whole text of which ``node`` holds most.

        That is the article or main element around it. Without one, and from an article up to
        its main element, it is the outermost parent that adds running text: paragraphs of its
        own, or other containers none of which is mostly links.
        """
        way = self._way(node)
        tags = [self.step[n].split(".")[0] for n in way]
        main = tags.index("main") if "main" in tags else None
        if "article" in tags:
            at = tags.index("article")
            top = at if main is None or main > at else main
        elif main is not None:
            return way[main]
        else:
            at, top = len(way) - 1, 0
        for n in range(at - 1, top - 1, -1):
            filled, linked = (sums[way[n]] - sums[way[at]] for sums in (self.filled, self.linked))
            if self.text[way[n]] or (filled and not linked):
                at = n
            elif filled:
                break
        return way[at]

    def main(self) -> int | None:
        """The page's own container of its whole main text; None without text."""
        if not self.size[0]:
            return None
        return self.whole(max((n for n, size in enumerate(self.size) if size >= MOST * self.size[0]), key=self.depth.__getitem__))

    def under(self, node: int, apart: int | None = None) -> str:
        """Text under ``node``, but not under ``apart``. White space is one space, also between blocks."""
        inside = [n == node for n in range(len(self.parent))]
        for n in range(node + 1, len(inside)):
            inside[n] = inside[self.parent[n]] and n != apart
        return " ".join("".join(text if inside[n] else " " for n, text in self.parts).split())


def main_path(html: str) -> str | None:
    """The path of the container with the page's whole main text; None without text."""
    page = Page(html)
    node = page.main()
    return None if node is None else page.path(node)


def text_under(html: str, path: str | None) -> str:
    """Text under ``path``, or under the page's own main path if too little stands there.

    Enough is ``FAIR`` of the page's distinct words, so that a notice that says the same
    over and over does not count for much. If the page's own main path lies around
    ``path``, what it adds belongs to the article, unless it is such a notice.
    """
    page = Page(html)
    own = page.main()
    if own is None:
        return ""
    node = page.find(path) if path is not None else None
    if node is not None and node != own:
        text = page.under(node)
        if text and len(set(text.split())) >= FAIR * len(set(page.under(0).split())):
            added = page.under(own, apart=node).split() if own in page._way(node) else []
            if len(set(added)) ** 2 <= len(added):  # running text of n words has far more than the root of n different ones
                return text
    return page.under(own)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Every page's key, url, main ``text`` and its length ``n_chars`` in code points.

    Pages without text, empty or null ones give an empty text. Pages whose url
    names no host go by their own path. Repeated pages are returned, and vote, each.
    Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), host.alias("host"), text_of(html).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("host"), pa.array([main_path(h) for h in b.column("html").to_pylist()], pa.string())], ["host", "path"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [text_under(h, p) for h, p in zip(b.column("html").to_pylist(), b.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    ballots = rows.select("host", "html").filter("host <> ''").mapInArrow(vote, "host string, path string").filter("path is not null")
    counts = ballots.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    winners = stored(counts.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")), "host-paths")
    texts = rows.join(winners, "host", "left").select("id", "url", "html", "path")
    schema = rows.select("id", "url", F.lit("").alias("text")).schema
    return texts.mapInArrow(read, schema).select(F.col("id").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
