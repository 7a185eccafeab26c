"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a regular expression without alternatives over a page's tokens:
tags, text slots, optional groups and repeated groups. Every page starts as its
own wrapper, in which neighbouring elements of one kind are one repeated group.
Aligning two wrappers merges what they share; what only one of them has becomes
optional, and differing texts become a slot. Merging is done per task first, so
all pages of a host take part without meeting in one place.

The main text of a page is that of its article or main elements. Where they are
missing or hold little, the wrapper of the host shows where its pages carry their
own text. Elements that are menus, adverts, comments and the like by their tag or
their class are left out.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.arrays import grouped
from orderlens.sources.raw import table_path

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|button|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
# An element of the first kind ends when one of the second begins beside it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th", "tr"), "th": ("td", "th", "tr"),
        "option": ("option",)}
# Elements that do not belong to the main text, by tag and by whole name in class, id or role. A name or a form
# is a weak sign: what holds most of the text stays, and so do elements that are made for it.
OTHER_TAGS = frozenset("head nav footer aside dialog menu".split())
MAIN_TAGS = frozenset("html body main article".split())
OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion related replies reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe widget ad-banner ad-container ad-slot ad-unit comment-list comment-respond comments-area cookie-banner cookie-notice "
    "main-navigation nav-links newsletter-signup related-posts share-buttons sidebar-primary site-footer site-header social-links "
    "widget-area".split())
MAX_DEPTH = 100


class Element:
    __slots__ = ("tag", "names", "parts")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.parts = tag, names, []

    def is_other(self, inside: bool) -> bool:
        """Whether the tag says that this is no main text; ``inside``: within an article, whose header is its own."""
        return self.tag in OTHER_TAGS or self.tag == "header" and not inside

    def seems_other(self) -> bool:
        """Whether this is no main text unless it holds most of it."""
        return self.tag == "form" or self.tag not in MAIN_TAGS and not OTHER_NAMES.isdisjoint(self.names.split())

    def size(self, inside: bool) -> int:
        """Characters of text, without elements that are other by their tag."""
        return sum(len(part.strip()) if isinstance(part, str) else 0 if part.is_other(inside) else
                   part.size(inside or part.tag in ("article", "main")) for part in self.parts)

    @property
    def kind(self) -> str:
        return f"{self.tag} {self.names}".rstrip()


def parse(page: str) -> Element:
    """The page as nested elements and texts. Missing end tags are supplied as
    browsers do; beyond 100 levels, tags are left out and their text stays."""
    root = Element("#page")
    stack, at = [root], 0
    for token in TOKENS.finditer(page):
        if token.start() > at:
            stack[-1].parts.append(html.unescape(page[at:token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if tag in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        if tag not in INLINE and tag != "br":
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p" or tag in ENDS.get(stack[depth].tag, ()):
                    del stack[depth:]
                    break
                if stack[depth].tag not in INLINE:
                    break
        names = " ".join(a or b or c for a, b, c in NAMES.findall(token[4])).lower() if token[4] else ""
        element = Element(tag, names)
        if tag in VOID or len(stack) <= MAX_DEPTH:
            stack[-1].parts.append(element)
            if tag not in VOID and not token[4].endswith("/"):
                stack.append(element)
    if at < len(page):
        stack[-1].parts.append(html.unescape(page[at:]))
    return root


def _mark(text: str) -> str:
    """A short text itself, or a checksum of a long one: equal for equal texts only."""
    return text if len(text) <= 80 else f"{hashlib.sha256(text.encode('utf-8', 'replace')).hexdigest()} {len(text)}"


# A wrapper's node: [kind, parts, optional, repeated, text, characters]. The text is
# None where pages differ, which makes it a slot; texts are parts of kind "", and long
# ones are kept as checksums.
def wrapper(element: Element) -> list:
    """The wrapper of one page or element."""
    parts: list = []
    for part in element.parts:
        if isinstance(part, str):
            plain = " ".join(part.split())
            if plain:
                parts.append(["", [], False, False, _mark(plain), len(plain)])
        elif part.tag not in INLINE and part.tag not in VOID:
            parts.append(wrapper(part))
        else:
            parts += wrapper(part)[1]
    return [element.kind, _fold(parts), False, False, None, 0]


def _fold(parts: list) -> list:
    """Neighbours of one kind become one repeated group."""
    folded: list = []
    for part in parts:
        if folded and folded[-1][0] == part[0]:
            folded[-1] = align(folded[-1], part)
            folded[-1][3] = True
        else:
            folded.append(part)
    return folded


def align(one: list, two: list) -> list:
    """The wrapper that matches what either of two nodes of one kind matches."""
    a, b = one[1], two[1]
    if [part[0] for part in a] == [part[0] for part in b]:
        parts = [align(x, y) for x, y in zip(a, b)]
    else:
        parts = _fold(_merge(a, b))
    return [one[0], parts, one[2] or two[2], one[3] or two[3], one[4] if one[4] == two[4] else None, one[5] + two[5]]


def _merge(a: list, b: list) -> list:
    """Two rows of nodes with the most common kinds merged and the others optional."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i][0] == b[j][0] else max(best[i + 1][j], best[i][j + 1])
    parts, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            parts.append(align(a[i], b[j]))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
            parts.append([*a[i][:2], True, *a[i][3:]])
            i += 1
        else:
            parts.append([*b[j][:2], True, *b[j][3:]])
            j += 1
    return parts


def expression(node: list) -> str:
    """A wrapper as a regular expression over tags, with # for a text slot."""
    kind, parts, optional, repeated, text, _ = node
    inner = "".join(map(expression, parts))
    found = f"<{kind}>{inner}</{kind.split()[0]}>" if kind else "#" if text is None else re.escape(text)
    sign = "*" if optional and repeated else "?" if optional else "+" if repeated else ""
    return f"({found}){sign}" if sign else found


def _own_text(node: list, some: bool) -> int:
    """Characters that differ from page to page or that only some pages have, outside
    of menus, adverts and the like."""
    if not node[0]:
        return node[5] if some or node[2] or node[4] is None else 0
    return sum(size for _, size in _main_parts(node, some))


def _main_parts(node: list, some: bool) -> list[tuple[list, int]]:
    """The parts of a node that are not other, with their own text; what seems other
    stays if it holds most of that text."""
    found = []
    for part in node[1]:
        element = Element(*part[0].split(" ", 1)) if part[0] else None
        if element is None or not element.is_other(False):
            found.append((part, _own_text(part, some or node[2]), element is not None and element.seems_other()))
    total = sum(size for _, size, _ in found)
    return [(part, size) for part, size, unsure in found if not unsure or 2 * size > total]


def main_path(node: list) -> list[str]:
    """The kinds of elements that lead to the main text of pages without an article or
    main element: to the lowest one that holds all text of their own."""
    path: list[str] = []
    some = False
    while True:
        rich = [part for part, size in _main_parts(node, some) if size]
        some = some or node[2]
        if len(rich) != 1 or not rich[0][0] or rich[0][0].split()[0] in ("p", "table", "ul", "ol"):
            return path
        node = rich[0]
        path.append(node[0])


def articles(element: Element) -> tuple[list[Element], int]:
    """The outermost article and main elements, and the characters of text outside
    them, both without what is or seems to be other."""
    found, outside = [], 0
    for part in element.parts:
        if isinstance(part, str):
            outside += len(part.strip())
        elif part.tag in ("article", "main") or part.tag != "body" and part.names == "main":
            found.append(part)
        elif not part.is_other(False) and not part.seems_other():
            more, size = articles(part)
            found += more
            outside += size
    return found, outside


def extract(page: str, path: list[str]) -> str:
    """The main text of a page: that of its own article and main elements if they hold
    most of its text, whatever other pages of the host have. Else that of the elements
    that ``path`` leads to, or of as much of the path as the page has."""
    root = parse(page)
    level, outside = articles(root)
    inside = sum(element.size(True) for element in level) > outside
    if not inside:
        level = [root]
        for kind in path:
            below = [part for element in level for part in element.parts if isinstance(part, Element) and part.kind == kind]
            if not below:
                break
            level = below
    pieces: list[str] = []

    def walk(element: Element, inside: bool) -> None:
        for part in element.parts:
            if isinstance(part, str):
                pieces.append(part)
            elif not part.is_other(inside) and not (part.seems_other() and 2 * part.size(inside) <= total):
                apart = part.tag not in INLINE
                pieces.append(" " if apart else "")
                walk(part, inside or part.tag in ("article", "main"))
                pieces.append(" " if apart else "")

    total = sum(element.size(inside) for element in level)
    for element in level:
        walk(element, inside)
        pieces.append(" ")
    return " ".join("".join(pieces).split())


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per ``host`` of ``pages`` (``host``, ``html``): its ``wrapper`` (JSON)."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                new = wrapper(parse(page.as_py() or ""))
                found[host] = align(found[host], new) if host in found else new
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())],
            ["host", "wrapper"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, "key"):
            found: dict[str, list] = {}
            for host, text in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                new = json.loads(text)
                found[host] = align(found[host], new) if host in found else new
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())],
                ["host", "wrapper"])

    schema = "host string, wrapper string"
    partial = pages.select("host", "html").mapInArrow(fold, schema)
    return (partial.select(F.xxhash64("host").alias("key"), "host", "wrapper").repartition("key")
            .sortWithinPartitions("key", "wrapper").mapInArrow(unite, schema))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each row of ``pages`` (``page_id``,
    ``url``, ``html``).

    Character references are decoded, white space becomes single spaces, and blocks
    are joined by one. The text is empty for a page without any, such as a null one.
    Pages without a host in their ``url`` share a wrapper.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def text_at(page: pa.Array, path: pa.Array) -> pa.Array:
        return pa.array([extract(x.as_py() or "", y or []) for x, y in zip(page, path.to_pylist())], pa.string())

    find_path = F.udf(lambda text: main_path(json.loads(text)), "array<string>")
    paths = infer_wrappers(pages).select("host", find_path("wrapper").alias("path"))
    return pages.join(paths, "host", "left").select("page_id", "url", F.arrow_udf(text_at, "string")("html", "path").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_texts(spark.read.parquet(table_path(data_dir, "pages"))).withColumn(
        "n_chars", F.char_length("text").cast("long"))
