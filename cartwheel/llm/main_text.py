"""Main text of web pages by wrapper induction.

Pages of one host share a template.  A few pages of each host are aligned node by node
with simple tree matching; nodes whose text stays the same are the template, those whose
text varies are slots.  Each page is then aligned with its host's template, and its main
text is what stands in slots, without the parts that are never content.
"""

from __future__ import annotations

import functools
import html as _html
import itertools
import json
import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.url_filter import url_parts
from cartwheel.plans.common import materialize

#: A node is template if its text is equal in so many pages at least, and in this share of them.
LEAST_PAGES, CONSTANT = 3, 0.8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Tags inside a line of text.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Parts that are never the main text, by tag and by words in class, id or role.
_APART = frozenset("nav footer aside form button head menu dialog".split())
_APART_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu nav navbar navigation newsletter notice popup promo promoted related replies reply respond "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_MAIN = frozenset("article main".split())
#: Parts that may wrap a whole page, and names for what readers write, which never do.
_WRAPS = frozenset("form dialog div section table td".split())
_READERS = frozenset("comment comments disqus replies reply respond".split())
#: First words of names that only tell how a page is laid out, such as ``no-sidebar``.
_LAYOUT = frozenset("has hide no not with without".split())

#: Blocks nested deeper count as part of the block at this depth.
DEEPEST = 150
#: Templates are broadcast if they have at most this many characters together.
BROADCAST = 50_000_000


class Node:
    """A block of a page: what it is, its pieces of text, and the blocks within.

    ``size`` and ``linked`` count the letters of all its text and of that in links, and
    ``wraps`` tells that it may be set apart by mistake, holding the article itself.
    """

    __slots__ = ("key", "parts", "children", "apart", "main", "inside", "wraps", "size", "linked", "links")

    def __init__(self, key: str, apart: bool = False, main: bool = False, inside: bool = False, wraps: bool = False):
        self.key, self.apart, self.main, self.inside, self.wraps = key, apart, main, inside, wraps
        self.parts: list = []
        self.children: list[Node] = []
        self.size = self.linked = self.links = 0

    def add(self, text: str, link: bool) -> None:
        self.parts.append(_html.unescape(text))
        letters = len(text) - text.count(" ") - text.count("\n")
        self.size += letters
        if link and letters:
            self.linked += letters
            self.links += 1

    def text(self) -> str:
        """The block's own text, without that of blocks within."""
        return " ".join("".join(p if isinstance(p, str) else " " for p in self.parts).split())


def _names_of(attributes: str) -> tuple[str, set[str]]:
    """The class, id and role of a tag, and the words in them that tell what it is."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
    words = [re.split(r"[^a-z]+", name) for name in names.split()]
    return names, {w for parts in words if parts[0] not in _LAYOUT for w in parts}


def parse(page: str) -> Node:
    """The tree of a page's blocks; tags left open close with their parent."""
    root = Node("page")
    nodes = [root]
    open_: list[tuple[str, Node]] = [("page", root)]
    at, link = 0, False
    for token in _TOKEN.finditer(page):
        node = open_[-1][1]
        if token.start() > at:
            node.add(page[at:token.start()], link)
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            link = not token[2]
        if not tag or tag in _INLINE:
            continue
        if tag in _VOID:
            node.parts.append(" ")
        elif token[2]:
            depth = next((d for d in range(len(open_) - 1, 0, -1) if open_[d][0] == tag), 0)
            if depth:
                del open_[depth:]
                node.parts.append(" ")
        else:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and open_[-1][0] in (tag, "p"):
                open_.pop()
                node = open_[-1][1]
            if len(open_) > DEEPEST:
                node.parts.append(" ")
                open_.append((tag, node))
                continue
            names, words = _names_of(token[4]) if token[4] else ("", set())
            named = bool(words & _APART_NAMES) and tag not in ("html", "body")
            new = Node(f"{tag} {names}".strip(), tag in _APART or named or tag == "header" and not node.inside,
                       tag in _MAIN or "main" in words and not named, node.inside, tag in _WRAPS and not words & _READERS)
            new.inside = node.inside or new.main
            node.parts.append(new)
            node.children.append(new)
            nodes.append(new)
            open_.append((tag, new))
    if at < len(page):
        open_[-1][1].add(page[at:], link)
    _set_apart(nodes)
    return root


def _set_apart(nodes: list[Node]) -> None:
    """Keep what holds the article, and set menus apart: lists outside it with nothing but links."""
    holds = set()
    for node in reversed(nodes):
        for child in node.children:
            node.size += child.size
            node.linked += child.linked
            node.links += child.links
        if node.main or any(id(c) in holds for c in node.children):
            holds.add(id(node))
    for node in nodes:
        if node.apart and node.wraps:
            node.apart = not (id(node) in holds or not holds and 5 * node.size > 4 * nodes[0].size)
        elif not node.inside and node.links > 1 and node.linked == node.size < nodes[0].size:
            node.apart = True


def _in_order(left: tuple[int, ...], worth: Callable[[int], np.ndarray], width: int) -> list[tuple[int, int]]:
    """The pairs of places in ``left`` and columns, both rising, with the most worth together.

    ``worth`` gives the worth of an entry of ``left`` with each column.

    Only some rows of the table of best totals are kept, and those between them are worked
    out again on the way back, so that long lists need little memory.
    """
    def below(top: np.ndarray, entry: int) -> np.ndarray:
        best = top.copy()
        np.maximum(top[1:], top[:-1] + worth(entry), out=best[1:])
        return np.maximum.accumulate(best)
    step = math.isqrt(len(left)) + 1
    kept = [np.zeros(width + 1, np.int64)]
    for low in range(0, len(left), step):
        kept.append(functools.reduce(below, left[low:low + step], kept[-1]))
    pairs, j = [], width
    for k in reversed(range(len(kept) - 1)):
        rows = list(itertools.accumulate(left[k * step:(k + 1) * step], below, initial=kept[k]))
        for i in range(len(rows) - 1, 0, -1):
            if rows[i][j] > rows[i - 1][j]:
                j = int(np.searchsorted(rows[i], rows[i][j])) - 1
                pairs.append((k * step + i - 1, j))
    return pairs[::-1]


def align(a, b) -> tuple[int, list]:
    """Simple tree matching: the most nodes that two trees share in order, and their pairs.

    Blocks of the same form, which is their key and the forms within, are compared once.  Equal
    forms at both ends of two lists belong together in a best match, so only what lies between
    them is searched.
    """
    numbers: dict[tuple, int] = {}
    sizes: list[int] = []
    of: dict[int, int] = {}

    def number(node) -> int:
        form = (node.key, *map(number, node.children))
        if form not in numbers:
            numbers[form] = len(sizes)
            sizes.append(1 + sum(sizes[c] for c in form[1:]))
        of[id(node)] = numbers[form]
        return numbers[form]
    number(a), number(b)
    forms = list(numbers)

    @functools.cache
    def match(p: int, q: int) -> tuple[int, list[tuple[int, int]]]:
        """Nodes that two forms share, and which of the blocks right within them belong together."""
        x, y = forms[p][1:], forms[q][1:]
        if p == q:
            return sizes[p], [(i, i) for i in range(len(x))]
        least = min(len(x), len(y))
        start = next((k for k in range(least) if x[k] != y[k]), least)
        end = next((k for k in range(least - start) if x[-1 - k] != y[-1 - k]), least - start)
        pairs = [(i, i) for i in range(start)]
        left, right = x[start:len(x) - end], y[start:len(y) - end]
        if left and right:
            kinds, place = np.unique(right, return_inverse=True)
            same: dict[str, list[tuple[int, int]]] = {}
            for k, g in enumerate(kinds.tolist()):
                same.setdefault(forms[g][0], []).append((k, g))

            @functools.lru_cache(maxsize=64)
            def worth(f: int) -> np.ndarray:
                shared = np.zeros(len(kinds), np.int64)
                for k, g in same.get(forms[f][0], ()):
                    shared[k] = match(f, g)[0]
                return shared[place]
            pairs += [(start + i, start + j) for i, j in _in_order(left, worth, len(right))]
        pairs += [(len(x) - k, len(y) - k) for k in range(end, 0, -1)]
        return 1 + sum(match(x[i], y[j])[0] for i, j in pairs), pairs

    out, todo = [], [(a, b)]
    while todo:
        p, q = todo.pop()
        out.append((p, q))
        todo += [(p.children[i], q.children[j]) for i, j in reversed(match(of[id(p)], of[id(q)])[1])]
    return len(out), out


class Part:
    """A template node: the text that stays the same there, if any."""

    __slots__ = ("key", "same", "children")

    def __init__(self, key: str, same: str | None, children: list):
        self.key, self.same, self.children = key, same, children


def induce(pages: list[str]) -> str:
    """The template of several pages of a host as JSON; empty if there are too few different ones."""
    trees = [parse(p) for p in sorted(set(pages))]
    if len(trees) < LEAST_PAGES:
        return ""
    first = min(trees, key=lambda t: len(t.children))
    texts: dict[int, list[str]] = {}
    for tree in trees:
        for node, other in align(first, tree)[1]:
            texts.setdefault(id(node), []).append(other.text())

    def build(node: Node) -> list:
        seen = texts.get(id(node), [])
        top = max(set(seen), key=seen.count, default="")
        same = top if seen.count(top) >= max(LEAST_PAGES, CONSTANT * len(trees)) else None
        return [node.key, same or None, [build(c) for c in node.children]]
    return json.dumps(build(first))


@functools.lru_cache(maxsize=256)
def _template(stored: str) -> Part:
    def build(part: list) -> Part:
        return Part(part[0], part[1], [build(c) for c in part[2]])
    return build(json.loads(stored))


def extract(page: str, template: str = "") -> str:
    """Main text of a page: blocks in order, joined by one space, each with single spaces."""
    root = parse(page)
    fixed = set()
    if template:
        fixed = {id(node) for part, node in align(_template(template), root)[1] if part.same and part.same == node.text()}

    def holds(node: Node) -> bool:
        return not node.apart and (node.main or any(map(holds, node.children)))

    def read(node: Node, inside: bool) -> Iterator[str]:
        if node.apart:
            return
        inside = inside or node.main
        for part in node.parts:
            if isinstance(part, Node):
                yield " "
                yield from read(part, inside)
                yield " "
            elif inside and id(node) not in fixed:
                yield part
    return " ".join("".join(read(root, not holds(root))).split())


def templates(pages: DataFrame, sample: int = 8) -> DataFrame:
    """``host, template`` learned from at most ``sample`` pages of each host, picked by a hash."""
    host, _ = url_parts(F.col("url"))
    order = F.xxhash64("html")
    picked = (pages.where("html <> ''").select(host.alias("host"), F.struct(order.alias("order"), "html").alias("page"))
              .groupBy("host", F.pmod("page.order", F.lit(sample)).alias("slot")).agg(F.min("page").alias("page")))

    @F.pandas_udf("string")
    def learn(groups: pd.Series) -> pd.Series:
        return pd.Series([induce(list(g)) for g in groups])
    return (picked.groupBy("host").agg(F.collect_list("page.html").alias("pages"))
            .where(F.size("pages") >= LEAST_PAGES).select("host", learn("pages").alias("template")).where("template <> ''"))


def main_text(pages: DataFrame, sample: int = 8) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``, from the whole html.

    Pages without html, or with nothing but menus and the like, have an empty text.  Pages
    without a host, and those of hosts with few pages, are read without a template.
    Repeated rows stay; other columns are not read.
    """
    host, _ = url_parts(F.col("url"))
    known = materialize(pages.sparkSession, templates(pages, sample), "templates")
    # Otherwise the pages are shuffled by host, where adaptive execution splits large hosts.
    if (known.agg(F.sum(F.length("template"))).first()[0] or 0) <= BROADCAST:
        known = F.broadcast(known)
    joined = pages.select("page_id", "url", "html", host.alias("host")).join(known, "host", "left")

    @F.pandas_udf("string")
    def read(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([extract(h or "", t or "") for h, t in zip(html, template)], dtype=object)
    return (joined.select("page_id", "url", read("html", "template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
