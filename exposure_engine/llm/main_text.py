"""The main text of web pages, found by a style tree of each site.

The element trees of all pages of a host are merged: elements with the same chain of tags,
classes and ids are one node. A node is important if its texts and its surroundings differ from
page to page. For texts spread over n pages, importance is one minus their mean entropy, so a
line that stands on every page counts 0 and one that stands on a single page counts 1. Likewise
for the sequence of elements around it. Markup that names its purpose (`nav`, `article`,
class="cookie-notice") shifts a node's importance past every statistic, which also settles hosts
of which few pages are known. Unimportant nodes are then cut from every page.

Rows of the tree are counted by Spark: copies of a page count once, and a host may hold any
share of the corpus. Each page is read twice, and its text is never shuffled if the list of
unimportant nodes is small enough for Spark to broadcast.

Defined results: a null or empty page has an empty text; pages without a readable host are one
site; an unfinished tag at the end is dropped; if a page has an `article` or `main` element, only
text inside it counts; headings inside count; a column named like the new one is replaced.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from exposure_engine.llm.staging import stored

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 10  # a node on fewer distinct pages is judged by its markup alone
SALTS = 16  # parts into which a host's pages are dealt where Spark joins them by shuffle

# What markup says about an element's place: outside or inside the article.
OUTSIDE, UNKNOWN, INSIDE = -1, 0, 1
_FORM = -2  # outside, unless an article lies in the form, as on sites whose whole page is one
_HEADER = -3  # outside, but for the header of an article

# What class, id or role of an element call things that aren't the article.
NOISE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising aside banner breadcrumb breadcrumbs byline comment comments consent "
    "cookie cookies copyright disclaimer disqus feedback footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promoted recommended related replies reply respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
MAIN_WORDS = frozenset("article body content entry main page post story text wrapper container layout".split())
NOISE_TAGS = frozenset(
    "nav footer aside menu dialog template noscript svg math object audio video canvas select button datalist".split()
)
MAIN_TAGS = frozenset(("article", "main"))
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_SAME = frozenset("li dt dd tr td th p option".split())

_ATTRIBUTES = r"""((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>script|style|textarea|title|xmp|iframe|noembed|noframes)(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</(?P=raw)(?=[\s/>])[^>]*(?:>|\Z)|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_MASK = (1 << 63) - 1


class Piece(NamedTuple):
    """Text between two changes of element. `block` numbers the block it belongs to."""

    text: str
    node: int
    place: int
    surroundings: list[int]
    block: int


def _chained(a: int, b: int) -> int:
    a = (a ^ b) * 0x9E3779B97F4A7C15 & _MASK
    return a ^ a >> 29


def _own_place(tag: str, names: str, attributes: str) -> int:
    whole = {n.lower() for n in names.split()}
    parts = {p.lower() for p in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    if tag in ("html", "body"):
        return UNKNOWN
    if tag in NOISE_TAGS or whole & NOISE_WORDS or _HIDDEN.search(attributes):
        return OUTSIDE
    if tag in MAIN_TAGS or "main" in whole:
        return INSIDE
    if tag == "form":
        return _FORM
    if parts & NOISE_WORDS and not parts & (MAIN_WORDS | {"has", "with", "no"}):
        return OUTSIDE
    return _HEADER if tag == "header" else UNKNOWN


@lru_cache(100_000)
def _label(tag: str, attributes: str) -> tuple[int, int]:
    """Hash of an element's tag and names, without digits, and what they say about its place."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    place = _own_place(tag, names, attributes)
    return zlib.crc32(f"{tag} {place} {re.sub('[0-9]+', '', names)}".encode("utf-8", "replace")), place


def _place(own: int, around: int) -> int:
    if around == OUTSIDE or own == OUTSIDE:
        return OUTSIDE
    if own == _HEADER:
        return around if around == INSIDE else OUTSIDE
    return around if own == UNKNOWN else own


def pieces(html: str, site: int) -> Iterator[Piece]:
    """The texts of a page in order, with the tree node that holds each."""
    # an open element: tag, node, place, nodes of its children
    stack: list[tuple[str, int, int, list[int]]] = [("", site & _MASK, UNKNOWN, [])]
    open_tags: Counter[str] = Counter()
    held: list[str] = []
    around: list[int] = []  # children of the element that holds the current block's parent
    block = at = 0

    def close(tag: str) -> None:
        while True:
            last = stack.pop()[0]
            open_tags[last] -= 1
            if last == tag:
                return

    def flushed() -> Iterator[Piece]:
        text = unescape("".join(held))
        held.clear()
        if text:
            _, node, place, _ = stack[-1]
            yield Piece(text, node, place, around, block)

    while at < len(html):
        found = _MARKUP.search(html, at)
        held.append(html[at : found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            held.append(" ")
            continue
        inline = tag in INLINE
        if not inline:
            yield from flushed()
            block += 1
        if tag in EMPTY:
            continue
        if found["end"]:
            if not open_tags[tag]:
                continue
            if inline:
                depth = len(stack) - 1
                while stack[depth][0] in INLINE and stack[depth][0] != tag:
                    depth -= 1
                if stack[depth][0] != tag:
                    continue
                yield from flushed()
            close(tag)
        else:
            key, own = _label(tag, found["attributes"])
            if inline:
                if own != OUTSIDE:
                    _, node, place, children = stack[-1]
                else:
                    yield from flushed()
                    node, place, children = _chained(stack[-1][1], key), OUTSIDE, []
            else:
                while stack[-1][0] in INLINE:
                    open_tags[stack.pop()[0]] -= 1
                if stack[-1][0] == "p" or (tag in CLOSED_BY_SAME and stack[-1][0] == tag):
                    open_tags[stack.pop()[0]] -= 1
                _, above, place, siblings = stack[-1]
                node, place, children = _chained(above, key), _place(own, place), []
                siblings.append(key)
                around = siblings
            stack.append((tag, node, place, children))
            open_tags[tag] += 1
    yield from flushed()


def _tidy(text: str) -> str:
    return " ".join(text.split())


def _tree_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per page and node that holds text: its surroundings (kind 0) and its texts (kind 1)."""
    columns = ["site", "node", "place", "kind", "feature", "page"]
    for batch in batches:
        rows: list[tuple] = []
        for site, page, html in zip(batch["site"], batch["page"], batch["html"]):
            seen: dict[tuple[int, int], int] = {}
            for piece in pieces(html, site):
                text = _tidy(piece.text)
                if text:
                    key = piece.node, piece.place
                    for child in piece.surroundings if key not in seen else ():
                        seen[key] = _chained(seen.get(key, 0), child)
                    seen.setdefault(key, 0)
                    text = text.encode("utf-8", "replace")
                    rows.append((site, *key, 1, zlib.crc32(text) << 31 ^ zlib.adler32(text), page))
            rows += [(site, *key, 0, feature, page) for key, feature in seen.items()]
            if len(rows) > 50_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)


def node_importance(pages: DataFrame) -> DataFrame:
    """The style tree of every site in pages (site, page, html): per node its importance, 0 to 1
    where the statistic decides, beyond that where markup does, and the number of pages with it."""
    seen = pages.mapInPandas(_tree_rows, "site long, node long, place int, kind int, feature long, page long").distinct()
    features = seen.groupBy("site", "node", "place", "kind", "feature").agg(F.count("*").alias("n"))

    def total(of: str, kind: int) -> F.Column:
        return F.sum(F.when(F.col("kind") == kind, F.expr(of)).otherwise(0))

    nodes = features.groupBy("site", "node", "place").agg(
        total("n", 0).alias("pages"), total("n * ln(n)", 0).alias("surroundings"), total("n", 1).alias("texts"), total("n * ln(n)", 1).alias("repeats")
    )
    most = F.log(F.greatest("pages", F.lit(2)))
    varied = 1 - (F.col("surroundings") / F.col("pages") + F.col("repeats") / F.col("texts")) / (2 * most)
    known = F.when(F.col("pages") >= LEAST_PAGES, varied).otherwise(1.0)
    return nodes.select("site", "node", "pages", (known + 2 * F.signum(F.col("place"))).alias("importance"))


def _main_text(html: str | None, site: int, noise: set[int]) -> str:
    kept = [p for p in pieces(html or "", site) if p.node not in noise]
    if any(p.place == INSIDE for p in kept):
        kept = [p for p in kept if p.place == INSIDE]
    blocks: dict[int, list[str]] = {}
    for p in kept:
        blocks.setdefault(p.block, []).append(p.text)
    return "\n".join(t for b in blocks.values() if (t := _tidy("".join(b))))


@pandas_udf(StringType())
def _cut(html: pd.Series, site: pd.Series, noise: pd.Series) -> pd.Series:
    return pd.Series([_main_text(h, s, set(() if n is None else n)) for h, s, n in zip(html, site, noise)], dtype=object)


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """All columns and rows of `pages` with their main text: blocks in page order, one a line."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    site = F.xxhash64(host)
    read = pages.where(F.length(html) > 0).select(site.alias("site"), F.xxhash64(html).alias("page"), F.col(html).alias("html"))
    noise = stored(
        node_importance(read).where(F.col("importance") < LEAST_IMPORTANCE).groupBy("site").agg(F.collect_set("node").alias("__noise")), "site_noise"
    )
    noise = noise.select(F.col("site").alias("__site"), "__noise", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("__salt"))
    marked = pages.withColumn("__site", site).withColumn("__salt", F.pmod(F.xxhash64(html), F.lit(SALTS)).cast("int"))
    return marked.join(noise, ["__site", "__salt"], "left").withColumn(text, _cut(html, "__site", "__noise")).drop("__site", "__salt", "__noise")
