"""Main text of web pages, found by consensus among the pages of each host.

Every page votes for the lowest container that holds nearly all of its running text.  Votes are cast
for generalised paths (tags with their classes, digits replaced), counted per host, and
each page is then read again at the path that won on its host.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelhouse.llm.scratch import once, small_batches
from parcelhouse.sources.tables import read_input

HOST_SPREAD = 64
NEARLY_ALL = 0.95
SENTENCE_WORDS = 5

# A comment, an element whose content is not markup, a tag, or another declaration.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|template|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*))>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
# Attributes that count; values are matched whole, so that words inside them are not taken for names.
KNOWN_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden)\b", re.I)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

CONTAINERS = frozenset("body article main section div td th center".split())
BREAKS = CONTAINERS | frozenset(
    "html head header footer nav aside form fieldset figure figcaption h1 h2 h3 h4 h5 h6 p pre blockquote address "
    "ul ol li dl dt dd table thead tbody tfoot tr caption hr details summary dialog menu".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose start ends an open one of the same group.
CLOSES = {t: g for g in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}) for t in g}

OUTSIDE_TAGS = frozenset("head nav footer aside button dialog menu".split())
OUTSIDE_ROLES = frozenset("navigation banner complementary contentinfo search form alert dialog menu toolbar".split())
# Words in a class or id that mark page parts other than the article, or a wrapper around both.
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored comment comments disqus replies "
    "respond sidebar nav navbar navigation menu breadcrumb breadcrumbs footer masthead notice cookie cookies consent gdpr "
    "newsletter subscribe signup login popup modal share sharing social related recommended widget toolbar pagination pager".split()
)
CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(text)} if KNOWN_ATTRIBUTE.search(text) else {}


def _outside(tag: str, attributes: dict[str, str], path: str) -> bool:
    """Whether an element is a part of the page that never belongs to the article."""
    if tag in OUTSIDE_TAGS or tag == "header" and "article" not in path:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role", "").lower() in OUTSIDE_ROLES


def _marked(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element is a form, or its class or id names a part other than the article."""
    if tag == "form":
        return True
    if not attributes or tag in ("html", "body"):
        return False
    words = CLASS_WORD.findall(f"{attributes.get('class', '')} {attributes.get('id', '')}")
    return not OUTSIDE_WORDS.isdisjoint(w.lower() for w in words)


def text_blocks(page: str) -> list[tuple[str, str]]:
    """The blocks of running text in page order, each with the path of its container.

    Parts outside the article are skipped.  A form, or an element whose class or id names such
    a part, is read all the same when it holds most of the page's text, as a wrapper does.  A block
    ends at every block-level tag; inside it, character references are decoded and white
    space becomes single spaces.
    """
    held: Counter[int] = Counter()
    around: dict[int, int] = {}
    blocks = list(_blocks(page, set(), held, around))
    if held:
        mark, size = max(held.items(), key=lambda item: item[1])
        seen = sum(len(text) for _, text in blocks)
        if 2 * size > seen + held.total() or size > 4 * seen:
            wrappers = set()
            while mark:
                wrappers.add(mark)
                mark = around[mark]
            return list(_blocks(page, wrappers, Counter(), {}))
    return blocks


def _blocks(page: str, wrappers: set[int], held: Counter[int], around: dict[int, int]) -> Iterator[tuple[str, str]]:
    """The blocks outside skipped elements.

    Forms and elements skipped for their class or id are numbered by the end of their tag; those in
    ``wrappers`` are read.  ``held`` counts their own text without links, and ``around``
    gives the next such element above, or 0.
    """
    stack: list[tuple[str, str, int]] = []  # tag, path, and what skips it: 0 for nothing, -1 for good, or a number
    path, skipped, parts, end, link = "", 0, [], 0, False

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(entities.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield path, text

    for token in TOKEN.finditer(page):
        if token.start() > end:
            if not skipped:
                parts.append(page[end : token.start()])
            elif skipped > 0 and not link:
                held[skipped] += len(page[end : token.start()].strip())
        end = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            link = not token[2]
        if not tag:
            continue
        if tag in BREAKS:
            yield from block()
        elif tag == "br":
            parts.append(" ")
        if tag in VOID:
            continue
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None and (tag in BREAKS or not any(t in CONTAINERS for t, _, _ in stack[depth:])):
                del stack[depth:]
        else:
            if tag in CLOSES:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in CLOSES[tag]:
                        del stack[i:]
                        break
                    if stack[i][0] in CONTAINERS or stack[i][0] in ("ul", "ol", "dl", "table"):
                        break
            _, path, skipped = stack[-1] if stack else ("", "", 0)
            attributes = _attributes(token[4])
            outside = skipped
            if skipped >= 0 and _outside(tag, attributes, path):
                outside = -1
            elif skipped >= 0 and _marked(tag, attributes):
                around[end] = skipped
                outside = 0 if end in wrappers else end
            if tag in BREAKS or outside:
                if tag in CONTAINERS:
                    name = ".".join([tag, *attributes.get("class", "").lower().split()])
                    path = f"{path}/{re.sub(r'[0-9]+', '#', name)}"
                stack.append((tag, path, outside))
        _, path, skipped = stack[-1] if stack else ("", "", 0)
    if not skipped:
        parts.append(page[end:])
    yield from block()


def best_container(blocks: list[tuple[str, str]]) -> str | None:
    """The path of the lowest container that holds nearly all running text.

    Running text is blocks of several words, or all blocks where there are none.  When
    articles and main elements hold more than any other container, only they count, each
    as a whole.
    """
    running = [(p, t) for p, t in blocks if t.count(" ") >= SENTENCE_WORDS - 1] or blocks
    articles: Counter[str] = Counter()
    others: Counter[str] = Counter()
    for path, text in running:
        whole = re.match(r".*?/(?:article|main)\b[^/]*", path)
        if whole:
            articles[whole[0]] += len(text)
        else:
            others[path] += len(text)
    own = articles if articles.total() >= max(others.values(), default=0) else articles + others
    within: Counter[str] = Counter()
    for path, size in own.items():
        while path:
            within[path] += size
            path = path.rpartition("/")[0]
    enough = [p for p, size in within.items() if size >= NEARLY_ALL * own.total()]
    return max(enough, key=len, default="" if own else None)


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


@F.arrow_udf(StringType())
def vote(pages: pa.Array) -> pa.Array:
    """The path each page votes for."""
    return pa.array([best_container(text_blocks(p or "")) for p in pages.to_pylist()], pa.string())


@F.arrow_udf(StringType())
def extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
    """The blocks below the given path, or below the page's own best path if it has none."""
    out = []
    for page, path in zip(pages.to_pylist(), paths.to_pylist()):
        blocks = text_blocks(page or "")
        inside = lambda root: [t for p, t in blocks if root is not None and (p == root or p.startswith(f"{root}/"))]
        out.append("\n".join(inside(path) or inside(best_container(blocks))))
    return pa.array(out, pa.string())


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Per host, the path with most votes; ties go to the smaller path."""
    votes = pages.select(host_of(F.col(url)).alias("host"), once(vote(html)).alias("path")).dropna()
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    return counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("n"), "path")).alias("path"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, which replaces a column of that name.

    The text of a null or empty page, or of one without any article text, is empty.
    Pages without a host are read at their own best path.
    """
    small_batches(pages.sparkSession)
    rows = pages.select(
        F.struct(*[c for c in pages.columns if c != "text"]).alias("row"),
        host_of(F.col(url)).alias("host"),
        F.col(html).alias("html"),
        F.pmod(F.xxhash64(url, html), F.lit(HOST_SPREAD)).alias("part"),
    )
    # A large host's pages are spread over several parts, each with its own copy of the path.
    paths = host_paths(pages, url, html).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_SPREAD - 1).cast("long"))))
    known = rows.join(paths, ["host", "part"], "left")
    return known.select("row.*", extract("html", "path").alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    text = extract_text(read_input(spark, base_dir, "pages"))
    return text.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
