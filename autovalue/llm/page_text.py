"""The main text of web pages, by the style tree of each site.

Pages of one host are laid over each other, element by element.  A branch whose
content hardly differs from page to page, such as a menu or a notice, has low
entropy and so low importance; it is cut from every page of that host.
Elements named like menus or adverts are cut too, where they hold the smaller
part of a page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.llm.near_duplicates import SHINGLE, shingle_sets
from autovalue.llm.tables import stored, table
from autovalue.llm.text_arrays import mixed, text_slices

#: Branches whose importance (0 to 1) is below this are cut.
LEAST_IMPORTANCE = 0.6
#: Hosts with fewer distinct pages are judged by the tree of all hosts together; branches on fewer are never cut.
MIN_PAGES = 4
#: Three orders of shingles, each by other bits flipped before they are mixed.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)

#: Elements whose content is not shown as text.
HIDDEN = frozenset("head script style noscript template iframe svg select textarea".split())
#: Elements that seldom hold a page's own text.
SIDE = frozenset("nav header footer aside form button dialog menu".split())
#: The same by class or id: words that name menus, notices, adverts and comments.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
    "header menu nav navbar navigation newsletter notice popup promo related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that hold a page's own text, and those of its text that names alone never mark.
ARTICLE, TITLES = frozenset("article main".split()), frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Elements whose text repeats from page to page even where it belongs to the article.
HEADINGS = TITLES - {"p"}
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that continue the line they stand in.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"[ \t\n\r\f\v]+")


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, tuple[int, ...]]]:
    """(branch, text, sides) of every shown block of a page in order.

    A branch is the path of elements, each with its class.  ``sides`` tells the
    elements around the block whose kind or name is that of a side matter, by
    where they begin.  Unclosed elements end with the one around them.
    """
    path: list[tuple[str, str, bool, int | None]] = []
    parts: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str, tuple[int, ...]]]:
        text = SPACE.sub(" ", unescape("".join(parts))).strip(" ")
        parts.clear()
        if text:
            yield tuple(p[1] for p in path if p[0] not in INLINE), text, tuple(p[3] for p in path if p[3] is not None)

    for found in MARKUP.finditer(html):
        if found.start() > at and not (path and path[-1][2]):
            parts.append(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            yield from flush()
        if tag in VOID:
            continue
        if found["end"]:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == tag:
                    del path[i:]
                    break
            continue
        if tag in ("p", "li") and (open_ := [i for i, p in enumerate(path) if p[0] == tag]):
            if all(p[0] in INLINE or p[0] == tag for p in path[open_[-1] :]):
                del path[open_[-1] :]
        if tag == "body":  # the head's end can be left out
            path[:] = [p for p in path if p[0] == "html"]
        names = " ".join(filter(None, (n for m in NAMES.findall(found["attributes"] or "") for n in m))).lower()
        hidden = (path[-1][2] if path else False) or tag in HIDDEN
        titled = tag in TITLES and any(p[0] in ARTICLE for p in path)
        side = tag in SIDE or not (titled or SIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names)))
        path.append((tag, f"{tag}.{names}" if names else tag, hidden, at if side else None))
    if at < len(html) and not (path and path[-1][2]):
        parts.append(html[at:])
    yield from flush()


def in_article(branch: tuple[str, ...]) -> bool:
    """Whether a block stands in an article that is not itself named like a side matter, such as a comment."""
    return any(part.split(".")[0] in ARTICLE and SIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", part)) for part in branch)


def is_heading(branch: tuple[str, ...]) -> bool:
    """Whether a block is a heading of an article; such a one is cut with what is around it only."""
    return bool(branch) and branch[-1].split(".")[0] in HEADINGS and in_article(branch)


def side_matters(found: list[tuple[tuple[str, ...], str, tuple[int, ...]]]) -> set[int]:
    """Those of the elements named like side matters that are some.

    On a page with an article these are all that hold nothing of it, however
    long, and of the others those that hold at most half of the page's text.
    """
    held: dict[int, int] = {}
    own = [in_article(branch) for branch, *_ in found]
    with_own = {side for inside, (_, _, sides) in zip(own, found) if inside for side in sides}
    for _, text, sides in found:
        for side in sides:
            held[side] = held.get(side, 0) + len(text)
    half = sum(len(text) for _, text, _ in found) / 2
    return {side for side, n in held.items() if n <= half or (any(own) and side not in with_own)}


def host_of(url: Column) -> Column:
    """The host of a url, A-Z in lower case; NULL or text without ``://`` has an empty one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def signatures(texts: list[str]) -> list[int]:
    """A number for each text that copies share, and most near copies: the least of its shingles in three orders."""
    out = []
    for _, data, ends in text_slices(pa.array(np.arange(len(texts))), pa.array(texts, pa.string())):
        for shingles in shingle_sets(data, ends, SHINGLE):
            least = [mixed(shingles ^ np.uint64(order)).min() if len(shingles) else np.uint64(0) for order in ORDERS]
            out.append(hash(tuple(map(int, least))))
    return out


def _number(digest: blake2b) -> int:
    return int.from_bytes(digest.digest(), "little", signed=True)


def branch_names(branch: tuple[str, ...]) -> list[int]:
    """A number for every branch that ``branch`` lies in, from the root on; its own is the last."""
    path, names = blake2b(digest_size=8), []
    for part in branch:
        path.update(f"{part}/".encode())
        names.append(_number(path))
    return names


def branch_contents(page: list[tuple[tuple[str, ...], str, tuple[int, ...]]]) -> dict[int, int]:
    """A number for the texts, in order, of every branch of a page, however deep."""
    contents: dict[int, int] = {}
    names = {branch: branch_names(branch) for branch in {branch for branch, *_ in page}}
    for branch, text, _ in page:
        own = _number(blake2b(text.encode(), digest_size=8))
        for name in names[branch]:
            contents[name] = hash((contents.get(name, 0), own))
    return contents


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            found = [list(blocks(html.as_py() or "")) for html in part.column("html")]
            pages = signatures(["\n".join(text for _, text, _ in page) for page in found])
            rows = [
                (host, page, *branch) for host, page, shown in zip(part.column("host").to_pylist(), pages, found)
                for branch in branch_contents(shown).items()
            ]
            if rows:
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["host", "page", "branch", "content"])


def style_tree(pages: DataFrame) -> DataFrame:
    """``host, branch, pages, importance``: how much each branch's content differs between the pages of a host.

    Branches of every depth are compared, each by its number (``branch_names``).
    Importance is the entropy of the contents over its largest possible value.
    Copies and near copies of a page count as one page, so that what they
    repeat of each other does not pass for a menu.  The host NULL stands for
    all hosts together.
    """
    seen = pages.mapInArrow(_branches, "host string, page long, branch long, content long")
    one = F.min("content").alias("content")
    distinct = stored(seen.groupBy("host", "branch", "page").agg(one))
    anywhere = distinct.groupBy("branch", "page").agg(one).select(F.lit(None).cast("string").alias("host"), "branch", "page", "content")
    counts = distinct.union(anywhere).groupBy("host", "branch", "content").agg(F.count("*").alias("n"))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    return counts.groupBy("host", "branch").agg(
        total.alias("pages"), F.when(total > 1, entropy / F.log(total)).otherwise(1.0).alias("importance")
    )


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with their main text in ``text_col``: one line per block, in page order, empty where there is none.

    Character references are decoded and white space inside a block becomes one
    space.  NULL html is empty; pages without a host are judged by the tree of
    all hosts.  A branch is never cut from a page if nothing would be left of it.
    """
    hosted = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    tree = stored(style_tree(hosted))
    poor = (F.col("importance") < LEAST_IMPORTANCE) & (F.col("pages") >= MIN_PAGES)
    anywhere = tree.where("host is null").where(poor).select("branch", F.lit(True).alias("anywhere"))
    hosts = tree.where("host is not null").join(anywhere, "branch", "left").groupBy(F.col("host").alias("__host")).agg(
        F.when(F.max("pages") >= MIN_PAGES, F.collect_set(F.when(poor, F.col("branch"))))
        .otherwise(F.collect_set(F.when(F.col("anywhere"), F.col("branch")))).alias("__poor")
    )
    own = stored(hosts)

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for htmls, poors in batches:
            texts = []
            for html, poor in zip(htmls, poors.to_pylist()):
                cut = set(poor or ())
                found = list(blocks(html.as_py() or ""))
                aside = side_matters(found)
                main = [(b, t) for b, t, sides in found if aside.isdisjoint(sides)] or [(b, t) for b, t, _ in found]
                gone = {b for b in {b for b, _ in main} if not cut.isdisjoint(branch_names(b)[: -1 if is_heading(b) else None])}
                left = [t for b, t in main if b not in gone]
                texts.append("\n".join(left or (t for _, t in main)))
            yield pa.array(texts, pa.string())

    joined = pages.join(own, host_of(pages[url_col]) == own["__host"], "left")
    return joined.withColumn(text_col, extract(F.col(html_col), F.col("__poor"))).drop("__host", "__poor")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its main text and the text's length in code points."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
