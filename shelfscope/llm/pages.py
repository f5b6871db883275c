"""Main text of web pages, without what a site repeats on its pages.

Every block of text is hashed with its markup, as the lowest subtree of the page, and
counted over the different surroundings that it has on its host's pages. Blocks that recur
in many of them are templates and are deleted; an element that recurs does so with all its
blocks. Surroundings are told apart by one block drawn from them by a hash, longer ones more often.
Copies of an article mostly draw the same one, even where a counter or a list beside it changes, and so
make no template. What has a tag or
class of navigation, adverts, forms or comments is deleted too. An article or main element
speaks for its blocks: they go only if a large share of the site's pages repeats them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import log
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read, written
from shelfscope.llm.words import slices
from shelfscope.session import ship_package

#: A block is a template if it stands on this many different pages of a host and on this share of them.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.2
#: Outside articles, a block on this many different pages is a template whatever their share.
MANY_PAGES = 50

#: Of the pages with a template, at least this share have surroundings of their own.
OWN_SURROUNDINGS = 0.25

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup to read.
RAW = frozenset("script style noscript template textarea title svg iframe".split())
#: Elements that never belong to the main text.
NOISE = frozenset("nav footer aside form button select menu dialog head".split())
#: Words in a class, id or role that mark such elements.
NOISE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies disqus "
    "footer menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe widget".split()
)
#: Elements that run on within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


class Block(NamedTuple):
    """A run of text, the hash of its markup, and whether an article or main element holds it."""

    text: str
    subtree: int
    inside: bool


def _hash(markup: str) -> int:
    return xxhash.xxh3_64_intdigest(markup.encode("utf-8", "replace"))


def _is_noise(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NOISE or (tag == "header" and not in_article):
        return True
    return any(not NOISE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", m.lower())) for m in _NAMES.findall(attributes)) if attributes else False


def parse(html: str) -> list[Block]:
    """The page's blocks outside noise; unclosed elements end with the one around them."""
    blocks, at, end = [], 0, len(html)
    stack: list[tuple[str, bool, bool]] = []  # tag, noise, article: of it or of one around it
    text: list[str] = []
    begun = ended = 0

    def flush() -> None:
        joined = " ".join("".join(text).split())
        if joined and not (stack and stack[-1][1]):
            blocks.append(Block(joined, _hash(html[begun:ended].strip()), bool(stack and stack[-1][2])))
        text.clear()

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1][0] not in INLINE:
                flush()
            stack.pop()

    while at < end:
        found = _TAG.search(html, at)
        stop = found.start() if found else end
        if stop > at:
            piece = html[at:stop]
            if not text and not piece.isspace():
                begun = at
            if text or not piece.isspace():
                text.append(unescape(piece))
            ended = stop
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            flush()
        elif tag == "br" and text:
            text.append(" ")
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
        elif tag in RAW:
            closed = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = closed.end() if closed else end
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in ("p", "li"):  # a new one ends the one before it
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        close(i)
                    elif stack[i][0] in INLINE:
                        continue
                    break
            noise, article = stack[-1][1:] if stack else (False, False)
            noise = noise or _is_noise(tag, attributes, article)
            article = article or (tag in ("article", "main") and not noise)
            stack.append((tag, noise, article))
    close(0)
    flush()
    return blocks


def _place(block: Block) -> int:
    """The block's subtree as a signed even number, and one more inside an article."""
    return (block.subtree >> 1 << 1) - 2**63 + block.inside


def _drawn(texts: dict[int, str]) -> tuple[tuple[float, int], tuple[float, int]]:
    """The page's two blocks drawn first, each by a hash of its text and in proportion to its length."""
    draws = [(-log((h + 1) / 2**64) / len(text), h - 2**63) for text in texts.values() for h in (_hash(text),)]
    first, second, *_ = [*sorted(draws)[:2], (0.0, 0), (0.0, 0)]
    return first, second


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, page, place, around) for each different block of a page, and one row without a place for the page.

    ``around`` stands for the other blocks on the page.
    """
    for batch in batches:
        for part in slices(batch, "html"):
            rows = []
            for host, page, html in zip(*(part.column(c).to_pylist() for c in ("host", "page", "html")), strict=True):
                texts = {_place(block): block.text for block in parse(html or "")}
                first, second = _drawn(texts)
                rows.append((host, page, None, first[1]))
                rows += [(host, page, place, (second if _hash(text) - 2**63 == first[1] else first)[1]) for place, text in texts.items()]
            types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=["host", "page", "place", "around"])


def main_text(html: str, templates: set[int]) -> str:
    """The page's blocks, one a line, but for templates."""
    return "\n".join(b.text for b in parse(html) if _place(b) not in templates)


BLOCKS = "array<struct<text:string,place:bigint>>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            blocks = [[{"text": b.text, "place": _place(b)} for b in parse(h or "")] for h in part.column("html").to_pylist()]
            out = {n: part.column(i) for i, n in enumerate(part.schema.names) if n != "html"}
            kind = pa.list_(pa.struct([("text", pa.string()), ("place", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*out.values(), pa.array(blocks, kind)], names=[*out, "blocks"])


def find_templates(pages: DataFrame) -> DataFrame:
    """(host, page, templates): the places of the blocks on ``pages`` (host, page, html) that their sites repeat."""
    found = written(pages.where("host is not null").mapInArrow(_subtrees, "host string, page bigint, place bigint, around bigint"), "subtrees")
    subtree = F.col("place").bitwiseAND(F.lit(-2)).alias("subtree")
    around = found.select("host", subtree, "around", "page").distinct().groupBy("host", "subtree", "around").agg(F.count("*").alias("pages"))
    counted = around.groupBy("host", "subtree").agg(F.count("*").alias("n"), F.sum("pages").alias("pages"))
    total = counted.where("subtree is null").select("host", F.col("n").alias("all"))
    many = F.col("subtree").isNotNull() & (F.col("n") >= TEMPLATE_PAGES) & (F.col("n") >= OWN_SURROUNDINGS * F.col("pages"))
    common = counted.where(many).join(total, "host").withColumn("wide", F.col("n") >= TEMPLATE_SHARE * F.col("all"))
    common = common.where(F.col("wide") | (F.col("n") >= MANY_PAGES)).select("host", "subtree", "wide")
    placed = found.where("place is not null").select("host", "page", "place", subtree).join(common, ["host", "subtree"])
    gone = placed.where(F.col("wide") | (F.col("place") == F.col("subtree")))
    return gone.groupBy("host", "page").agg(F.collect_set("place").alias("templates"))  # at most a page's blocks


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and other columns) with the main ``text`` in place of ``html``.

    A null or empty page has an empty text. Pages without a host in their url have no site,
    so nothing on them counts as a template. Repeated rows are extracted alike and count as one page.
    """
    ship_package(pages.sparkSession)
    pages = pages.drop("text", "host", "page", "templates", "blocks").withColumn("host", F.expr("nullif(lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)', 1)), '')"))
    pages = pages.withColumn("page", F.xxhash64("html"))
    # Written first, so that Spark knows their size: few templates are sent to the pages' tasks, many are joined by a shuffle.
    templates = written(find_templates(pages.select("host", "page", "html")), "templates")
    kept = [c for c in pages.columns if c not in ("html", "host", "page")]
    schema = pages.drop("html").withColumn("blocks", F.expr(f"cast(null as {BLOCKS})")).schema
    x = pages.mapInArrow(_blocks, schema).join(templates, ["host", "page"], "left")
    main = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("templates", b["place"]), F.lit(False)))
    return x.select(*kept, F.array_join(F.transform(main, lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(read(spark, path, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
