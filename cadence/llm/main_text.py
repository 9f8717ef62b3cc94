"""Main text of web pages, without the templates of their sites.

What a site repeats on its pages is not their text. Each element's subtree is
hashed; Spark counts, per host, around how many different surroundings a subtree
stands, and those that recur are deleted from every page of the host. Counting
surroundings instead of pages keeps an article that many pages copy as a whole.
Elements whose tag or class says that they are a menu, an advert, a form or the
like go in any case, and an ``<article>`` or ``<main>`` is preferred to the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from cadence.llm.common import read, row_key, stored

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea title iframe xmp noembed noframes".split())
#: Never part of the main text.
DROPPED = RAW | set("head nav footer aside form button select option datalist svg math canvas object audio video dialog menu".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold prose; inside the main element they stay, even where pages share a passage.
PROSE = INLINE | set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table thead tbody tfoot tr td th figure figcaption".split())
MAIN = {"article", "main"}
#: Words in ``class``, ``id`` or ``role`` of elements that are not main text.
NOT_TEXT = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login sidebar side rail "
    "widget menu nav navbar navigation breadcrumb breadcrumbs pagination pager header masthead footer comment comments "
    "disqus respond reply replies share sharing social related recommended toolbar search contentinfo complementary".split()
)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: A start tag of the key closes an open element of the value, up to the nearest element that is neither.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass
class Element:
    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)  # of Element and str
    key: int = 0
    size: int = 0


def parse(page: str) -> Element:
    """The element tree of a page. Missing and stray end tags are tolerated."""
    root = Element("")
    stack, at, n = [root], 0, len(page)
    while at < n:
        m = TOKEN.match(page, at)
        if not m:  # a tag whose quotes do not close
            end = page.find(">", at)
            at = n if end < 0 else end + 1
            continue
        at = m.end()
        tag = m[2]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                stack[-1].children.append(m[0])
            continue
        tag = tag.lower()
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        closes = CLOSES.get(tag, {"p"} if tag not in INLINE else ())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in closes:
                del stack[i:]
                break
            if stack[i].tag not in INLINE and not (stack[i].tag == "p" and tag in CLOSES):
                break
        element = Element(tag, m[3])
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else n
        elif tag not in VOID and not m[3].endswith("/"):
            stack.append(element)
    return root


def measure(root: Element) -> None:
    """Give each element the hash of its subtree and the length of its text, from the leaves up."""
    order = [root]
    for e in order:
        order += [c for c in e.children if isinstance(c, Element)]
    for e in reversed(order):
        digest = xxhash.xxh64(e.tag)
        digest.update("".join(sorted(NAMES.findall(e.attributes))))
        for c in e.children:
            if isinstance(c, Element):
                digest.update(c.key.to_bytes(8, "little", signed=True))
                e.size += c.size
            elif text := " ".join(c.split()):
                digest.update(text)
                e.size += len(text)
        e.key = int.from_bytes(digest.digest(), "little", signed=True)


def _unwanted(e: Element, in_main: bool) -> bool:
    if e.tag in DROPPED or (e.tag == "header" and not in_main):
        return True
    if e.tag in ("html", "body") or not e.attributes:
        return False
    names = " ".join(NAMES.findall(e.attributes)).lower()
    if e.tag in MAIN | {"header"}:
        return bool({"comment", "comments", "reply"} & set(re.findall("[a-z]+", names)))
    return bool(HIDDEN.search(e.attributes)) or not NOT_TEXT.isdisjoint(re.findall("[a-z]+", names))


def surroundings(root: Element) -> list[tuple[int, int | None]]:
    """``(subtree, parent subtree)`` of every element that could belong to a template.

    Left out are main elements and prose inside them. An element with most of the
    page's text has no parent here: this page does not make it a template, but
    loses it if others do.
    """
    found, open_ = [], [(root, False)]
    while open_:
        e, in_main = open_.pop()
        in_main = in_main or e.tag in MAIN
        for c in e.children:
            if isinstance(c, Element):
                open_.append((c, in_main))
                if c.size and c.tag not in MAIN and not (in_main and c.tag in PROSE):
                    found.append((c.key, e.key if 2 * c.size <= root.size else None))
    return found


def main_text(root: Element, template: set[int]) -> str:
    """The blocks of the main element, or of the whole page, one per line."""
    mains, open_ = {}, [(root, False)]
    while open_:
        e, in_main = open_.pop()
        for c in e.children:
            if isinstance(c, Element) and not _unwanted(c, in_main):
                if c.tag in MAIN:
                    mains.setdefault(c.tag, []).append(c)
                if c.tag != "article":
                    open_.append((c, in_main or c.tag in MAIN))
    starts = mains.get("article", [])[::-1] or mains.get("main", [])[:1] or [root]
    starts.sort(key={id(e): i for i, e in enumerate(_in_order(root))}.get) if len(starts) > 1 else None
    blocks, text = [], []

    def end_block() -> None:
        if line := " ".join(html.unescape("".join(text)).split()):
            blocks.append(line)
        text.clear()

    todo = [(e, e is not root) for e in reversed(starts)]
    while todo:
        e, in_main = todo.pop()
        if e is None:
            end_block()
        elif isinstance(e, str):
            text.append(e)
        elif e.tag == "br":
            text.append(" ")
        elif not _unwanted(e, in_main) and (e.key not in template or e.tag in MAIN or (in_main and e.tag in PROSE)):
            if e.tag not in INLINE:
                end_block()
                todo.append((None, in_main))
            todo += [(c, in_main) for c in reversed(e.children)]
    end_block()
    return "\n".join(blocks)


def _in_order(root: Element) -> Iterator[Element]:
    todo = [root]
    while todo:
        yield (e := todo.pop())
        todo += [c for c in reversed(e.children) if isinstance(c, Element)]


def extract(pages: DataFrame, min_places: int = 10) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` with ``page_id``, ``url`` and ``html``.

    A subtree is a template if it stands in at least ``min_places`` different
    surroundings on its host. Pages without a host count as one site. A null page
    has an empty text. Repeated rows are each returned.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    keyed = pages.select("page_id", "url", "html", host.alias("host"), row_key("page_id", "url", "html").alias("page"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, text in zip(*(c.to_pylist() for c in batch.columns)):
                measure(root := parse(text or ""))
                rows += {(host, page, *pair) for pair in surroundings(root)}
            columns = zip([pa.string(), *[pa.int64()] * 3], list(zip(*rows)) or [()] * 4)
            yield pa.record_batch([pa.array(c, t) for t, c in columns], ["host", "page", "subtree", "parent"])

    places = keyed.select("host", "page", "html").mapInArrow(hashed, "host string, page long, subtree long, parent long")
    places = stored(places, "page-parts")
    often = places.where("parent is not null").select("host", "subtree", "parent").distinct().groupBy("host", "subtree").count()
    templates = places.join(often.where(F.col("count") >= min_places), ["host", "subtree"])
    templates = templates.groupBy("page").agg(F.collect_set("subtree").alias("template"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            packed = pa.array([pack((t.as_py() or "").encode("utf-8", "replace")) for t in batch.column("html")], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("html"), "html", packed)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = []
            for page, template in zip(batch.column("html"), batch.column("template").to_pylist()):
                root = parse(unpack(page.as_py()).decode())
                if template:
                    measure(root)
                found.append(main_text(root, set(template or ())))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])

    # Pages meet their templates by a shuffle, so they travel compressed.
    whole = keyed.select("page_id", "url", "page", "html")
    packed = whole.mapInArrow(compress, StructType([*whole.schema[:3], StructField("html", BinaryType())]))
    slim = packed.join(templates, "page", "left").select("page_id", "url", "html", "template")
    return slim.mapInArrow(texts, slim.select("page_id", "url").schema.add("text", "string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
