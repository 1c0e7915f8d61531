"""Main text of web pages, with the parts that a site repeats on its pages removed.

The text of every block element, at any depth, is hashed as a subtree.  Hashes are counted
per host over all different pages in Spark; the largest subtrees that recur on many pages of a
host are its template and are deleted.  So are elements whose tag or class says that they are no
article text, unless they hold an article or most of the page.  Where an ``article`` or ``main``
element has text of its own, that is what the page is about, and text outside is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from hashlib import blake2b
from html import unescape
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .batches import map_batches, portions, scratch_folder

#: A subtree belongs to the template if at least so many different pages of a host hold it, and this share of them.
#: The share leaves room for sites whose sections or languages have templates of their own.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.2
#: Shorter subtrees ("more", "Summary", a table's "yes") recur in main texts too; they go only with a larger one around them.
TEMPLATE_LETTERS = 15
#: About so many template subtrees are held by a worker at a time.
HELD_TEMPLATES = 1_000_000

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
                 r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.I | re.S)
MARKED = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is no article text.
FURNITURE = frozenset("nav header footer aside form button select option dialog menu head".split())
#: Class names, ids and roles that say the same of any element.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header menu nav navbar navigation newsletter notice popup promo related share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split())


@dataclass
class Page:
    """The visible text of a page by its blocks, and the hashes of the subtrees that hold them."""

    blocks: list[tuple[str, bool]] = field(default_factory=list)  # text, whether an article holds it
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)  # first block, end, hash
    content: int = 0


def _hash(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "big", signed=True)


def _is_furniture(name: str, attributes: str) -> bool:
    """Whether the tag, or one whole class name, id or role, says that an element is no article text."""
    if name in ("html", "body"):
        return False
    if name in FURNITURE:
        return True
    for kind, *values in MARKED.findall(attributes):
        value = "".join(values).lower()
        if not FURNITURE_WORDS.isdisjoint(value.split() if kind.lower() == "class" else [value.strip()]):
            return True
    return False


@dataclass
class Element:
    name: str
    furniture: bool
    start: int  # letters of the page before it
    size: int = 0
    last: int = 0  # number of the last element inside
    end: int = 0  # place of its end among the parts of the page


def _elements(html: str) -> tuple[list[Element], list[str | int]]:
    """All elements in page order, and the page as texts, elements that start (k) and that end (~k).

    End tags may be missing or wrong: an end tag closes the nearest open element of its name, one
    without an open element is ignored, and a block ends the paragraph before it.
    """
    elements: list[Element] = []
    parts: list[str | int] = []
    opened: list[int] = []
    letters = position = 0

    def close(count: int) -> None:
        for _ in range(count):
            k = opened.pop()
            own = elements[k]
            own.size, own.last, own.end = letters - own.start, len(elements) - 1, len(parts)
            parts.append(~k)

    def add(text: str) -> None:
        nonlocal letters
        if text:
            parts.append(text)
            letters += len(text.strip())

    for tag in TAG.finditer(html):
        add(html[position:tag.start()])
        position = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if tag[2]:
            depth = next((d for d, k in enumerate(reversed(opened), 1) if elements[k].name == name), 0)
            close(depth)
            continue
        if name in BLOCKS:
            depth = next((d for d, k in enumerate(reversed(opened), 1) if elements[k].name in BLOCKS), 0)
            if depth and elements[opened[-depth]].name == "p":
                close(depth)
        opened.append(len(elements))
        parts.append(len(elements))
        elements.append(Element(name, _is_furniture(name, tag[4]), letters))
        if name in VOID or tag[4].endswith("/"):
            close(1)
    add(html[position:])
    close(len(opened))
    return elements, parts


def _hidden(elements: list[Element]) -> list[bool]:
    """Furniture, except what holds an article or most of the page's text."""
    letters = max((e.start + e.size for e in elements), default=0)
    hidden = [False] * len(elements)
    articles = [0] * (len(elements) + 1)  # visible ones from an element on
    for k in range(len(elements) - 1, -1, -1):
        own = elements[k]
        hidden[k] = own.furniture and 2 * own.size <= letters and articles[k + 1] == articles[own.last + 1]
        articles[k] = articles[k + 1] + (own.name in ARTICLE and not hidden[k])
    return hidden


def parse_page(html: str) -> Page:
    """Blocks of text in page order, furniture left out, and the subtrees of blocks at any depth.

    A subtree's hash is made of the hashes inside it; an element around a single subtree adds none.
    """
    elements, parts = _elements(html)
    hidden = _hidden(elements)
    page = Page()
    inside: list[tuple[int, list[int]]] = [(0, [])]  # per open block element: its first block and the hashes in it
    text: list[str] = []
    ends = [0]  # letters up to each block
    articles = 0

    def add_subtree(first: int, own: int) -> None:
        if ends[-1] - ends[first] >= TEMPLATE_LETTERS:
            page.subtrees.append((first, len(page.blocks), own))

    def end_block() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            own = _hash(block.encode("utf-8", "surrogatepass"))
            page.blocks.append((block, articles > 0))
            ends.append(ends[-1] + len(block))
            add_subtree(len(page.blocks) - 1, own)
            inside[-1][1].append(own)

    def end_subtree() -> int:
        first, hashes = inside.pop()
        if len(hashes) == 1:
            return hashes[0]
        own = _hash(b"".join(h.to_bytes(8, "big", signed=True) for h in hashes))
        if hashes:
            add_subtree(first, own)
        return own

    at = 0
    while at < len(parts):
        part = parts[at]
        at += 1
        if isinstance(part, str):
            text.append(part)
            continue
        own = elements[part if part >= 0 else ~part]
        if own.name == "br" and part >= 0:
            text.append(" ")
        if own.name in BLOCKS:
            end_block()
        if part >= 0 and hidden[part]:
            at = own.end + 1
            continue
        if own.name in BLOCKS:
            if part >= 0:
                articles += own.name in ARTICLE
                inside.append((len(page.blocks), []))
            else:
                articles -= own.name in ARTICLE
                first = inside[-1][0]
                whole = end_subtree()
                if len(page.blocks) > first:
                    inside[-1][1].append(whole)
    end_block()
    page.content = end_subtree()
    return page


def host_of(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


SUBTREES = "site long, content long, subtrees array<long>"


def _site(url: str | None) -> int:
    return _hash(host_of(url).encode("utf-8", "surrogatepass"))


def _find_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page the hashes of its host, of its content and of its subtrees."""
    for batch in portions(batches, "html"):
        pages = [parse_page(html.as_py() or "") for html in batch["html"]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([_site(url.as_py()) for url in batch["url"]], pa.int64()), pa.array([p.content for p in pages], pa.int64()),
             pa.array([list({own for _, _, own in p.subtrees}) for p in pages], pa.list_(pa.int64()))],
            ["site", "content", "subtrees"])


def _main_text(page: Page, site: int, templates: set[int]) -> str:
    """The blocks outside the template, of these only the ones in an article if there are any."""
    repeated = bytearray(len(page.blocks))
    for first, end, own in page.subtrees:
        if own ^ site in templates:
            repeated[first:end] = b"\1" * (end - first)
    blocks = [block for block, gone in zip(page.blocks, repeated, strict=True) if not gone]
    return "\n\n".join([text for text, in_article in blocks if in_article] or [text for text, _ in blocks])


def _extract(batches: Iterable[pa.RecordBatch], templates: Broadcast, part: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The main texts of the pages whose hosts belong to this part."""
    known = set(templates.value.tolist())
    for batch in portions(batches, "html"):
        sites = [_site(url.as_py()) for url in batch["url"]]
        own = [site % parts == part for site in sites]
        texts = [_main_text(parse_page(html.as_py() or ""), site, known)
                 for html, site, chosen in zip(batch["html"], sites, own, strict=True) if chosen]
        batch = batch.filter(pa.array(own, pa.bool_()))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def template_subtrees(found: DataFrame) -> DataFrame:
    """``site, hash`` of the subtrees that recur on enough different pages of their host; copies of a page count once."""
    pages = found.select("site", "content").distinct().groupBy("site").agg(F.count("*").alias("n_pages"))
    return (found.dropDuplicates(["site", "content"]).select("site", F.explode("subtrees").alias("hash"))
            .groupBy("site", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
            .join(pages, "site").where(F.col("n") >= TEMPLATE_SHARE * F.col("n_pages")).select("site", "hash"))


def main_texts(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``); "" where no text is left.

    Blocks keep page order and are joined by an empty line.  Pages are parsed twice, first for the hashes of their
    subtrees, which go into the new folder ``folder``, then for their texts, which are neither stored nor shuffled.
    Pages with a NULL or odd url share one host; repeated rows each keep their own result.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", "html")
    map_batches(pages.select("url", "html"), _find_subtrees, SUBTREES).write.parquet(f"{folder}/subtrees")
    template_subtrees(spark.read.schema(SUBTREES).parquet(f"{folder}/subtrees")).write.parquet(f"{folder}/templates")
    templates = spark.read.schema("site long, hash long").parquet(f"{folder}/templates")
    # Workers hold the templates of a part of the hosts at a time, so their memory does not grow with the number of hosts.
    parts = templates.count() // HELD_TEMPLATES + 1
    texts = []
    for part in range(parts):
        keys = templates.where(F.pmod("site", F.lit(parts)) == part).select(F.col("site").bitwiseXOR(F.col("hash")).alias("key"))
        shared = spark.sparkContext.broadcast(keys.toArrow()["key"].to_numpy())
        texts.append(map_batches(pages, lambda batches, shared=shared, part=part: _extract(batches, shared, part, parts),
                                 StructType([*pages.schema[:2], StructField("text", StringType())])))
    return reduce(DataFrame.unionByName, texts)


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page and its length in code points."""
    texts = main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"), scratch_folder(spark, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
