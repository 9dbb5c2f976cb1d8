"""Main text of web pages, with a style tree for every site.

The elements of all pages of one host are merged into a tree of paths, which tell
elements apart by tag and class.  Where the pages of a host say nearly the same under a
path, the entropy of its content is low and the branch is part of the site's frame; it
is removed from each page.  Copies of a page count once.  In an article only elements
with a class of their own can be part of the frame, since its plain paragraphs are its
text, and headings never are.  What differs from page to page but isn't the page's text
(menus, adverts, forms, comments) is told by its tag or class and left out from the start.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.graph import stored
from wordloom.sources import read_table

UNSEEN_PAGES = 2
"""Pages with content of their own that each branch is taken to have besides those seen.

So a few pages that agree by chance don't make a frame."""
MIN_IMPORTANCE = 0.3
"""Least entropy of a branch's content, as a share of the largest possible."""

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^<>])*)>?|[^<]+|<""", re.S
)
"""Comment, declaration, tag (ended by the next one if it has no end) or text.

Every match takes all that it has looked at, so damaged pages cost no more than others."""
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

RAW = frozenset("script style template noscript textarea title iframe svg".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NO_CONTENT = frozenset("nav footer aside button select dialog menu head".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html"
    " li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
FRAME_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal"
    " nav navbar navigation newsletter notice notices pager pagination popup promo promoted related respond share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
"""Words in the names of frame elements outside the main text."""
INNER_FRAMES = frozenset("ad ads advert advertisement adverts comments comments-area disqus_thread navigation share share-buttons sharing sidebar".split())
"""Whole names of frame elements inside the main text, where other names go by its subject."""
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TITLED = HEADINGS | {"section"}
"""Elements whose ids are often made from their titles."""


class Element(NamedTuple):
    """An open element with what it has from those around it."""

    tag: str
    block: str = ""
    """Tag of the innermost block element."""
    path: int = 0
    """Names the tags and classes of the block elements from the root."""
    frame: bool = False
    form: int = 0
    """Number of the form around it, 0 without one."""
    main: bool = False
    article: bool = False
    styled: bool = False
    """Whether a block between the article and here, inclusive, has a class."""


class Block(NamedTuple):
    path: int | None
    """Branch of the site's tree, or null if the block can't be part of a frame."""
    text: str


def digest(*parts: object) -> int:
    """A signed 64-bit name of some values, equal in all tasks."""
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _names(attributes: str) -> list[tuple[str, str]]:
    """(attribute, value) of an element's class, id and role, in lower case."""
    return [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in ATTRIBUTE.findall(attributes)]


def _is_frame(tag: str, names: list[tuple[str, str]], inside: bool) -> bool:
    if tag in NO_CONTENT or tag == "header" and not inside:
        return True
    if tag in ("html", "body", "main"):
        return False
    if inside:
        return any(not INNER_FRAMES.isdisjoint(value.split()) for kind, value in names if kind != "id" or tag not in TITLED)
    return any(not FRAME_NAMES.isdisjoint(re.split(r"[^a-z]+", value)) for _, value in names)


@lru_cache(1 << 12)
def _opened(tag: str, attributes: str, around: Element, forms: int) -> Element:
    """The element that a start tag opens inside ``around``."""
    names = _names(attributes) if attributes else []
    inside = around.main or around.article
    own = around._replace(
        tag=tag,
        frame=around.frame or _is_frame(tag, names, inside),
        form=forms if tag == "form" else around.form,
        main=around.main or tag == "main",
        article=around.article or tag == "article",
    )
    if tag not in BLOCKS:
        return own
    style = " ".join(value for kind, value in names if kind == "class")
    return own._replace(block=tag, path=digest(around.path, tag, style), styled=around.article and (around.styled or bool(style)))


def _main_part(found: list[tuple[Element, str]]) -> list[tuple[Element, str]]:
    """The blocks of the page's main part.

    These are the blocks in articles.  If the page has a main element, only that counts,
    with its headline; all of it, if articles hold less than half of its text.
    """
    main = [b for b in found if b[0].main]
    articles = [b for b in main or found if b[0].article]
    if not main:
        return articles or found
    if 2 * sum(len(text) for _, text in articles) < sum(len(text) for _, text in main):
        return main
    return [b for b in main if b[0].article or b[0].block == "h1"]


def page_blocks(page: str) -> list[Block]:
    """The text blocks of the page's main part outside frame elements, in page order.

    White space becomes one space, and character references are decoded.  Elements
    may lack end tags.  A form is left out unless it is wrapped around the page's
    article, main element or headline.
    """
    stack = [Element("")]
    places: dict[str, list[int]] = defaultdict(list)  # of each tag's open elements in the stack
    walls = [0]  # places of the elements that no end tag of an inline element closes
    found: list[tuple[Element, str]] = []
    text: list[str] = []
    forms, wrappers = 0, {0}
    at = 0

    def end_block() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                found.append((stack[-1], words))
            text.clear()

    def close(place: int) -> None:
        while len(stack) > place:
            places[stack.pop().tag].pop()
            if walls[-1] == len(stack):
                walls.pop()

    while at < len(page):
        token = TOKEN.match(page, at)
        at = token.end()
        ends, tag, attributes = token.groups()
        if tag is None:
            if (page[token.start()] != "<" or token.end() == token.start() + 1) and not stack[-1].frame:
                text.append(token.group())
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            end_block()
        elif tag == "br":
            text.append(" ")
        if ends:
            if places[tag] and (tag in BLOCKS or places[tag][-1] > walls[-1]):
                close(places[tag][-1])
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in BLOCKS:
                while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag == tag == "li" or stack[-1].tag not in BLOCKS and not stack[-1].frame):
                    close(len(stack) - 1)
            around = stack[-1]
            forms += tag == "form"
            if tag in ("article", "main", "h1") and not (around.main or around.article):
                wrappers.add(around.form)
            if tag in ("article", "main", "body"):
                walls.append(len(stack))
            places[tag].append(len(stack))
            stack.append(_opened(tag, attributes, around, forms))
    end_block()
    kept = _main_part([b for b in found if b[0].form in wrappers])
    fixed = lambda e: (e.main or e.article) and e.block in HEADINGS or e.article and not e.styled
    return [Block(None if fixed(e) else e.path, words) for e, words in kept]


def branches(blocks: list[Block]) -> list[tuple[int, int]]:
    """(path, name of all text under it) of a page's branches."""
    texts = defaultdict(list)
    for path, text in blocks:
        if path is not None:
            texts[path].append(text)
    return [(path, digest(*found)) for path, found in texts.items()]


_READ = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("host", pa.string()),
        ("page", pa.int64()),
        ("blocks", pa.list_(pa.struct([("path", pa.int64()), ("text", pa.string())]))),
        ("branches", pa.list_(pa.struct([("path", pa.int64()), ("content", pa.int64())]))),
    ]
)


def _read_pages(batches):
    for batch in batches:
        rows = []
        for page_id, url, host, page in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "host", "html")), strict=True):
            blocks = page_blocks(page or "")
            rows.append(
                {
                    "page_id": page_id,
                    "url": url,
                    "host": host,
                    "page": digest(*(text for _, text in blocks)),
                    "blocks": [b._asdict() for b in blocks],
                    "branches": [{"path": path, "content": content} for path, content in branches(blocks)],
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=_READ)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages`` has ``page_id`` (integer), ``url`` and ``html``; other columns are
    ignored.  Blocks are joined by a line feed.  A page without html or content
    has an empty text.  Pages without a host in their url form a site of their own.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[a-zA-Z][\\w+.-]*://([^/?#]*)", 1))
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), "html")
    shape = "page_id long, url string, host string, page long, blocks array<struct<path: long, text: string>>, branches array<struct<path: long, content: long>>"
    read = stored(read.mapInArrow(_read_pages, shape), "page-blocks")

    seen = read.select("host", "page", F.inline("branches")).distinct()
    same = seen.groupBy("host", "path", "content").agg(F.count("*").alias("n"))
    tree = same.groupBy("host", "path").agg((F.sum("n") + UNSEEN_PAGES).alias("pages"), F.sum(F.col("n") * F.log("n")).alias("logs"))
    importance = 1 - F.col("logs") / (F.col("pages") * F.log("pages"))
    frame = tree.where(importance < MIN_IMPORTANCE).groupBy("host").agg(F.collect_list("path").alias("frame"))
    frame = stored(frame, "site-frames")  # so that Spark knows its size and can split a large host in the join

    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("frame", b["path"]), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return read.join(frame, "host", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return main_text(read_table(spark, tables_dir, "pages"))
