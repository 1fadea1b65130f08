"""The main text of web pages.

A site's template repeats on its pages: the same menu, notice or list of links
stands on most of them.  Every element is hashed with all it holds, Spark counts
the hashes per host, and what recurs on many different pages of a host is deleted
along with elements whose tag or class says that they are not content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.llm.storage import written
from carefold.operators.relational import sized_broadcast
from carefold.sources.tables import read_table

# An element is the site's if it is on this many pages of a host and on this share of them.
LEAST_PAGES = 5
LEAST_SHARE = 0.05

# A quote opens a value only after an equals sign and if another one closes it; a tag ends at the first > outside of values.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+|[^>]*+)>"
    r"|<(?=/?[a-zA-Z]).*\Z",
    re.S,
)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

CONTENT = {"article", "main"}
TEXT = {"article", "blockquote", "dd", "dt", "h1", "h2", "h3", "h4", "h5", "h6", "li", "main", "p", "pre", "td", "th", "tr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
NOT_CONTENT = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select", "svg", *RAW}
NOT_CONTENT_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe", "widget",
}
# What such a name may be joined to and still name the same thing: "ad-slot", "site-footer", "comment-body".
NAME_PARTS = {
    "area", "bar", "block", "body", "bottom", "box", "column", "container", "content", "inner", "item", "left", "list", "page",
    "panel", "right", "section", "site", "slot", "top", "unit", "wrap", "wrapper",
}
HEADER_NAMES = {"banner", "header", "masthead"}  # the site's outside an article, the headline's inside


def is_not_content(names: set[str]) -> bool:
    """Whether one of the class names, ids or roles says that an element is not part of the article."""
    parts = [set(re.split("[-_]+", name)) for name in names]
    return any(p & NOT_CONTENT_NAMES and p <= NOT_CONTENT_NAMES | NAME_PARTS for p in parts)


class Page:
    """The text blocks of a page, and the elements that hold them."""

    def __init__(self, source: str):
        self.source = source
        self.blocks: list[tuple[str, int]] = []  # text, innermost element
        self.parents, self.hashes, self.in_content = [-1], [0], [False]
        self.tags, self.not_content = [""], [False]
        self._read()
        self._skip()

    def _read(self) -> None:
        source, at, text = self.source, 0, []
        # Tag, element, hash of what it holds: each piece of source is hashed once, by its innermost element.
        stack = [("", 0, None)]
        n_open = Counter()

        def flush() -> None:
            if joined := " ".join(html.unescape("".join(text)).split()):
                self.blocks.append((joined, stack[-1][1]))
            text.clear()

        def close(depth: int) -> None:
            while len(stack) > depth:
                tag, element, held = stack.pop()
                n_open[tag] -= 1
                if held:
                    self.hashes[element] = held.intdigest() >> 1
                    if stack[-1][2]:
                        stack[-1][2].update(held.digest())

        while found := TOKEN.search(source, at):
            text.append(source[at : found.start()])
            if stack[-1][2]:
                stack[-1][2].update(source[at : found.end()].encode())
            at, tag = found.end(), (found["tag"] or "").lower()
            if not tag:
                continue
            if tag in INLINE:
                if tag in ("br", "img"):
                    text.append(" ")
                continue
            flush()
            if found["end"]:
                if n_open[tag]:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            elif tag not in VOID:
                if tag in ("p", "li") and stack[-1][0] == tag:
                    close(len(stack) - 1)
                content = self.in_content[stack[-1][1]]
                names = {w for m in NAMES.finditer(found["attributes"]) for w in (m[1] or m[2] or m[3] or "").lower().split()}
                if content:
                    names = {name for name in names if not HEADER_NAMES & set(re.split("[-_]+", name)) or "cookie" in name}
                self.tags.append(tag)
                self.not_content.append(tag in NOT_CONTENT or (tag == "header" and not content) or is_not_content(names))
                self.parents.append(stack[-1][1])
                self.hashes.append(0)
                self.in_content.append(content or tag in CONTENT)
                held = xxhash.xxh64(found[0].encode())
                n_open[tag] += 1
                stack.append((tag, len(self.parents) - 1, held))
                if tag in RAW:
                    end = re.compile(rf"</{tag}\b", re.I).search(source, at)
                    end = end.start() if end else len(source)
                    if held:
                        held.update(source[at:end].encode())
                    at = end
        text.append(source[at:])
        flush()
        close(1)

    def _skip(self) -> None:
        """Drop the blocks of elements that are not content by tag or name.

        What holds the page's body or its article stays, whatever it is called, and so does
        a form around more than half of the text: some sites wrap each page in one.  The
        article is the longest one outside of elements that are not content, so
        comments and teasers that are articles themselves go with what they stand in.
        """
        elements = range(1, len(self.parents))  # parents come first
        lengths, apart = [0] * len(self.parents), [False]
        for text, element in self.blocks:
            lengths[element] += len(text)
        for element in reversed(elements):
            lengths[self.parents[element]] += lengths[element]
        for element in elements:
            apart.append(apart[self.parents[element]] or (self.not_content[element] and self.tags[element] not in ("html", "body", "form")))
        articles = [element for element in elements if self.tags[element] in CONTENT]
        article = max(articles, key=lambda element: (not apart[element], lengths[element]), default=0)
        holds_page = [tag in ("html", "body") for tag in self.tags]
        holds_page[article] = True
        for element in reversed(elements):
            holds_page[self.parents[element]] |= holds_page[element]

        def drop(chosen: Callable[[int], bool]) -> None:
            skipped = [False]
            for element in elements:
                skipped.append(skipped[self.parents[element]] or (not holds_page[element] and chosen(element)))
            self.blocks = [(text, element) for text, element in self.blocks if not skipped[element]]

        drop(lambda element: self.not_content[element] and self.tags[element] != "form")
        if "form" in self.tags:
            sizes = [0] * len(self.parents)
            for text, element in self.blocks:
                sizes[element] += len(text)
            for element in reversed(elements):
                sizes[self.parents[element]] += sizes[element]
            drop(lambda element: self.tags[element] == "form" and 2 * sizes[element] <= sizes[0])

    def main_blocks(self) -> tuple[list[str], list[tuple[int, int, int, int]]]:
        """The text blocks of the article, or of the whole page without one, and the elements that may be the site's.

        An element has the hash of its source, the hash of the longest block beside it, and
        its first and last but one of the blocks.  Plain paragraphs of an article are none:
        what many articles quote is their text.
        """
        has_article = any(self.in_content)
        kept = [not has_article or self.in_content[element] for _, element in self.blocks]
        n_kept = [0, *accumulate(map(int, kept))]
        none = len(self.blocks)
        first, end = [none] * len(self.parents), [0] * len(self.parents)
        for i, (_, element) in enumerate(self.blocks):
            first[element], end[element] = min(first[element], i), i + 1
        for element in range(len(self.parents) - 1, 0, -1):  # parents come first
            parent = self.parents[element]
            first[parent], end[parent] = min(first[parent], first[element]), max(end[parent], end[element])
        sizes = [(len(text), text) for text, _ in self.blocks]
        before = list(accumulate(sizes, max, initial=(0, "")))
        after = list(accumulate(reversed(sizes), max, initial=(0, "")))[::-1]
        elements = []
        for element in range(1, len(self.parents)):
            if first[element] < end[element] and not (self.in_content[element] and self.tags[element] in TEXT):
                beside = max(before[first[element]], after[end[element]])[1]
                beside = xxhash.xxh64_intdigest(beside.encode("utf-8", "replace")) >> 1 if beside else 0
                elements.append((self.hashes[element], beside, n_kept[first[element]], n_kept[end[element]]))
        return [text for (text, _), keep in zip(self.blocks, kept) if keep], elements


def host(url: str | None) -> str:
    """The host of an address in lower case, empty for NULL or an address without one."""
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Each page's ``host``, its text ``blocks``, and the ``elements`` that may be the site's (``Page.main_blocks``)."""
    element = pa.struct([("hash", pa.int64()), ("beside", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [Page(source or "").main_blocks() for source in part["html"].to_pylist()]
                columns = {
                    "page_id": part["page_id"],
                    "url": part["url"],
                    "host": pa.array(map(host, part["url"].to_pylist()), pa.string()),
                    "blocks": pa.array([blocks for blocks, _ in found], pa.list_(pa.string())),
                    "elements": pa.array([elements for _, elements in found], pa.list_(element)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        parsed,
        f"page_id {id_type}, url string, host string, blocks array<string>,"
        " elements array<struct<hash: long, beside: long, first: int, end: int>>",
    )


def site_templates(parsed: DataFrame) -> DataFrame:
    """The elements that recur on many different pages of their host: ``host`` and their ``hashes``.

    Pages differ when the longest block beside the element does, so what recurs because
    an article was copied, with small changes or none, is not taken for the site's.
    An element must stand on ``LEAST_SHARE`` of a host's pages, so a host has no
    more of them than a page has elements, times a constant.
    """
    n_pages = parsed.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    seen = parsed.select("host", F.explode(F.array_distinct(F.transform("elements", lambda e: F.struct(e["hash"], e["beside"])))).alias("e"))
    beside = seen.groupBy("host", "e.hash", "e.beside").agg(F.count(F.lit(1)).alias("n"))
    counts = beside.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n_different"), F.sum("n").alias("n"))
    recurring = counts.where((F.col("n_different") >= LEAST_PAGES) & (2 * F.col("n_different") >= F.col("n")))
    return (
        recurring.join(n_pages, "host")
        .where(F.col("n_different") >= LEAST_SHARE * F.col("n_pages"))
        .groupBy("host")
        .agg(F.collect_list("hash").alias("hashes"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, one row per page.

    Blocks are joined by line ends, white space inside one becomes one space, and
    character references are decoded.  A page with an ``article`` or ``main`` element
    gives that element's text, any other page all of it, both without the site's template.
    NULL or empty html, or html without content, gives an empty text; html cut off in
    the middle gives what is there.
    """
    parsed = written(parsed_pages(pages), "parsed-pages")
    templates = written(site_templates(parsed), "site-templates")
    removed = F.filter("elements", lambda e: F.array_contains("hashes", e["hash"]) & (e["first"] < e["end"]))
    found = parsed.join(sized_broadcast(templates), "host", "left").withColumn("removed", F.coalesce(removed, F.array()))
    kept = F.filter("blocks", lambda _, i: ~F.exists("removed", lambda e: (e["first"] <= i) & (i < e["end"])))
    texts = found.select("page_id", "url", F.array_join(F.when(F.size("removed") > 0, kept).otherwise(F.col("blocks")), "\n").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page of ``tables``."""
    return main_text(read_table(spark, tables, "pages"))
