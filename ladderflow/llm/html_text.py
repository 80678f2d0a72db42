"""Main text of web pages, with site templates removed.

Pages of one site repeat whole element subtrees: boxes of links, notices,
sign-up forms. Every container's subtree is hashed, the hashes are counted per
host, and text in subtrees that many different pages share is dropped. Elements whose tag
or class says that they aren't content are left out from the start, and a
page's article element, if it has one, bounds its main text. Copies of an
article recur too, with all that is in them, so pages whose other text is the
same count as one.

A class name such as `sidebar` hides an element, but one that only mentions it,
such as `with-sidebar`, doesn't.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderflow.llm.words import stored

#: A template is on at least so many different pages of its host, however large that is.
MIN_PAGES = 5
#: Pages with an article that have less of their text outside shared subtrees are told apart by their largest
#: shared subtree, as that is how copies with another date or counter look. Without an article, any other text counts.
MIN_OTHER_TEXT = 0.1

# A quote belongs to a value only after an equals sign, and only if it is closed.
_TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|[!?/][^>]*+>)""")
#: Their content is text or code up to the end tag, never markup.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp", "noembed"}
NOT_CONTENT = {"head", "nav", "footer", "aside", "form", "svg", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video", "math"}
CONTAINERS = {"div", "section", "article", "main", "ul", "ol", "dl", "table", "header", "figure", "details", "center", "body"} | NOT_CONTENT
BLOCKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "blockquote", "pre", "hr",
    "address", "figcaption", "summary", "fieldset", "legend", "html",
}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
#: An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "head": {"body"},
}
#: Such an element doesn't end others beyond the nearest of these.
NESTING = {"ul", "ol", "dl", "table", "menu"}

_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: A word of a class name, id or role that marks an element as something else than content.
_OTHER = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|"
    r"comments?|disqus|share|sharing|social|related|newsletter|subscribe|widget|pagination|pager|login|signup|complementary|contentinfo|search)(?=[_-]|$)",
    re.I,
)
#: Names with these words only say how an element with content looks or what else is on the page.
_MENTIONS = re.compile(r"(?:^|[_-])(?:with|without|has|no|is|open|opened|closed|enabled|disabled|left|right|layout|content|page|main|article|post|entry|body)(?=[_-]|$)", re.I)


def is_other(attributes: str) -> bool:
    """Whether a class name, id or role says that an element isn't content."""
    names = (name for found in _NAMES.findall(attributes) for name in "".join(found).split())
    return any(_OTHER.search(name) and not _MENTIONS.search(name) for name in names)


_PRIME = (1 << 61) - 1
_BASE = 1_000_003


class Page(NamedTuple):
    """Main text of a page: blocks, each with the number of the container around it (or -1), and all containers.

    Containers have the number of the one around them, which is smaller, and the
    hash of their subtree.
    """

    blocks: list[tuple[str, int]]
    parents: list[int]
    subtrees: list[int]
    has_article: bool


def parse_page(page: str, by_name: bool = True) -> Page:
    """Take a page apart. With `by_name`, class names, ids and roles can hide elements."""
    blocks: list[tuple[str, int, int]] = []  # text, container, region (2 article, 1 main, 0 other)
    parts: list[str] = []
    parents: list[int] = []
    subtrees: list[int] = []
    stack: list[tuple] = []  # tag, hidden, container around or of the element, whether it is one, sum and count at its start
    open_tags: Counter[str] = Counter()
    hidden = article = main = 0
    total, count, at, size = 0, 0, 0, len(page)

    def feed(piece: str) -> None:
        nonlocal total, count
        total = (total * _BASE + xxhash.xxh3_64_intdigest(piece)) % _PRIME
        count += 1

    def flush() -> None:
        if parts:
            text = " ".join(entities.unescape("".join(parts)).split())
            parts.clear()
            if text:
                blocks.append((text, stack[-1][2] if stack else -1, 2 if article else 1 if main else 0))

    def close() -> None:
        nonlocal hidden, article, main
        tag, was_hidden, number, is_container, began, before = stack.pop()
        open_tags[tag] -= 1
        hidden -= was_hidden
        article -= tag == "article" and not was_hidden
        main -= tag == "main" and not was_hidden
        if is_container:
            subtrees[number] = (total - began * pow(_BASE, count - before, _PRIME)) % _PRIME

    def close_through(place: int) -> None:
        while len(stack) > place:
            close()

    while at < size:
        found = _TAG.search(page, at)
        text = page[at : found.start() if found else size]
        if text:
            if text.strip():
                feed(text)
            if not hidden:
                parts.append(text)
        if not found:
            break
        at = found.end()
        if found[1]:
            end = page.find("-->", found.start() + 2)
            at = size if end < 0 else end + 3
            continue
        if not found[3]:
            continue
        tag, attributes = found[3].lower(), found[4]
        feed(f"{found[2]}{tag}")
        if tag in BLOCKS:
            flush()
        if found[2]:
            if open_tags[tag]:
                close_through(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if tag in VOID:
            if tag == "br" and not hidden:
                parts.append(" ")
            continue
        if tag in BLOCKS:  # some elements end where the next one begins
            for i in range(len(stack) - 1, -1, -1):
                if tag in ENDED_BY.get(stack[i][0], ()):
                    close_through(i)
                    break
                if stack[i][0] in NESTING or stack[i][0] in CONTAINERS:
                    break
        named = by_name and attributes and tag not in ("body", "html", "main") and is_other(attributes)
        other = tag in NOT_CONTENT or tag == "header" and not article or bool(named)
        if other or hidden or tag in CONTAINERS:
            around = stack[-1][2] if stack else -1
            is_container = not other and not hidden and tag not in ("article", "main", "body")
            if is_container:
                parents.append(around)
                subtrees.append(0)
            stack.append((tag, other, len(subtrees) - 1 if is_container else around, is_container, total, count))
            open_tags[tag] += 1
            hidden += other
            article += tag == "article" and not other
            main += tag == "main" and not other
    flush()
    close_through(0)
    region = max((block[2] for block in blocks), default=0)
    if by_name and not blocks:
        return parse_page(page, by_name=False)  # a name that hides all there is was misread
    return Page([block[:2] for block in blocks if block[2] == region], parents, subtrees, region > 0)


def text_blocks(page: str) -> list[tuple[str, int]]:
    """Blocks of main text in page order, each with the number of its container."""
    return parse_page(page).blocks


def without_templates(page: dict) -> str:
    """Text of the blocks that are in none of the template subtrees."""
    templates, gone = set(page["templates"] or ()), []
    for parent, subtree in zip(page["parents"], page["subtrees"]):
        gone.append(subtree in templates or parent >= 0 and gone[parent])
    return "\n".join(block["text"] for block in page["blocks"] if block["within"] < 0 or not gone[block["within"]])


def main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` of every page.

    A null or empty page has an empty text. Blocks of text are joined by one
    line break. Extra columns are ignored; repeated rows give repeated results.

    Pages are parsed twice, first for their subtrees alone, because that takes
    less room than to keep all texts until the templates are known.
    """
    sums = "host string, row long, has_article boolean, all_text long, all_chars long, subtrees array<struct<subtree:long,text:long,chars:long>>"
    parts = "row long, blocks array<struct<text:string,within:int>>, parents array<int>, subtrees array<long>"
    counted, taken_apart = (to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (sums, parts))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch.column("html"):
                page = parse_page(html.as_py() or "")
                whole, direct = [0, 0], {}
                for text, within in page.blocks:
                    # A subtree that recurs takes those inside it along, so the innermost one tells enough.
                    for sums in (whole, direct.setdefault(page.subtrees[within], [0, 0])) if within >= 0 else (whole,):
                        sums[0] ^= xxhash.xxh3_64_intdigest(text) >> 1
                        sums[1] += len(text)
                subtrees = [{"subtree": x, "text": t, "chars": n} for x, (t, n) in direct.items()]
                found.append({"has_article": page.has_article, "all_text": whole[0], "all_chars": whole[1], "subtrees": subtrees})
            yield pa.RecordBatch.from_pylist(
                [{"host": host, "row": row, **page} for host, row, page in zip(batch.column("host").to_pylist(), batch.column("row").to_pylist(), found)], schema=counted
            )

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, html in zip(batch.column("row"), batch.column("html")):
                page = parse_page(html.as_py() or "")
                blocks = [{"text": text, "within": within} for text, within in page.blocks]
                found.append({"row": row.as_py(), "blocks": blocks, "parents": page.parents, "subtrees": page.subtrees})
            rows = pa.RecordBatch.from_pylist(found, schema=taken_apart)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), *rows.columns], ["page_id", "url", *rows.schema.names])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = ("blocks", "parents", "subtrees", "templates")
            texts = [without_templates({name: batch.column(name)[i].as_py() for name in names}) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    # Rows are known by their hash; equal rows have equal templates.
    source = pages.select("page_id", F.col("url").cast("string"), host.alias("host"), F.xxhash64("page_id", "url", "html").alias("row"), F.col("html").cast("string"))
    containers = stored(source.select("host", "row", "html").mapInArrow(hashed, sums).withColumn("page", F.monotonically_increasing_id()), "subtrees")
    subtrees = containers.select("host", "row", "page", "has_article", "all_text", "all_chars", F.inline("subtrees"))
    shared = subtrees.groupBy("host", "subtree").agg(F.count("*").alias("n_pages")).where(F.col("n_pages") >= MIN_PAGES).drop("n_pages")
    page = Window.partitionBy("page")
    least = F.when(F.col("has_article"), MIN_OTHER_TEXT * F.col("all_chars")).otherwise(1)
    other = F.when(
        F.col("all_chars") - F.sum("chars").over(page) >= least, F.col("all_text").bitwiseXOR(F.expr("bit_xor(text)").over(page))
    ).otherwise(F.max(F.struct("chars", "subtree")).over(page)["subtree"])
    templates = (
        subtrees.join(shared, ["host", "subtree"])
        .select("host", "subtree", other.alias("other"))
        .groupBy("host", "subtree")
        .agg(F.count_distinct("other").alias("n_pages"))
        .where(F.col("n_pages") >= MIN_PAGES)
        .select("host", "subtree")
    )
    removed = subtrees.join(templates, ["host", "subtree"]).groupBy("row").agg(F.collect_set("subtree").alias("templates"))
    return (
        source.mapInArrow(parsed, f"page_id {id_type}, url string, {parts}")
        .join(removed, "row", "left")
        .mapInArrow(joined, f"page_id {id_type}, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
