"""Main text of web pages by wrapper induction over the pages of each host.

Pages of one host share a template.  Each page's block tree is aligned with
the host's commonest outline by simple tree matching.  An element that holds
the same text on most of the host's pages is part of the template; the
varying ones are slots for content.  Slots in the page's furniture (menus,
footers, adverts, comments and so on) are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import write_once
from pricelake.llm.page_tree import Block, align, read_page

MIN_PAGES = 5         # different pages that must share a text before it can be template
SHARE = 0.5           # share of a host's different pages that must hold it


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return F.when(host != "", host)


def _hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "replace")), "big", signed=True)


def _wanted(blocks: list[Block]) -> list[Block]:
    """Blocks outside the furniture; only those of the main elements if these hold most of the text."""
    blocks = [b for b in blocks if not b.furniture]
    main = [b for b in blocks if b.main]
    return main if 2 * sum(len(b.text) for b in main) > sum(len(b.text) for b in blocks) else blocks


def induce_templates(pages: DataFrame, host: Column, html_col: str = "html") -> DataFrame:
    """Per host its ``reference`` outline and ``constants``, hashes of (place, text) that belong to the template.

    Pages count by their longest block, so that copies of one article count
    once and never turn the article into template.
    """
    pages = pages.select(host.alias("host"), F.col(html_col).alias("html")).where("host is not null and html is not null")

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for html in batch.column(1).to_pylist():
                outline, blocks = read_page(html)
                wanted = _wanted(blocks)
                article = _hash(max((b.text for b in wanted), key=len, default=""))
                rows.append((outline, article, [b.node for b in wanted], [_hash(b.text) for b in wanted]))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, _OUTLINES)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["host", "outline", "article", "places", "texts"])

    seen = write_once(pages.mapInArrow(outlines, "host string, outline string, article long, places array<int>, texts array<long>"),
                      "page-outlines")
    common = seen.groupBy("host", "outline").count().groupBy("host").agg(
        F.max_by("outline", F.struct("count", "outline")).alias("reference"))
    sizes = seen.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= MIN_PAGES)
    hosts = write_once(common.join(sizes, "host"), "page-hosts")

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host, article, slot = [], [], []
            for name, key, outline, reference, places, texts in zip(*(c.to_pylist() for c in batch.columns)):
                match = align(outline, reference)
                for found in {slot_key(match[p], t) for p, t in zip(places, texts) if p in match}:
                    host.append(name)
                    article.append(key)
                    slot.append(found)
            yield pa.RecordBatch.from_arrays([pa.array(host, pa.string()), pa.array(article, pa.int64()), pa.array(slot, pa.int64())],
                                             ["host", "article", "slot"])

    filled = seen.join(hosts, "host").select("host", "article", "outline", "reference", "places", "texts").mapInArrow(
        slots, "host string, article long, slot long")
    shared = filled.distinct().groupBy("host", "slot").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_PAGES)
    constants = (shared.join(hosts.select("host", "pages"), "host").where(F.col("n") >= SHARE * F.col("pages"))
                 .groupBy("host").agg(F.collect_list("slot").alias("constants")))
    return write_once(hosts.join(constants, "host").select("host", "reference", "constants"), "page-templates")


_OUTLINES = (pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))


def slot_key(place: int, text: int) -> int:
    """One number for a text at a place of the reference outline."""
    return _hash(f"{place}:{text}")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Id, url, ``text`` and ``n_chars`` (code points) of every page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds in page order.  A page without
    main text, null and empty ones included, has an empty text.  Pages without
    a host are read by their own structure alone, as are those of hosts with
    fewer than five different pages.
    """
    templates = induce_templates(pages, host_of(F.col(url_col)), html_col)
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("_html"), host_of(F.col(url_col)).alias("host"))
    rows = rows.join(templates, "host", "left").select(id_col, url_col, "_html", "reference", "constants")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html, reference, constants in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
                outline, blocks = read_page(html or "")
                blocks = _wanted(blocks)
                if constants:
                    match, constants = align(outline, reference), set(constants)
                    blocks = [b for b in blocks if b.node not in match or slot_key(match[b.node], _hash(b.text)) not in constants]
                found.append("\n".join(b.text for b in blocks))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())],
                                             [id_col, url_col, "text"])

    kinds = dict(rows.dtypes)
    out = rows.mapInArrow(texts, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string")
    return out.withColumn("n_chars", F.char_length("text").cast("long"))
