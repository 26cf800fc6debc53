"""Lines that recur across documents, found with a tree of line templates.

Lines are parsed like log messages, to a fixed depth: first by their number
of words, then by their leading words, with fields that hold digits as
wildcards.  In each leaf, lines that agree on most words form one template,
in which the differing words become wildcards too.  Templates that recur in
many different documents (licence notes, navigation, signatures), or as long
passages in two, stay in the first of them and are dropped from the others.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from operator import eq

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import as_bytes, write_once

LEADING = 3           # words that choose the leaf, besides their number
AGREE = 0.8           # share of words that lines of one template have in common
MIN_DOCUMENTS = 5     # different documents in which a template recurs
PASSAGE_WORDS = 50    # lines of so many words are passages, which hardly come twice by chance
MIN_FOR_PASSAGES = 2  # different documents in which a passage recurs

_DIGIT = re.compile(rb"\d")
_FIELD = b"<*>"


def _hash(data: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(data), "big", signed=True)


def _mask(words: list[bytes]) -> list[bytes]:
    return [_FIELD if _DIGIT.search(w) else w for w in words]


def masked(line: bytes) -> list[bytes]:
    """Words of a line, those with digits as wildcards.

    Passages keep their numbers, so that long rows of different figures differ.
    """
    words = line.split()
    return _mask(words) if len(words) < PASSAGE_WORDS and _DIGIT.search(line) else words


def parse(text: bytes) -> list[tuple[int, int, int, int, bool]]:
    """(line number, leaf, masked line, document, is a passage) of every line with words.

    Leaf, masked line and document are hashes.  The document is known by all
    its masked lines.  Copies of a document are the same one, so they don't
    make its lines recur.
    """
    lines = [(k, masked(line)) for k, line in enumerate(text.split(b"\n")) if line.strip()]
    whole = [b" ".join(words) for _, words in lines]
    document = _hash(b"\n".join(whole))
    return [(k, _hash(b"%d %s" % (len(words), b" ".join(_mask(words[:LEADING])))), _hash(line), document, len(words) >= PASSAGE_WORDS)
            for (k, words), line in zip(lines, whole)]


class Leaf:
    """Templates of lines with equally many words, one line at a time.

    A line joins the template that it shares most words with, if these are at
    least ``agree`` of all; words that differ become wildcards, which agree
    with nothing.  A line that differs from a template in at most d words
    shares one of any d + 1 segments with it, so only templates that have a
    segment in common with the line are compared, however many there are.
    """

    def __init__(self, length: int, agree: float = AGREE):
        self.least = math.ceil(agree * length - 1e-9)
        pieces = length - self.least + 1
        # The leading words are equal in most of a leaf, so they tell nothing apart.
        start = min(LEADING, length - pieces)
        self.edges = [start + (length - start) * k // pieces for k in range(pieces + 1)]
        self.known: list[list[bytes | None]] = []
        self.holders: dict[tuple, list[int]] = {}

    def place(self, line: list[bytes]) -> int:
        """Number of the line's template, a new one if it joins none."""
        segments = [(lo, *line[lo:hi]) for lo, hi in zip(self.edges, self.edges[1:])]
        best, most = -1, self.least - 1
        for k in sorted({k for s in segments for k in self.holders.get(s, ())}):
            same = sum(map(eq, self.known[k], line))
            if same > most:
                best, most = k, same
        if best < 0:
            best = len(self.known)
            self.known.append(list(line))
            for s in segments:
                self.holders.setdefault(s, []).append(best)
        elif most < len(line):
            self.known[best] = [a if a == b else None for a, b in zip(self.known[best], line)]
        return best


def templates(lines: list[list[bytes]], agree: float = AGREE) -> list[int]:
    """Template of each line of one leaf: the number of the first line that formed it."""
    leaf, owners, found = Leaf(len(lines[0]), agree), [], []
    for k, line in enumerate(lines):
        template = leaf.place(line)
        if template == len(owners):
            owners.append(k)
        found.append(owners[template])
    return found


def _leaf_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (leaf, line, words) sorted by leaf and line: the template of each line."""
    name, leaf, owners = None, None, []
    for batch in batches:
        found = []
        for key, line, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2))):
            words = words.split(b" ")
            if leaf is None or key != name:
                name, leaf, owners = key, Leaf(len(words)), []
            template = leaf.place(words)
            if template == len(owners):
                owners.append(line)
            found.append(owners[template])
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.int64())], ["line", "template"])


def recurring_lines(rows: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """All lines of ``rows`` (_row, _id, text) and the masked lines whose template recurs.

    The first result has _row, _id, number, leaf, line, document and passage.
    The second has line and ``first``, the (_id, _row) of the first document that
    holds the line's template.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *line) for row, text in enumerate(as_bytes(batch.column(2))) for line in parse(text)]
            if found:
                owner, *columns = zip(*found)
                own = batch.select([0, 1]).take(pa.array(owner)).columns
                yield pa.RecordBatch.from_arrays([*own, *[pa.array(c) for c in columns]],
                                                 ["_row", "_id", "number", "leaf", "line", "document", "passage"])

    kind = rows.schema["_id"].dataType.simpleString()
    lines = write_once(rows.select("_row", "_id", "text").mapInArrow(
        places, f"_row long, _id {kind}, number long, leaf long, line long, document long, passage boolean"), "lines")
    seen = lines.select("leaf", "line", "document", "passage").distinct()
    # All lines of a leaf, and so of a template, have equally many words.
    enough = F.when(F.col("passage"), min(MIN_FOR_PASSAGES, min_documents)).otherwise(min_documents)
    often = lambda df, key: (df.select(key, "document", "passage").distinct().groupBy(key, "passage").agg(F.count("*").alias("n"))
                             .where(F.col("n") >= enough).select(key))
    busy = write_once(often(seen, "leaf"), "busy-leaves")

    # The words themselves are needed only in leaves that recur, once for each different line.
    sources = (lines.join(busy, "leaf", "left_semi").groupBy("leaf", "line")
               .agg(F.min(F.struct("_row", "number")).alias("at")).select("leaf", "line", "at.*"))
    wanted = sources.groupBy("_row").agg(F.collect_list(F.struct("number", "leaf", "line")).alias("wanted"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, wishes in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                split = text.split(b"\n")
                for w in wishes:
                    found.append((w["leaf"], w["line"], b" ".join(masked(split[w["number"]])).decode("utf-8", "replace")))
            columns = zip(*found) if found else [()] * 3
            kinds = (pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["leaf", "line", "words"])

    worded = rows.join(wanted, "_row").select("text", "wanted").mapInArrow(words, "leaf long, line long, words string")
    formed = worded.repartition("leaf").sortWithinPartitions("leaf", "line").mapInArrow(_leaf_templates, "line long, template long")
    formed = write_once(formed, "line-templates")
    recurring = often(seen.select("line", "document", "passage").join(formed, "line"), "template")
    repeated = formed.join(recurring, "template")
    # Documents without an id come last.
    first = lines.groupBy("line").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("first"))
    first = repeated.join(first, "line").groupBy("template").agg(F.min("first").alias("first"))
    return lines, repeated.join(first, "template").select("line", "first")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Id, ``text`` without recurring lines, ``n_lines`` (lines with words) and ``n_dropped`` of every row.

    A recurring template stays in the document with the smallest id, so no
    content is lost from the table as a whole.  Lines without words stay where
    they are.  Null texts stay null.  ``min_documents`` is for lines of fewer
    than 50 words; longer ones recur from two different documents on.
    """
    rows = write_once(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
                      .withColumn("_row", F.monotonically_increasing_id()), "line-documents")
    lines, recurring = recurring_lines(rows, min_documents)
    marked = lines.join(recurring, "line", "left").withColumn("drop", F.col("first._row") != F.col("_row"))
    per_row = marked.groupBy("_row").agg(F.count("*").alias("n_lines"), F.collect_list(F.when(F.col("drop"), F.col("number"))).alias("gone"))
    kept = F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("gone", k.cast("bigint")))
    return rows.join(per_row, "_row", "left").select(
        F.col("_id").alias(id_col), F.when(F.size("gone") > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
