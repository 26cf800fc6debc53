"""Spreadsheet workbooks (``.xlsx``) read into one long table, in parallel over files.

Spark has no spreadsheet source, so files are listed with the ``binaryFile``
source (glob filter, partition pruning and parallel listing included) and
each file is opened on an executor by a small parser over the standard
library's ``zipfile`` and ``xml.etree``: a workbook is a zip of XML parts,
one per sheet, plus a table of shared strings.  The parser streams each sheet
and emits one row per data row of the sheet, with the header name of every
cell attached; all typing (dates, numbers, dropping the saved index column,
unpivoting) is done afterwards with built-in expressions.

A file's rows never leave the task that read it, and one workbook is the unit
of work: the size of a task is the size of one file.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL = T.StructType([T.StructField("column", T.StringType()), T.StructField("text", T.StringType()),
                     T.StructField("number", T.DoubleType())])
SHEET_ROWS = T.StructType([
    T.StructField("workbook", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("sheet_pos", T.IntegerType()), T.StructField("row_pos", T.LongType()),
    T.StructField("cells", T.ArrayType(CELL)),
])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_ROW, _CELL, _VALUE = f"{_MAIN}row", f"{_MAIN}c", f"{_MAIN}v"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day 0 of the 1900 date system as spreadsheet programs count it (serial 1 = 1900-01-01, with the 1900 leap bug).
EXCEL_EPOCH = "1899-12-30"


@lru_cache(maxsize=16384)   # a sheet has at most that many columns
def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_MAIN}t"))


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    out = []
    for s in book.iter(f"{_MAIN}sheet"):
        t = target[s.get(f"{_REL}id")]
        out.append((s.get("name"), t.lstrip("/") if t.startswith("/") else posixpath.join("xl", t)))
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]


def _cell_value(c, shared: list[str]) -> tuple[str | None, float | None]:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return _text(c), None
    v = c.find(_VALUE)
    raw = v.text if v is not None else None
    if raw is None:
        return None, None
    if kind == "s":
        return shared[int(raw)], None
    if kind in ("str", "e"):
        return raw, None
    if kind == "b":
        return raw, float(raw)
    try:
        return raw, float(raw)
    except ValueError:
        return raw, None


def workbook_rows(content: bytes, sheets: tuple[str, ...] | None = None) -> Iterator[tuple[str, int, int, list[tuple]]]:
    """Data rows of each sheet of one workbook, whose first row is the header.

    A row is the sheet's name and position, the row's own position and its
    cells from left to right as (header name, text, number).
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        for pos, (sheet, part) in enumerate(_sheets(z)):
            if sheets is not None and sheet not in sheets:
                continue
            header: dict[int, str] | None = None
            data_pos = 0
            with z.open(part) as f:
                for _, row in ElementTree.iterparse(f):
                    if row.tag != _ROW:
                        continue
                    values = {_col_index(c.get("r").rstrip("0123456789")): _cell_value(c, shared) for c in row.iter(_CELL)}
                    row.clear()
                    if header is None:
                        header = {i: (t or "") for i, (t, _) in values.items()}
                        continue
                    yield sheet, pos, data_pos, [(header.get(i, ""), *values[i]) for i in sorted(values)]
                    data_pos += 1


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of (workbook, sheet, sheet position, row position, cells), column by column."""
    books, names, sheet_pos, row_pos, cells = zip(*rows)
    ends = list(accumulate(map(len, cells), initial=0))
    column, text, number = zip(*chain.from_iterable(cells)) if ends[-1] else ((), (), ())
    cell = pa.StructArray.from_arrays([pa.array(column, pa.string()), pa.array(text, pa.string()), pa.array(number, pa.float64())],
                                      ["column", "text", "number"])
    return pa.RecordBatch.from_arrays(
        [pa.array(books, pa.string()), pa.array(names, pa.string()), pa.array(sheet_pos, pa.int32()), pa.array(row_pos, pa.int64()),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), cell)], SHEET_ROWS.fieldNames())


def _parse_batches(batches, sheets):
    """Rows of many workbooks share a batch, since most workbooks are small."""
    rows = []
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            name = posixpath.basename(path)
            for row in workbook_rows(content, sheets):
                rows.append((name, *row))
                if len(rows) == 4096:
                    yield _record_batch(rows)
                    rows = []
    if rows:
        yield _record_batch(rows)


def read_sheet_rows(spark: SparkSession, folder: str, glob: str = "*.xlsx",
                    sheets: tuple[str, ...] | None = None) -> DataFrame:
    """One row per data row of every sheet (or of the named ``sheets``) of the workbooks in a folder."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInArrow(lambda it: _parse_batches(it, sheets), SHEET_ROWS)


def _as_date(cell: Column) -> Column:
    """A date cell: a day serial number, or ISO text."""
    serial = F.date_add(F.lit(EXCEL_EPOCH).cast("date"), F.floor(cell.getField("number")).cast("int"))
    return F.when(cell.getField("number").isNotNull(), serial).otherwise(
        F.try_to_date(F.trim(cell.getField("text")), "yyyy-MM-dd"))


def ingest_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx", date_column: str = "date",
                     sheets: tuple[str, ...] | None = None) -> DataFrame:
    """Workbooks with one sheet per series, as a long table.

    Columns: ``workbook, series_id`` (the sheet name), ``field`` (the column
    header), ``obs_date, value, row_pos``.  The saved index column (empty
    header) is dropped; the date column dates every cell of its row; an empty
    cell gives no row, and a cell that is not a number gives a null value.
    """
    rows = read_sheet_rows(spark, folder, glob, sheets)
    is_date = lambda c: F.lower(F.trim(c.getField("column"))) == date_column.lower()
    date_cell = F.try_element_at(F.filter("cells", is_date), F.lit(1))
    values = F.filter("cells", lambda c: ~is_date(c) & (F.trim(c.getField("column")) != "")
                      & (c.getField("text").isNotNull()))
    out = rows.select("workbook", F.col("sheet").alias("series_id"), "row_pos",
                      _as_date(date_cell).alias("obs_date"), F.explode(values).alias("_c"))
    return out.select("workbook", "series_id", F.trim(F.col("_c.column")).alias("field"), "obs_date",
                      F.col("_c.number").alias("value"), "row_pos").where(F.col("obs_date").isNotNull())
