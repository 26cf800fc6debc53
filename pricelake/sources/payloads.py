"""Generic extraction from stored payloads: HTML tables, JSON arrays, XML records.

Every extractor is a projection over the payload table followed by
``posexplode``; it runs where the payload rows are, with no shuffle.  Filters
on ``feed`` or ``content_type`` sit below the extraction, so Parquet skips
the bodies of other feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import html

XML_RECORD_SCHEMA = ("Record array<struct<_Date: string, _Id: string, Nominal: string, Value: string, "
                     "VunitRate: string, Buy: string, Sell: string, _Code: string>>, _corrupt_record string")


def is_blank(body: Column) -> Column:
    return body.isNull() | F.regexp_like(body, F.lit(r"^\s*$"))


def json_ok(body: Column) -> Column:
    """True when the body is one valid JSON value, repeated keys and any size included.

    The body is read as the only element of an array inside an object, which
    fails on anything cut off or left over.
    """
    wrapped = F.concat(F.lit('{"body":['), body, F.lit("]}"))
    read = F.from_json(wrapped, "body array<string>, _bad string", {
        "columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false", "maxStringLen": str(2 ** 31 - 1)})
    return F.coalesce(read["_bad"].isNull() & (F.size(read["body"]) == 1), F.lit(False))


def xml_parsed(body: Column) -> Column:
    """Records of an XML body; ``_corrupt_record`` is set when it is not well-formed."""
    return F.from_xml(body, XML_RECORD_SCHEMA,
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})


def table_rows(payloads: DataFrame, table_index: int | None = 0, keep: tuple[str, ...] = (),
               header_row: int = 0, skip_rows: int = 0) -> DataFrame:
    """One row per table row: payload_id, table_pos, row_pos, cells (plus ``keep`` columns).

    With ``table_index`` only that table is read; with ``None`` every table.
    Row ``header_row`` of each table rides along as ``header`` for feeds that
    address columns by name; the first ``skip_rows`` rows are left out, and
    ``row_pos`` stays the row's position in its table.
    """
    base = payloads.select("payload_id", *keep, html.tables(F.col("body")).alias("_tables"))
    if table_index is None:
        tabled = base.select("payload_id", *keep, F.posexplode("_tables").alias("table_pos", "_t"))
    else:
        tabled = base.select("payload_id", *keep, F.lit(table_index).alias("table_pos"),
                             F.try_element_at("_tables", F.lit(table_index + 1)).alias("_t"))
    rowed = tabled.select("payload_id", *keep, "table_pos",
                          F.transform(html.rows(F.col("_t")), lambda r: html.cells(r)).alias("_rows"))
    out = rowed.select("payload_id", *keep, "table_pos",
                       F.try_element_at("_rows", F.lit(header_row + 1)).alias("header"),
                       F.posexplode("_rows").alias("row_pos", "cells"))
    return out.where(F.col("row_pos") >= skip_rows) if skip_rows else out


def table_row_arrays(payloads: DataFrame, table_index: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one table as an array of cell arrays, one row per payload."""
    t = F.try_element_at(html.tables(F.col("body")), F.lit(table_index + 1))
    return payloads.select("payload_id", *keep,
                           F.transform(html.rows(t), lambda r: html.cells(r)).alias("rows"))


def json_array_at(body: Column, path: str) -> Column:
    """Elements (compact JSON text) of the array at a path, or null when absent or not an array."""
    found = F.get_json_object(body, path)
    return F.when(F.ltrim(found).startswith("["), F.from_json(found, "array<string>"))


def json_records(payloads: DataFrame, path: str | None = None) -> DataFrame:
    """One row per element of the price array of each JSON payload.

    The array is the one at ``path`` (a JSON path such as ``$.data.prices``)
    when given; otherwise the first of: the body itself, ``data.prices``,
    ``data.spotPrices``, ``data``.  Elements are re-serialised as compact JSON.
    """
    body = F.col("body")
    top = F.when(F.ltrim(body).startswith("["), F.from_json(body, "array<string>"))
    if path is not None:
        found = top if path == "$" else json_array_at(body, path)
    else:
        found = F.coalesce(top, json_array_at(body, "$.data.prices"), json_array_at(body, "$.data.spotPrices"),
                           json_array_at(body, "$.data"))
    return (payloads.where(json_ok(body))
            .select("payload_id", F.posexplode(found).alias("elem_pos", "elem")))


def xml_records(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per Record element of well-formed XML payloads; values stay text."""
    parsed = payloads.select("payload_id", *keep, xml_parsed(F.col("body")).alias("_x"))
    return (parsed.where(F.col("_x._corrupt_record").isNull())
            .select("payload_id", *keep, F.posexplode("_x.Record").alias("rec_pos", "_r"))
            .select("payload_id", *keep, "rec_pos",
                    F.col("_r._Date").alias("date_text"), F.col("_r._Id").alias("id"),
                    F.col("_r.Nominal").alias("nominal"), F.col("_r.Value").alias("value_text"),
                    F.col("_r.VunitRate").alias("vunit_rate"), F.col("_r._Code").alias("metal_code"),
                    F.col("_r.Buy").alias("buy"), F.col("_r.Sell").alias("sell")))


def xml_rows(payloads: DataFrame, row_tag: str = "Record", attributes: tuple[str, ...] = (),
             children: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``row_tag`` element of well-formed XML payloads, named attributes and children as text.

    Columns: payload_id, ``keep``, rec_pos, then one column per attribute and
    per child element, named as in the document; values stay text, so a
    decimal comma is never read as a thousands mark.
    """
    fields = [f"_{a}: string" for a in attributes] + [f"{c}: string" for c in children]
    schema = f"{row_tag} array<struct<{', '.join(fields)}>>, _corrupt_record string"
    parsed = payloads.select("payload_id", *keep, F.from_xml(
        F.col("body"), schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}).alias("_x"))
    return (parsed.where(F.col("_x._corrupt_record").isNull() & ~is_blank(F.col("body")))
            .select("payload_id", *keep, F.posexplode(f"_x.{row_tag}").alias("rec_pos", "_r"))
            .select("payload_id", *keep, "rec_pos", *[F.col(f"_r._{a}").alias(a) for a in attributes],
                    *[F.col(f"_r.{c}").alias(c) for c in children]))


SCRIPT_JSON = r"(?is)<script\b[^>]*type\s*=\s*[\"']?application/(?:ld\+)?json[\"']?(?=[\s>])[^>]*>(.*?)</script>"


def embedded_json(payloads: DataFrame) -> DataFrame:
    """Bodies of JSON script tags, flagged valid or not (invalid ones are reported, not parsed)."""
    scripts = F.regexp_extract_all(F.col("body"), F.lit(SCRIPT_JSON), 1)
    out = payloads.select("payload_id", F.posexplode(scripts).alias("script_pos", "json"))
    return out.withColumn("valid", json_ok(F.col("json")))
