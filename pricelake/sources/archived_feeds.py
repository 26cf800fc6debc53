"""Parsers of the archived feed layouts: exchange JSON APIs, per-metal pages, old fix tables.

These layouts were read by earlier generations of the pipeline and are kept so
that stored responses of those years can still be normalised.  Like the
current feeds (:mod:`pricelake.sources.feeds`), each parser is a filter on
``feed`` pushed into the scan, a projection of the body and an explode: no
shuffle, built-in expressions only.  Output is the observation layout
``payload_id, series_id, field, obs_date, value, row_pos`` unless noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import dates, html, numbers
from pricelake.sources.feeds import _out, of_feed
from pricelake.sources.payloads import json_ok, xml_records

# Exchange API envelope: rows of a title, a business date-time and quote values as text.
EXCHANGE_ROWS_SCHEMA = ("struct<Rows: array<struct<RowTitle: string, BusinessDateTime: string, "
                        "Values: array<string>>>>")

# Formats of the date texts of archived pages: ISO, day-first, '05 March 2024', '5 Mar 2024'.
DETAIL_DATE_FORMATS = (dates.ISO, dates.DAY_FIRST, "dd/MM/yyyy", "d MMMM yyyy", dates.DAY_SHORT_MONTH,
                       dates.MONTH_NAME_DAY)

# Columns of the old fix table that are not prices (zero-based), and the metals by header name.
FIX_TABLE_DROP = (1, 4, 6)
FIX_TABLE_METALS = {"Gold": "fix_gold", "Silver": "fix_silver", "Platinum": "fix_platinum",
                    "Palladium": "fix_palladium"}


def _business_date(text: Column) -> Column:
    """Date of an API date-time text such as ``2024-03-05T00:00:00``: its day part."""
    return F.try_to_date(F.substring(F.trim(text), 1, 10), dates.ISO)


def _exchange_rows(payloads: DataFrame, feed: str) -> DataFrame:
    p = of_feed(payloads, feed).where(json_ok(F.col("body")))
    return p.select("payload_id", F.col("series_hint").alias("series_id"),
                    F.from_json("body", EXCHANGE_ROWS_SCHEMA).getField("Rows").alias("_rows"))


def exchange_quotes(payloads: DataFrame, feed: str = "exchange_quotes") -> DataFrame:
    """Exchange quote JSON: the offer ``Values[1]`` of the first row, dated by that row's business date.

    The instrument is named only in the request (``series_hint``).  Each
    payload dates its own metal; a payload with an empty row list gives nothing.
    """
    first = F.try_element_at(F.col("_rows"), F.lit(1))
    out = _exchange_rows(payloads, feed).select(
        "payload_id", "series_id", F.lit("offer").alias("field"),
        _business_date(first.getField("BusinessDateTime")).alias("obs_date"),
        numbers.loose_number(F.get(first.getField("Values"), 1)).alias("value"),
        F.lit(0).alias("row_pos"))
    return _out(out)


def contract_curve(payloads: DataFrame, feed: str = "exchange_quotes") -> DataFrame:
    """Every contract row of exchange JSON mapped to its quote values, one row per value.

    Columns: ``payload_id, series_id, obs_date, row_pos, row_title, value_pos,
    value``.  Values stay in their published order; unreadable ones are null.
    """
    rows = _exchange_rows(payloads, feed).select(
        "payload_id", "series_id", F.posexplode("_rows").alias("row_pos", "_r"))
    vals = rows.select("payload_id", "series_id", "row_pos",
                       _business_date(F.col("_r.BusinessDateTime")).alias("obs_date"),
                       F.trim(F.col("_r.RowTitle")).alias("row_title"),
                       F.posexplode_outer("_r.Values").alias("value_pos", "_v"))
    return vals.select("payload_id", "series_id", "obs_date", F.col("row_pos").cast("long"), "row_title",
                       F.col("value_pos").cast("long"), numbers.loose_number(F.col("_v")).alias("value"))


def exchange_detail(payloads: DataFrame, feed: str = "exchange_detail", layout: str = "current") -> DataFrame:
    """Per-metal detail pages: price from data cell 1, date from a detail span.

    ``layout='current'`` reads the date from detail span 3; ``'older'`` from
    span 2 without its first three words (``Data valid for 05 March 2024``).
    Each page dates its own metal.
    """
    p = of_feed(payloads, feed)
    cells = F.transform(html.elements(F.col("body"), "td", "data-set-table__cell"), html.markup_text)
    spans = F.transform(html.elements(F.col("body"), "span", "data-set-tabs__content-detail"), html.markup_text)
    if layout == "current":
        date_text = F.try_element_at(spans, F.lit(4))
    elif layout == "older":
        words = F.split(F.trim(F.regexp_replace(F.try_element_at(spans, F.lit(3)), r"\W+", " ")), " ")
        date_text = F.array_join(F.slice(words, 4, 10), " ")
    else:
        raise ValueError(f"unknown layout {layout!r}")
    out = p.select("payload_id", F.col("series_hint").alias("series_id"), F.lit("price").alias("field"),
                   dates.to_business_date(date_text, DETAIL_DATE_FORMATS).alias("obs_date"),
                   numbers.to_number(F.try_element_at(cells, F.lit(2)), "comma", "dot").alias("value"),
                   F.lit(0).alias("row_pos"))
    return _out(out)


def _price_columns(row: Column) -> Column:
    """A table row without the old fix table's non-price columns."""
    return F.filter(row, lambda c, i: ~i.isin(*FIX_TABLE_DROP))


def _cell_named(name: str) -> Column:
    """Cell of the current row under the header ``name``; null when there is no such column."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))


def fix_table(payloads: DataFrame, feed: str = "fix_table") -> DataFrame:
    """Old fix pages: the second table, without its non-price columns.

    Row 0 is the header; rows 0 to 2 are not data.  Metals are found by header
    name, a dash is a missing fix (null), and ``row_pos`` counts data rows.
    """
    rows = F.transform(html.rows(F.try_element_at(html.tables(F.col("body")), F.lit(2))), html.cells)
    p = of_feed(payloads, feed).select("payload_id", F.transform(rows, _price_columns).alias("_rows"))
    p = p.select("payload_id", F.try_element_at("_rows", F.lit(1)).alias("header"),
                 F.posexplode(F.filter("_rows", lambda r, i: i >= 3)).alias("row_pos", "cells"))
    metals = F.array(*[F.struct(F.lit(sid).alias("series_id"),
                                numbers.to_number(F.nullif(F.trim(_cell_named(name)), F.lit("-")), "comma", "dot")
                                .alias("value"))
                       for name, sid in FIX_TABLE_METALS.items()])
    out = p.select("payload_id", "row_pos",
                   dates.to_business_date(_cell_named("Date"), DETAIL_DATE_FORMATS).alias("obs_date"),
                   F.inline(metals))
    return _out(out.withColumn("field", F.lit("fix")))


def bank_metals_xml(payloads: DataFrame, code_map: DataFrame, feed: str = "bank_metals_xml") -> DataFrame:
    """Bank metal XML: ``Record`` elements of a day-first ``Date``, a metal ``Code``, ``Buy`` and ``Sell``.

    Only the sell price is kept.  The code is decoded in its own column by the
    code book's metal entries (codes 1 to 4); an unknown code passes through.
    Prices use space thousands and a decimal comma.
    """
    book = code_map.where(F.col("domain") == "metal").select(F.col("code").alias("_code"), F.col("name"))
    recs = xml_records(of_feed(payloads, feed))
    recs = recs.join(F.broadcast(book), recs["metal_code"] == book["_code"], "left")
    out = recs.select("payload_id",
                      F.concat(F.lit("bank_"), F.coalesce(F.col("name"), F.col("metal_code"))).alias("series_id"),
                      F.lit("sell").alias("field"),
                      dates.to_business_date(F.col("date_text"), [dates.DAY_FIRST]).alias("obs_date"),
                      numbers.to_number(F.col("sell"), "space", "comma").alias("value"),
                      F.col("rec_pos").alias("row_pos"))
    return _out(out)


def dual_currency_page(payloads: DataFrame, feed: str = "dual_currency_page") -> DataFrame:
    """Antimony-style pages: price elements 1 and 2 are the USD and CNY means; one date element.

    Price element 0 is not a price of the day and is skipped.  Prices use comma
    thousands; the instrument comes from the request hint.
    """
    prices = F.transform(html.elements(F.col("body"), "div", "price"), html.markup_text)
    date_text = html.markup_text(F.try_element_at(html.elements(F.col("body"), "div", "date"), F.lit(1)))
    p = of_feed(payloads, feed).select(
        "payload_id", F.col("series_hint").alias("series_id"),
        dates.to_business_date(date_text, DETAIL_DATE_FORMATS).alias("obs_date"),
        F.array(F.struct(F.lit("mean_usd").alias("field"),
                         numbers.to_number(F.try_element_at(prices, F.lit(2)), "comma", "dot").alias("value")),
                F.struct(F.lit("mean_cny").alias("field"),
                         numbers.to_number(F.try_element_at(prices, F.lit(3)), "comma", "dot").alias("value")))
        .alias("_v"))
    return _out(p.select("payload_id", "series_id", "obs_date", F.inline("_v"), F.lit(0).alias("row_pos")))
