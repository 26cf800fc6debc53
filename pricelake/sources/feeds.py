"""Feed parsers: stored payloads of one feed -> typed observations.

Every parser takes the payload table (all feeds; it keeps its own) and returns
``payload_id, series_id, field, obs_date, value, row_pos`` (see
:data:`pricelake.tables.OBSERVATIONS`).  A parser is a filter on ``feed``
(pushed into the Parquet scan), a projection of the body into an array of
records and a ``posexplode``: it runs where the payload rows already are,
with no shuffle, and every expression is one of Spark's own functions.

Common rules:

* each payload is read on its own; a payload stored twice gives its rows twice
  under both ids;
* empty bodies, JSON or XML that does not parse, and bodies with no data row
  give no rows (see :mod:`pricelake.sources.quarantine` for the reasons);
* ``row_pos`` is the zero-based position of the data row among the data rows
  of the body (title, header and repeated header rows are not data rows; a
  row dropped for a placeholder still holds its position);
* a row whose date cannot be read, or a payload without the series it needs,
  gives nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import dates, html, numbers
from pricelake.functions.text import NBSP, pick_session
from pricelake.sources.payloads import is_blank, json_ok, table_rows, xml_records

OUT = ("payload_id", "series_id", "field", "obs_date", "value", "row_pos")

# Instruments each positional metal column of a feed belongs to, in column order.
BANK_METALS = ("bank_gold", "bank_silver", "bank_platinum", "bank_palladium")
FIX_METALS = ("fix_gold", "fix_silver", "fix_platinum", "fix_palladium")
# Which part of an 'AM / PM' fix cell is the published fix, per metal.
FIX_PART = {"fix_gold": "last", "fix_silver": "am", "fix_platinum": "last", "fix_palladium": "last"}
# Summary groups that are not one of the six base metals.
SUMMARY_SKIP = ("Aluminium Alloy", "NASAAC")

SHANGHAI = "Asia/Shanghai"


def of_feed(payloads: DataFrame, feed: str) -> DataFrame:
    return payloads.where((F.col("feed") == feed) & ~is_blank(F.col("body")))


def _out(df: DataFrame) -> DataFrame:
    """Canonical columns; rows without series or date dropped."""
    return (df.select(F.col("payload_id").cast("long"), F.col("series_id").cast("string"),
                      F.col("field").cast("string"), F.col("obs_date").cast("date"),
                      F.col("value").cast("double"), F.col("row_pos").cast("long"))
            .where(F.col("series_id").isNotNull() & F.col("obs_date").isNotNull()))


def _melt(df: DataFrame, fields: Mapping[str, Column], keep: tuple[str, ...]) -> DataFrame:
    """One row per (input row, field): ``field`` and ``value`` from the mapping."""
    pairs = F.array(*[F.struct(F.lit(k).alias("field"), v.cast("double").alias("value"))
                      for k, v in fields.items()])
    return df.select(*keep, F.inline(pairs))


def _data_rows(payloads: DataFrame, skip: int, keep: tuple[str, ...] = ("series_hint",),
               drop_header_repeats: bool = False, limit: int | None = None) -> DataFrame:
    """Rows of the first HTML table after ``skip`` leading rows, numbered among themselves.

    ``limit`` keeps only that many rows of the table (counted with the leading
    rows), as a published view does; ``drop_header_repeats`` drops rows whose
    first cell equals the header's first cell.
    """
    rows = html.first_table_rows(F.col("body"))
    if limit is not None:
        rows = F.slice(rows, 1, limit)
    # The table is parsed once, in its own projection: the header test below
    # runs per row and must read the parsed rows, not parse the body again.
    staged = payloads.select("payload_id", *keep, rows.alias("_rows"))
    header = F.try_element_at(F.col("_rows"), F.lit(1))
    data = F.filter(F.col("_rows"), lambda r, i: i >= skip)
    if drop_header_repeats:
        first = F.try_element_at(header, F.lit(1))
        data = F.filter(data, lambda r: ~F.coalesce(F.try_element_at(r, F.lit(1)) == first, F.lit(False)))
    return staged.select("payload_id", *keep, header.alias("header"),
                         F.posexplode(data).alias("row_pos", "cells"))


def _cell(i: int) -> Column:
    return F.try_element_at(F.col("cells"), F.lit(i + 1))


def fx_table(payloads: DataFrame) -> DataFrame:
    """Rate tables: title row, header row, then date | lot | per-lot rate (decimal comma)."""
    rows = _data_rows(of_feed(payloads, "fx_table"), skip=2)
    rows = rows.select("payload_id", F.col("series_hint").alias("series_id"), "row_pos",
                       dates.to_business_date(_cell(0), [dates.DAY_FIRST]).alias("obs_date"),
                       _cell(1).alias("lot"), _cell(2).alias("rate"))
    return _out(_melt(rows, {"lot_size": numbers.to_number(F.col("lot"), "space", "comma"),
                             "rate": numbers.to_number(F.col("rate"), "space", "comma")},
                      ("payload_id", "series_id", "obs_date", "row_pos")))


def fx_xml(payloads: DataFrame, code_map: DataFrame) -> DataFrame:
    """XML rate records; the Id attribute decoded to a currency by the code book."""
    recs = decoded_records(of_feed(payloads, "fx_xml"), code_map)
    recs = recs.select("payload_id", F.col("name").alias("series_id"), F.col("rec_pos").alias("row_pos"),
                       dates.to_business_date(F.col("date_text"), [dates.DAY_FIRST]).alias("obs_date"),
                       "nominal", "value_text")
    return _out(_melt(recs, {"lot_size": numbers.to_number(F.col("nominal"), "space", "comma"),
                             "rate": numbers.to_number(F.col("value_text"), "space", "comma")},
                      ("payload_id", "series_id", "obs_date", "row_pos")))


def decoded_records(payloads: DataFrame, code_map: DataFrame, domain: str = "fx") -> DataFrame:
    """XML records with ``name``: the code book's name for the Id, else the Id itself.

    The code book is a fixed list of a few dozen codes that does not grow with
    the data, so it is broadcast and the join keeps the records where they are.
    """
    book = code_map.where(F.col("domain") == domain).select(F.col("code").alias("_code"), "name")
    recs = xml_records(payloads)
    joined = recs.join(F.broadcast(book), recs["id"] == book["_code"], "left")
    return joined.withColumn("name", F.coalesce(F.col("name"), F.col("id"))).drop("_code")


def bank_metals(payloads: DataFrame) -> DataFrame:
    """Bank metal tables: header, then date | gold | silver | platinum | palladium."""
    rows = _data_rows(of_feed(payloads, "bank_metals"), skip=1, keep=())
    rows = rows.select("payload_id", "row_pos", "cells",
                       dates.to_business_date(_cell(0), [dates.DAY_FIRST]).alias("obs_date"))
    metals = F.array(*[F.struct(F.lit(m).alias("series_id"),
                                numbers.to_number(_cell(i + 1), "space", "comma").alias("value"))
                       for i, m in enumerate(BANK_METALS)])
    out = rows.select("payload_id", "row_pos", "obs_date", F.inline(metals))
    return _out(out.withColumn("field", F.lit("price")))


def _fix_cell_text(col: Column) -> Column:
    """Grid cell text: comments, tags and no-break spaces removed, trimmed."""
    no_comments = F.regexp_replace(col, r"(?s)<!--.*?-->", "")
    return F.trim(F.regexp_replace(F.regexp_replace(no_comments, r"<[^>]*>", ""), NBSP, ""))


def grid_rows(payloads: DataFrame) -> DataFrame:
    """Every complete ``div.grid`` row with the texts of its cells, numbered from 0."""
    rows = html.grid_rows(F.col("body"))
    return payloads.select("payload_id", "series_hint", F.posexplode(rows).alias("grid_pos", "_row")).select(
        "payload_id", "series_hint", "grid_pos",
        F.transform(html.grid_cells(F.col("_row")), _fix_cell_text).alias("cells"))


def fix_grid(payloads: DataFrame) -> DataFrame:
    """Fix grids: rows 0-2 are headings; then date | gold | silver | platinum | palladium."""
    rows = grid_rows(of_feed(payloads, "fix_grid")).where(F.col("grid_pos") >= 3)
    rows = rows.select("payload_id", (F.col("grid_pos") - 3).alias("row_pos"), "cells",
                       dates.to_business_date(_cell(0), [dates.MONTH_NAME_DAY]).alias("obs_date"))
    metals = F.array(*[F.struct(F.lit(m).alias("series_id"),
                                numbers.to_number(pick_session(_cell(i + 1), FIX_PART[m]),
                                                  "comma", "dot").alias("value"))
                       for i, m in enumerate(FIX_METALS)])
    out = rows.select("payload_id", "row_pos", "obs_date", F.inline(metals))
    return _out(out.withColumn("field", F.lit("fix")))


FIX_JSON_SCHEMA = "array<struct<d: string, v: array<double>>>"


def fix_json(payloads: DataFrame) -> DataFrame:
    """Fix arrays of ``{d, v}``: the first number of ``v`` is the fix (null when ``v`` is empty)."""
    p = of_feed(payloads, "fix_json").where(json_ok(F.col("body")))
    recs = p.select("payload_id", "series_hint",
                    F.posexplode(F.from_json("body", FIX_JSON_SCHEMA)).alias("row_pos", "_e"))
    return _out(recs.select("payload_id", F.col("series_hint").alias("series_id"), F.lit("fix").alias("field"),
                            F.try_to_date(F.col("_e.d"), dates.ISO).alias("obs_date"),
                            F.try_element_at(F.col("_e.v"), F.lit(1)).alias("value"), "row_pos"))


SNAPSHOT_SCHEMA = "struct<data: array<struct<name: string, middle: string, unit: string>>>"


def spot_snapshot(payloads: DataFrame, tz: str = SHANGHAI) -> DataFrame:
    """Spot snapshots: copper names only, dated by the fetch day in the market's zone."""
    p = of_feed(payloads, "spot_snapshot").where(json_ok(F.col("body")))
    recs = p.select("payload_id", "fetched_at",
                    F.posexplode(F.from_json("body", SNAPSHOT_SCHEMA).getField("data")).alias("row_pos", "_e"))
    recs = recs.where(F.lower(F.col("_e.name")).contains("cu"))
    return _out(recs.select("payload_id", F.trim(F.col("_e.name")).alias("series_id"),
                            F.lit("middle").alias("field"),
                            dates.local_date(F.col("fetched_at"), tz).alias("obs_date"),
                            numbers.loose_number(F.col("_e.middle")).alias("value"), "row_pos"))


RANGE_FIELDS = ("high", "low", "middle", "change", "rate")
RANGE_SCHEMA = ("struct<data: struct<prices: array<struct<dateTime: long, high: string, low: string, "
                "middle: string, change: string, rate: string>>>>")


def spot_range(payloads: DataFrame, tz: str = SHANGHAI) -> DataFrame:
    """Spot ranges: one row per element and field; 'rate' stays in percent."""
    p = of_feed(payloads, "spot_range").where(json_ok(F.col("body")))
    recs = p.select("payload_id", F.col("series_hint").alias("series_id"),
                    F.posexplode(F.from_json("body", RANGE_SCHEMA).getField("data").getField("prices"))
                    .alias("row_pos", "_e"))
    recs = recs.withColumn("obs_date", dates.local_date(F.timestamp_millis(F.col("_e.dateTime")), tz))
    return _out(_melt(recs, {f: numbers.loose_number(F.col("_e").getField(f)) for f in RANGE_FIELDS},
                      ("payload_id", "series_id", "obs_date", "row_pos")))


CHART_SCHEMA = ("struct<data: struct<nameEn: string, spotPrices: array<struct<dateTime: long, "
                "price: string, unit: string>>>>")


def spot_chart(payloads: DataFrame, tz: str = SHANGHAI) -> DataFrame:
    """Spot charts: instants in epoch milliseconds, dated in the market's zone."""
    p = of_feed(payloads, "spot_chart").where(json_ok(F.col("body")))
    data = F.from_json("body", CHART_SCHEMA).getField("data")
    recs = p.select("payload_id", data.getField("nameEn").alias("series_id"),
                    F.posexplode(data.getField("spotPrices")).alias("row_pos", "_e"))
    return _out(recs.select("payload_id", "series_id", F.lit("price").alias("field"),
                            dates.local_date(F.timestamp_millis(F.col("_e.dateTime")), tz).alias("obs_date"),
                            numbers.loose_number(F.col("_e.price")).alias("value"), "row_pos"))


def _dash_to_null(col: Column) -> Column:
    return F.when(~F.trim(col).isin("-", "–", "—"), col)


def cash_settlement(payloads: DataFrame, published_rows: int | None = 30) -> DataFrame:
    """Cash settlement as published: the first rows of the yearly table, cash column only."""
    rows = _data_rows(of_feed(payloads, "cash_settlement"), skip=1, drop_header_repeats=True,
                      limit=published_rows)
    return _out(rows.select("payload_id", F.col("series_hint").alias("series_id"), F.lit("cash").alias("field"),
                            dates.to_business_date(_cell(0), [dates.DAY_MONTH_NAME]).alias("obs_date"),
                            numbers.to_number(_dash_to_null(_cell(1)), "comma", "dot").alias("value"),
                            "row_pos"))


SETTLEMENT_FIELDS = ("cash", "3month", "stock")


def cash_forward_stock(payloads: DataFrame) -> DataFrame:
    """Cash, three-month and stock from every row of the settlement tables.

    Repeated header rows and rows holding a dash in any cell are dropped.
    """
    rows = _data_rows(of_feed(payloads, "cash_settlement"), skip=1, drop_header_repeats=True)
    dashed = F.exists(F.col("cells"), lambda c: F.trim(c).isin("-", "–", "—"))
    rows = rows.where(~dashed).select(
        "payload_id", F.col("series_hint").alias("series_id"), "row_pos", "cells",
        dates.to_business_date(_cell(0), [dates.DAY_MONTH_NAME]).alias("obs_date"))
    return _out(_melt(rows, {f: numbers.to_number(_cell(i + 1), "comma", "dot")
                             for i, f in enumerate(SETTLEMENT_FIELDS)},
                      ("payload_id", "series_id", "obs_date", "row_pos")))


def settlement_history(payloads: DataFrame) -> DataFrame:
    """Distinct rows of date, cash, three-month price and stock over every table of every settlement page.

    Headers, rows with a dash and rows without a readable date and three
    numbers are left out; pages without a series hint yield nothing.
    """
    pages = of_feed(payloads, "cash_settlement").where(F.col("series_hint").isNotNull())
    rows = table_rows(pages, None, keep=("series_hint",))
    number = lambda k: numbers.to_number(_dash_to_null(_cell(k)), "comma", "dot")
    return (rows.select(F.col("series_hint").alias("series_id"), dates.to_business_date(_cell(0), [dates.DAY_MONTH_NAME]).alias("obs_date"),
                        number(1).alias("cash"), number(2).alias("three_month"), number(3).alias("stock"))
            .dropna().distinct())


DUAL_SCHEMA = "struct<data: struct<prices: array<struct<renew_date: string, average: string>>>>"


def dual_currency(payloads: DataFrame) -> DataFrame:
    """Two-currency price lists: the hint 'id:CUR' names the series and the currency."""
    p = of_feed(payloads, "dual_currency").where(json_ok(F.col("body")) & F.col("series_hint").contains(":"))
    hint = F.col("series_hint")
    recs = p.select("payload_id",
                    F.substring_index(hint, ":", 1).alias("series_id"),
                    F.concat(F.lit("mean_"), F.lower(F.trim(F.substring_index(hint, ":", -1)))).alias("field"),
                    F.posexplode(F.from_json("body", DUAL_SCHEMA).getField("data").getField("prices"))
                    .alias("row_pos", "_e"))
    return _out(recs.select("payload_id", "series_id", "field",
                            F.try_to_date(F.col("_e.renew_date"), dates.ISO).alias("obs_date"),
                            numbers.loose_number(F.col("_e.average")).alias("value"), "row_pos"))


INDEX_DATE_HEADER = "Дата"   # 'Date'
INDEX_PRICE_HEADER = "Цена"  # 'Price'


def index_history(payloads: DataFrame, as_of=None) -> DataFrame:
    """History tables addressed by Russian header names; ``as_of`` drops that (open) day."""
    rows = _data_rows(of_feed(payloads, "index_history"), skip=1)
    date_at = F.array_position(F.col("header"), INDEX_DATE_HEADER)
    price_at = F.array_position(F.col("header"), INDEX_PRICE_HEADER)
    out = rows.where((date_at > 0) & (price_at > 0)).select(
        "payload_id", F.col("series_hint").alias("series_id"), F.lit("close").alias("field"),
        dates.to_business_date(F.try_element_at("cells", date_at.cast("int")), [dates.DAY_FIRST]).alias("obs_date"),
        numbers.to_number(F.try_element_at("cells", price_at.cast("int")), "dot", "comma").alias("value"),
        "row_pos")
    if as_of is not None:
        out = out.where(F.col("obs_date") != F.lit(as_of).cast("date"))
    return _out(out)


SUMMARY_BLOCK = "metal-block-row__blocks"
SUMMARY_DATE = "metal-block-container__refreshed-on"


def summary_lines(body: Column) -> Column:
    """Non-empty trimmed lines of the first summary block's text."""
    text = F.regexp_replace(html.first_element_text(body, "div", SUMMARY_BLOCK), r"(?s)<!--.*?-->", "")
    lines = F.transform(F.split(text, r"\r?\n|(?i:<br\s*/?>)"), lambda s: F.trim(F.regexp_replace(s, r"<[^>]*>", "")))
    return F.filter(lines, lambda s: s != "")


def summary_records(payloads: DataFrame, width: int = 4) -> DataFrame:
    """Summary lines regrouped into records of ``width`` lines (rec_pos, tokens)."""
    from pricelake.functions.text import chunk_tokens

    return payloads.select("payload_id", "body",
                           F.posexplode(chunk_tokens(summary_lines(F.col("body")), width)).alias("rec_pos", "tokens"))


def exchange_summary(payloads: DataFrame) -> DataFrame:
    """Official prices of the base metals, dated the calendar day before the refresh date."""
    recs = summary_records(of_feed(payloads, "exchange_summary"))
    refreshed = dates.to_business_date(html.element_text(F.col("body"), "span", SUMMARY_DATE),
                                       [dates.DAY_SHORT_MONTH])
    name = F.col("tokens")[0]
    price = F.regexp_replace(F.col("tokens")[1], r"[,\s" + NBSP + "]", "")
    out = recs.where(~name.isin(*SUMMARY_SKIP)).select(
        "payload_id", F.concat(F.lit("exch_"), F.lower(name)).alias("series_id"), F.lit("cash").alias("field"),
        F.date_sub(refreshed, 1).alias("obs_date"),
        F.when(price.rlike(r"^[+-]?\d+(?:\.\d+)?$"), price.try_cast("double")).alias("value"),
        F.col("rec_pos").alias("row_pos"))
    return _out(out)


def bank_report(payloads: DataFrame) -> DataFrame:
    """Report tables whose unnamed first column is the date; other columns become fields."""
    rows = _data_rows(of_feed(payloads, "bank_report"), skip=1)
    rows = rows.where(F.coalesce(F.try_element_at("header", F.lit(1)), F.lit("")) == "")
    cols = F.filter(F.arrays_zip(F.col("header").alias("name"), F.col("cells").alias("text")),
                    lambda c, i: i >= 1)
    out = rows.select("payload_id", F.col("series_hint").alias("series_id"), "row_pos",
                      dates.to_business_date(_cell(0), [dates.ISO, dates.DAY_FIRST]).alias("obs_date"),
                      F.inline(cols))
    return _out(out.select("payload_id", "series_id", F.col("name").alias("field"), "obs_date",
                           numbers.to_number(F.col("text"), "comma", "dot").alias("value"), "row_pos")
                .where(F.col("field").isNotNull()))


CSV_SCHEMA = "date_text string, cny string, usd string"
CSV_FIELDS = ("mean_cny", "mean_usd")


def csv_lines(text: Column) -> Column:
    """Data lines of a CSV text (the header line and empty lines dropped), as parsed structs.

    The header's quoted names may hold commas; cells are read positionally as
    date, CNY mean and USD mean, and empty or missing cells are null.
    """
    lines = F.filter(F.split(text, r"\r?\n"), lambda ln, i: (i >= 1) & (F.trim(ln) != ""))
    return F.transform(lines, lambda ln: F.from_csv(ln, CSV_SCHEMA, {"mode": "PERMISSIVE"}))


def csv_observations(rows: DataFrame) -> DataFrame:
    """Observations from ``payload_id, series_id, row_pos, _l`` rows of parsed CSV lines.

    Unlike the other feeds, a missing series stays null here: the series is
    attached later from the payload's hint.
    """
    out = rows.select("payload_id", "series_id", "row_pos",
                      F.try_to_date(F.trim(F.col("_l.date_text")), dates.ISO).alias("obs_date"),
                      F.col("_l.cny").alias("cny"), F.col("_l.usd").alias("usd"))
    out = _melt(out.where(F.col("obs_date").isNotNull()),
                {"mean_cny": F.trim(F.col("cny")).try_cast("double"),
                 "mean_usd": F.trim(F.col("usd")).try_cast("double")},
                ("payload_id", "series_id", "obs_date", "row_pos"))
    return out.select(*OUT)


def csv_history(payloads: DataFrame) -> DataFrame:
    """Stored CSV histories: ISO date, CNY mean and USD mean per line."""
    p = of_feed(payloads, "csv_history")
    rows = p.select("payload_id", F.col("series_hint").alias("series_id"),
                    F.posexplode(csv_lines(F.col("body"))).alias("row_pos", "_l"))
    return _out(csv_observations(rows))


# Parsers that need only the payload table, by feed name.
PARSERS = {
    "fx_table": fx_table,
    "bank_metals": bank_metals,
    "fix_grid": fix_grid,
    "fix_json": fix_json,
    "spot_snapshot": spot_snapshot,
    "spot_range": spot_range,
    "spot_chart": spot_chart,
    "cash_settlement": cash_forward_stock,
    "dual_currency": dual_currency,
    "index_history": index_history,
    "exchange_summary": exchange_summary,
    "bank_report": bank_report,
    "csv_history": csv_history,
}
