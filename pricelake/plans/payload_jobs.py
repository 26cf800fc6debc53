"""Jobs over stored payloads at the level of cells, elements and records.

These expose the steps the feed parsers are built from (cell texts, number
and date reading, record splitting, code decoding) as tables of their own, so
each step can be inspected and checked on every stored payload.  All of them
are projections and explodes of the payload rows: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions import dates, html, numbers
from pricelake.functions.text import clean_cell, pick_session as session_part
from pricelake.sources import feeds, payloads as P
from pricelake.tables import SCHEMAS, read_table


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_payloads")


# Thousands mark, decimal mark and whether a trailing '%' is allowed, per feed.
NUMBER_LOCALES = {
    "fx_table": ("space", "comma", False),
    "bank_metals": ("space", "comma", False),
    "index_history": ("dot", "comma", True),
}
# Leading rows of the first table that are not data (title and header rows).
LEADING_ROWS = {"fx_table": 2, "bank_metals": 1, "index_history": 1, "bank_report": 1, "cash_settlement": 1}


def _rows_of(p: DataFrame, feed: str) -> DataFrame:
    return feeds._data_rows(feeds.of_feed(p, feed), skip=LEADING_ROWS[feed], keep=("feed",),
                            drop_header_repeats=(feed == "cash_settlement"))


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number cell (cells 1 onward of data rows) read under its feed's locale."""
    p = _payloads(spark, data_dir)
    parts = []
    for feed, (group, decimal, percent) in NUMBER_LOCALES.items():
        rows = _rows_of(p, feed)
        cells = rows.select("payload_id", "row_pos", F.posexplode("cells").alias("col_pos", "text"))
        cells = cells.where(F.col("col_pos") >= 1)
        parts.append(cells.select(
            "payload_id", F.col("row_pos").cast("int"), F.col("col_pos").cast("int"), "text",
            numbers.to_number(F.col("text"), group, decimal, percent).alias("value"),
            numbers.number_ok(F.col("text"), group, decimal, percent).alias("ok")))
    return _union(parts)


DATE_FORMATS = (dates.ISO, dates.DAY_FIRST, dates.DAY_MONTH_NAME)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First cell of every data row read against ISO, day-first and day-month-name formats."""
    p = _payloads(spark, data_dir)
    parts = []
    for feed in ("fx_table", "bank_metals", "index_history", "bank_report", "cash_settlement"):
        rows = _rows_of(p, feed)
        text = F.try_element_at("cells", F.lit(1))
        parts.append(rows.select("payload_id", F.col("row_pos").cast("int"), text.alias("text"),
                                 dates.to_business_date(text, DATE_FORMATS).alias("parsed")))
    return _union(parts)


def pick_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning and afternoon parts of each fix grid cell (cells 1-4 of rows 3 onward)."""
    rows = feeds.grid_rows(feeds.of_feed(_payloads(spark, data_dir), "fix_grid")).where(F.col("grid_pos") >= 3)
    cells = rows.select("payload_id", (F.col("grid_pos") - 3).cast("int").alias("row_pos"),
                        F.posexplode("cells").alias("col_pos", "text")).where(F.col("col_pos").between(1, 4))
    return cells.select("payload_id", "row_pos", F.col("col_pos").cast("int"),
                        session_part(F.col("text"), "am").alias("am"),
                        session_part(F.col("text"), "pm").alias("pm"),
                        session_part(F.col("text"), "last").alias("last"))


def chunk_tokens(spark: SparkSession, data_dir: str, width: int = 4) -> DataFrame:
    """Exchange summary lines regrouped into records of ``width`` lines."""
    recs = feeds.summary_records(feeds.of_feed(_payloads(spark, data_dir), "exchange_summary"), width)
    return recs.select("payload_id", F.col("rec_pos").cast("int"), "tokens")


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text of every td cell of the rate, bank-metal and settlement pages."""
    p = _payloads(spark, data_dir).where(F.col("feed").isin("fx_table", "bank_metals", "cash_settlement"))
    cells = p.select("payload_id", F.posexplode(html.raw_cells(F.col("body"), html.TD)).alias("cell_pos", "_c"))
    return cells.select("payload_id", F.col("cell_pos").cast("int"), clean_cell(F.col("_c")).alias("clean"))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement table rows without the header and its repeats; positions as in the table."""
    p = feeds.of_feed(_payloads(spark, data_dir), "cash_settlement")
    rows = p.select("payload_id", html.first_table_rows(F.col("body")).alias("_rows"))
    rows = rows.select("payload_id", F.try_element_at("_rows", F.lit(1)).alias("_header"),
                       F.posexplode("_rows").alias("row_pos", "cells"))
    first = F.try_element_at("cells", F.lit(1))
    head = F.try_element_at("_header", F.lit(1))
    return rows.where(first.isNull() | head.isNull() | (first != head)).select(
        "payload_id", F.col("row_pos").cast("int"), "cells")


SENTINEL = "-"


def handle_sentinels(spark: SparkSession, data_dir: str, policy: str = "null") -> DataFrame:
    """Dash placeholders of settlement cells 1-3 turned null, zero, or their row dropped."""
    if policy not in ("null", "zero", "drop"):
        raise ValueError("policy must be null, zero or drop")
    rows = _rows_of(_payloads(spark, data_dir), "cash_settlement")
    cols = [F.try_element_at("cells", F.lit(i + 1)) for i in (1, 2, 3)]
    is_dash = [F.coalesce(F.trim(c) == SENTINEL, F.lit(False)) for c in cols]
    if policy == "drop":
        rows = rows.where(~(is_dash[0] | is_dash[1] | is_dash[2]))
        out = cols
    else:
        fill = F.lit(None).cast("string") if policy == "null" else F.lit("0")
        out = [F.when(d, fill).otherwise(c) for c, d in zip(cols, is_dash)]
    return rows.select("payload_id", F.col("row_pos").cast("int"),
                       *[c.alias(f"c{i + 1}") for i, c in enumerate(out)])


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency codes of XML rate records with the code book's name (unknown codes kept)."""
    recs = feeds.decoded_records(feeds.of_feed(_payloads(spark, data_dir), "fx_xml"),
                                 read_table(spark, data_dir, "code_map"))
    return recs.select("payload_id", F.col("rec_pos").cast("int"), F.col("id").alias("code"), "name")


# Business-day rule of undated snapshot feeds: (time zone, offset in days from the local fetch day).
SNAPSHOT_DAY = {"spot_snapshot": ("Asia/Shanghai", 0), "exchange_summary": ("Europe/London", -1)}


def stamp_date(spark: SparkSession, data_dir: str, rules=None) -> DataFrame:
    """Business date of each undated snapshot payload from its fetch time."""
    rules = rules or SNAPSHOT_DAY
    p = _payloads(spark, data_dir).where(F.col("feed").isin(*rules))
    day = None
    for feed, (tz, offset) in rules.items():
        rule = F.date_add(dates.local_date(F.col("fetched_at"), tz), offset)
        day = F.when(F.col("feed") == feed, rule) if day is None else day.when(F.col("feed") == feed, rule)
    return p.select("payload_id", "feed", day.alias("business_date"))


def epoch_conversion(spark: SparkSession, data_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Tick instants as whole-second UTC timestamps, local and UTC dates, local midnight."""
    t = read_table(spark, data_dir, "spot_ticks")
    local = dates.local_date(F.timestamp_millis(F.col("event_ms")), tz)
    return t.select("tick_id", dates.whole_second(F.col("event_ms")).alias("event_time"),
                    local.alias("local_date"),
                    dates.local_date(F.timestamp_millis(F.col("event_ms")), "UTC").alias("utc_date"),
                    dates.local_midnight_ms(local, tz).alias("midnight_ms"))


def _fold(col: Column) -> Column:
    """Case-insensitive form: upper then lower folds e.g. 'ß' to 'ss' and 'ſ' to 's'."""
    return F.lower(F.upper(col))


def select_series(spark: SparkSession, data_dir: str, ids: tuple[str, ...] = (), pattern: str = "cu") -> DataFrame:
    """Instruments whose id is listed or whose display name contains the pattern, any case."""
    inst = read_table(spark, data_dir, "instruments")
    keep = _fold(F.col("display_name")).contains(_fold(F.lit(pattern)))
    if ids:
        keep = keep | F.col("series_id").isin(*ids)
    return inst.where(keep).select("series_id", "display_name")


def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every table of every HTML payload, as cell texts."""
    p = _payloads(spark, data_dir).where(F.col("content_type") == "text/html")
    tables = p.select("payload_id", F.posexplode(html.nested_tables(F.col("body"))).alias("table_pos", "_rows"))
    return tables.select("payload_id", "table_pos", F.posexplode("_rows").alias("row_pos", "cells"))


def extract_elements(spark: SparkSession, data_dir: str, tag: str = "div", css_class: str = "grid",
                     attr: str | None = None) -> DataFrame:
    """Text and direct-child texts of every element with the tag and class, in document order.

    With ``attr`` the value of that attribute of each element is added as ``attr_value``
    (``attr='href'`` on ``a`` elements lists links).
    """
    p = _payloads(spark, data_dir).where(F.col("content_type") == "text/html")
    elems = p.select("payload_id", F.posexplode(html.elements(F.col("body"), tag, css_class)).alias("elem_pos", "_m"))
    out = elems.select("payload_id", F.col("elem_pos").cast("int"),
                       html.markup_text(F.col("_m")).alias("text"),
                       F.transform(html.child_elements(F.col("_m")), html.markup_text).alias("children"),
                       *([html.element_attribute(F.col("_m"), attr).alias("attr_value")] if attr else []))
    return out


def extract_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of the price array of each JSON payload (compact JSON text)."""
    p = _payloads(spark, data_dir).where(F.col("content_type") == "application/json")
    return P.json_records(p).select("payload_id", F.col("elem_pos").cast("int"), "elem")


def extract_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Record element of well-formed XML payloads; every value as text."""
    p = _payloads(spark, data_dir).where(F.col("content_type") == "application/xml")
    return P.xml_records(p).select("payload_id", F.col("rec_pos").cast("int"), "date_text", "id",
                                   "nominal", "value_text", "vunit_rate")


def feed_duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads stored more than once (same feed, hint and body): each surplus copy and the first.

    Bodies are compared by SHA-256 digest and length, so only short keys
    travel through the shuffle.  The first copy of each group is found with a
    partial aggregate (a group holding a third of all rows is combined map-side)
    and joined back; AQE splits a skewed group on the large side of that join.
    """
    p = _payloads(spark, data_dir).select(
        "payload_id", "feed", "series_hint", "fetched_at",
        F.sha2(F.col("body"), 256).alias("digest"), F.length("body").alias("size"))
    key = ["feed", "series_hint", "digest", "size"]
    groups = (p.groupBy(*key)
              .agg(F.min_by("payload_id", F.struct("fetched_at", "payload_id")).alias("first_id"),
                   F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1)
              .select(*[F.col(k).alias(f"g_{k}") for k in key], "first_id"))
    cond = [p[k].eqNullSafe(groups[f"g_{k}"]) for k in key]
    joined = p.join(groups, cond, "inner")
    return joined.where(F.col("payload_id") != F.col("first_id")).select("payload_id", "first_id", "feed")


def profile_table(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = tuple(SCHEMAS)) -> DataFrame:
    """Row count, type and non-null count of every column of the stored tables.

    One aggregate pass per table; NaN counts as a value.
    """
    parts = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count(F.col(f.name)).alias(f"c{i}")
                                                        for i, f in enumerate(fields)]
        counts = df.agg(*aggs)
        meta = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("col_pos"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"),
                                  F.col(f"c{i}").alias("n_non_null")) for i, f in enumerate(fields)])
        parts.append(counts.select(F.lit(name).alias("table_name"), "n_rows", F.inline(meta)).select(
            "table_name", "column_name", "col_pos", "data_type", "n_rows", "n_non_null"))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# Reference SQL (DuckDB dialect, over views named like the stored tables).
STAMP_DATE_SQL = """
SELECT payload_id, feed,
       CASE feed WHEN 'spot_snapshot' THEN timezone('Asia/Shanghai', fetched_at::TIMESTAMPTZ)::DATE
                 WHEN 'exchange_summary' THEN timezone('Europe/London', fetched_at::TIMESTAMPTZ)::DATE - 1
       END AS business_date
FROM feed_payloads WHERE feed IN ('spot_snapshot', 'exchange_summary')
"""

EPOCH_CONVERSION_SQL = """
SELECT tick_id,
       make_timestamp((floor(event_ms / 1000) * 1000000)::BIGINT) AS event_time,
       timezone('Asia/Shanghai', to_timestamp(event_ms / 1000.0))::DATE AS local_date,
       timezone('UTC', to_timestamp(event_ms / 1000.0))::DATE AS utc_date,
       epoch_ms(timezone('Asia/Shanghai',
                         timezone('Asia/Shanghai', to_timestamp(event_ms / 1000.0))::DATE::TIMESTAMP)) AS midnight_ms
FROM spot_ticks
"""

SELECT_SERIES_SQL = """
SELECT series_id, display_name FROM instruments WHERE contains(lower(display_name), 'cu')
"""

FEED_DUPLICATE_PAYLOADS_SQL = """
WITH g AS (
  SELECT payload_id, feed,
         first_value(payload_id) OVER (PARTITION BY feed, series_hint, body ORDER BY fetched_at, payload_id) AS first_id,
         count(*) OVER (PARTITION BY feed, series_hint, body) AS n
  FROM feed_payloads)
SELECT payload_id, first_id, feed FROM g WHERE n > 1 AND payload_id <> first_id
"""
