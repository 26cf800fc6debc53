"""Plain-Python readers of stored payloads, written independently of Spark.

Each reader follows the feed's documented layout with the standard library
(``html.parser``, ``json``, ``xml.etree``) and returns tuples
``(payload_id, series_id, field, obs_date, value, row_pos)``.  Tests compare
them with the Spark parsers row for row.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET
from html.parser import HTMLParser
from zoneinfo import ZoneInfo

WS = " \t\n\r\f\v"
NBSP = " "
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]


class _Tables(HTMLParser):
    """Complete rows of every table: a row counts once its </tr> is seen."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.row, self.cell = [], None, None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.row = []
        elif tag in ("td", "th") and self.row is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.cell is not None:
            self.row.append("".join(self.cell).strip(WS))
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.tables[-1].append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def first_table(body):
    p = _Tables()
    p.feed(body)
    return p.tables[0] if p.tables else []


def day_first(text):
    m = re.fullmatch(r"(\d{2})\.(\d{2})\.(\d{4})", text.strip(" "))
    if not m:
        return None
    try:
        return dt.date(int(m[3]), int(m[2]), int(m[1]))
    except ValueError:
        return None


def iso(text):
    try:
        return dt.date.fromisoformat(text.strip(" ")) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text.strip(" ")) else None
    except ValueError:
        return None


def month_name(text, pattern):
    m = re.fullmatch(pattern, text.strip(" "))
    if not m or m["mon"] not in MONTHS:
        return None
    try:
        return dt.date(int(m["y"]), MONTHS.index(m["mon"]) + 1, int(m["d"]))
    except ValueError:
        return None


def num(text, group, decimal):
    """Whole-text number under a locale: group chars removed, decimal made a dot."""
    if text is None:
        return None
    t = text.strip(" ")
    g = {"space": "[  ]", "comma": ",", "dot": r"\.", "none": None}[group]
    d = {"comma": ",", "dot": r"\."}[decimal]
    digits = r"\d+" if g is None else rf"(?:\d{{1,3}}(?:{g}\d{{3}})+|\d+)"
    if not re.fullmatch(rf"[+-]?{digits}(?:{d}\d+)?", t):
        return None
    if g is not None:
        t = re.sub(g, "", t)
    return float(t.replace(",", ".") if decimal == "comma" else t)


def loose(text):
    if text is None:
        return None
    t = re.sub(r"[,\s ]", "", str(text))
    t = re.sub(r"^\+|%$", "", t)
    return float(t) if re.fullmatch(r"-?\d+(?:\.\d+)?", t) else None


def shanghai_day(ms):
    return dt.datetime.fromtimestamp(ms / 1000, ZoneInfo("Asia/Shanghai")).date()


def _json(body):
    try:
        return json.loads(body)
    except (ValueError, TypeError):
        return None


def fx_table(p):
    out = []
    for pos, cells in enumerate(first_table(p["body"])[2:]):
        d = day_first(cells[0]) if cells else None
        if d is None or p["series_hint"] is None:
            continue
        cell = lambda i: cells[i] if len(cells) > i else None
        out += [(p["payload_id"], p["series_hint"], "lot_size", d, num(cell(1), "space", "comma"), pos),
                (p["payload_id"], p["series_hint"], "rate", d, num(cell(2), "space", "comma"), pos)]
    return out


def fx_xml(p, book):
    try:
        root = ET.fromstring(p["body"])
    except ET.ParseError:
        return []
    out = []
    for pos, rec in enumerate(root.iter("Record")):
        d = day_first(rec.get("Date") or "")
        if d is None:
            continue
        name = book.get(rec.get("Id"), rec.get("Id"))
        if name is None:
            continue
        nominal, value = rec.findtext("Nominal"), rec.findtext("Value")
        out += [(p["payload_id"], name, "lot_size", d, num(nominal, "space", "comma"), pos),
                (p["payload_id"], name, "rate", d, num(value, "space", "comma"), pos)]
    return out


def bank_metals(p):
    out = []
    for pos, cells in enumerate(first_table(p["body"])[1:]):
        d = day_first(cells[0]) if cells else None
        if d is None:
            continue
        for i, m in enumerate(("bank_gold", "bank_silver", "bank_platinum", "bank_palladium")):
            text = cells[i + 1] if len(cells) > i + 1 else None
            out.append((p["payload_id"], m, "price", d, num(text, "space", "comma"), pos))
    return out


class _Grid(HTMLParser):
    """Complete div.grid rows whose children are plain divs."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.row, self.cell, self.depth = [], None, None, 0

    def handle_starttag(self, tag, attrs):
        if tag != "div":
            return
        classes = (dict(attrs).get("class") or "").split()
        if self.row is None and "grid" in classes:
            self.row = []
        elif self.row is not None and self.cell is None:
            self.cell = []

    def handle_endtag(self, tag):
        if tag != "div" or self.row is None:
            return
        if self.cell is not None:
            self.row.append("".join(self.cell).replace(NBSP, "").strip(" "))
            self.cell = None
        else:
            self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def fix_grid(p):
    g = _Grid()
    g.feed(p["body"])
    out = []
    for pos, cells in enumerate(g.rows[3:]):
        d = month_name(cells[0], r"(?P<mon>[A-Za-z]+) (?P<d>\d{1,2}), (?P<y>\d{4})") if cells else None
        if d is None:
            continue
        for i, m in enumerate(("fix_gold", "fix_silver", "fix_platinum", "fix_palladium")):
            text = cells[i + 1] if len(cells) > i + 1 else None
            if text is not None:
                parts = text.split("/")
                text = parts[0] if m == "fix_silver" else parts[-1]
                text = text.strip(" ") or None
            out.append((p["payload_id"], m, "fix", d, num(text, "comma", "dot"), pos))
    return out


def fix_json(p):
    data = _json(p["body"])
    if not isinstance(data, list) or p["series_hint"] is None:
        return []
    out = []
    for pos, e in enumerate(data):
        d = iso(e.get("d") or "")
        if d is None:
            continue
        v = e.get("v") or []
        out.append((p["payload_id"], p["series_hint"], "fix", d, float(v[0]) if v and v[0] is not None else None, pos))
    return out


def spot_snapshot(p):
    data = _json(p["body"])
    if not isinstance(data, dict):
        return []
    day = p["fetched_at"].replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Asia/Shanghai")).date()
    out = []
    for pos, e in enumerate(data.get("data") or []):
        name = e.get("name")
        if name is None or "cu" not in name.lower():
            continue
        out.append((p["payload_id"], name.strip(" "), "middle", day, loose(e.get("middle")), pos))
    return out


def spot_range(p):
    data = _json(p["body"])
    if not isinstance(data, dict) or p["series_hint"] is None:
        return []
    out = []
    for pos, e in enumerate(((data.get("data") or {}).get("prices")) or []):
        d = shanghai_day(e["dateTime"])
        for f in ("high", "low", "middle", "change", "rate"):
            out.append((p["payload_id"], p["series_hint"], f, d, loose(e.get(f)), pos))
    return out


def spot_chart(p):
    data = _json(p["body"])
    if not isinstance(data, dict):
        return []
    inner = data.get("data") or {}
    name = inner.get("nameEn")
    if name is None:
        return []
    return [(p["payload_id"], name, "price", shanghai_day(e["dateTime"]), loose(e.get("price")), pos)
            for pos, e in enumerate(inner.get("spotPrices") or [])]


def _settlement_rows(body, limit=None):
    rows = first_table(body)
    if limit is not None:
        rows = rows[:limit]
    if not rows:
        return []
    head = rows[0][0] if rows[0] else None
    return [r for r in rows[1:] if not (r and head is not None and r[0] == head)]


def _settle_date(text):
    return month_name(text, r"(?P<d>\d{2})\. (?P<mon>[A-Za-z]+) (?P<y>\d{4})")


def cash_settlement(p):
    if p["series_hint"] is None:
        return []
    out = []
    for pos, cells in enumerate(_settlement_rows(p["body"], 30)):
        d = _settle_date(cells[0]) if cells else None
        if d is None:
            continue
        text = cells[1] if len(cells) > 1 else None
        out.append((p["payload_id"], p["series_hint"], "cash", d, None if text == "-" else num(text, "comma", "dot"), pos))
    return out


def cash_forward_stock(p):
    if p["series_hint"] is None:
        return []
    out = []
    for pos, cells in enumerate(_settlement_rows(p["body"])):
        d = _settle_date(cells[0]) if cells else None
        if d is None or any(c.strip(" ") in ("-", "–", "—") for c in cells):
            continue
        for i, f in enumerate(("cash", "3month", "stock")):
            text = cells[i + 1] if len(cells) > i + 1 else None
            out.append((p["payload_id"], p["series_hint"], f, d, num(text, "comma", "dot"), pos))
    return out


def dual_currency(p):
    data = _json(p["body"])
    hint = p["series_hint"]
    if not isinstance(data, dict) or hint is None or ":" not in hint:
        return []
    sid, cur = hint.split(":")[0], hint.split(":")[-1]
    out = []
    for pos, e in enumerate(((data.get("data") or {}).get("prices")) or []):
        d = iso(e.get("renew_date") or "")
        if d is not None:
            out.append((p["payload_id"], sid, "mean_" + cur.strip(" ").lower(), d, loose(e.get("average")), pos))
    return out


def index_history(p):
    rows = first_table(p["body"])
    if not rows or p["series_hint"] is None or "Дата" not in rows[0] or "Цена" not in rows[0]:
        return []
    di, pi = rows[0].index("Дата"), rows[0].index("Цена")
    out = []
    for pos, cells in enumerate(rows[1:]):
        d = day_first(cells[di]) if len(cells) > di else None
        if d is not None:
            out.append((p["payload_id"], p["series_hint"], "close", d,
                        num(cells[pi] if len(cells) > pi else None, "dot", "comma"), pos))
    return out


def exchange_summary(p):
    body = p["body"]
    m = re.search(r'<div class="metal-block-row__blocks">(.*?)</div>', body, re.S)
    s = re.search(r'<span class="metal-block-container__refreshed-on">(.*?)</span>', body, re.S)
    if not m or not s:
        return []
    parts = s[1].strip().split(" ")
    short = {mo[:3]: mo for mo in MONTHS}
    refreshed = None
    if len(parts) == 3 and parts[1] in short:
        refreshed = month_name(f"{parts[0]} {short[parts[1]]} {parts[2]}",
                               r"(?P<d>\d{1,2}) (?P<mon>[A-Za-z]+) (?P<y>\d{4})")
    if refreshed is None:
        return []
    lines = [ln.strip(" ") for ln in m[1].split("\n")]
    lines = [ln for ln in lines if ln]
    out = []
    for pos in range(len(lines) // 4):
        name, price = lines[4 * pos], lines[4 * pos + 1]
        if name in ("Aluminium Alloy", "NASAAC"):
            continue
        price = re.sub(r"[,\s ]", "", price)
        value = float(price) if re.fullmatch(r"[+-]?\d+(?:\.\d+)?", price) else None
        out.append((p["payload_id"], "exch_" + name.lower(), "cash", refreshed - dt.timedelta(days=1), value, pos))
    return out


def bank_report(p):
    rows = first_table(p["body"])
    if not rows or p["series_hint"] is None or not rows[0] or rows[0][0] != "":
        return []
    out = []
    for pos, cells in enumerate(rows[1:]):
        d = (iso(cells[0]) or day_first(cells[0])) if cells else None
        if d is None:
            continue
        for name, text in list(zip(rows[0], cells))[1:]:
            out.append((p["payload_id"], p["series_hint"], name, d, num(text, "comma", "dot"), pos))
    return out


READERS = {
    "fx_table": fx_table, "bank_metals": bank_metals, "fix_grid": fix_grid, "fix_json": fix_json,
    "spot_snapshot": spot_snapshot, "spot_range": spot_range, "spot_chart": spot_chart,
    "cash_settlement": cash_settlement, "cash_forward_stock": cash_forward_stock,
    "dual_currency": dual_currency, "index_history": index_history,
    "exchange_summary": exchange_summary, "bank_report": bank_report,
}


def csv_history(p):
    import csv

    out = []
    lines = [ln for ln in p["body"].splitlines()[1:] if ln.strip()]
    for pos, line in enumerate(lines):
        cells = next(csv.reader([line])) + [None, None, None]
        try:
            d = dt.date.fromisoformat(cells[0].strip())
        except (ValueError, AttributeError):
            continue
        for f, c in (("mean_cny", cells[1]), ("mean_usd", cells[2])):
            try:
                v = float(c) if c not in (None, "") else None
            except ValueError:
                v = None
            out.append((p["payload_id"], p["series_hint"], f, d, v, pos))
    return out


READERS["csv_history"] = csv_history
