"""Spark feed parsers against the plain-Python readers, on every payload."""

import os

import pyarrow.parquet as pq
import pytest

from pricelake.plans import feed_jobs as fj
from tests import brute_feeds as bf
from tests.compare import data_root

JOBS = {
    "fx_table": fj.feed_fx_table, "bank_metals": fj.feed_bank_metals_table, "fix_grid": fj.feed_fix_grid,
    "fix_json": fj.feed_fix_json, "spot_snapshot": fj.feed_spot_snapshot, "spot_range": fj.feed_spot_range,
    "spot_chart": fj.feed_spot_chart, "cash_settlement": fj.feed_cash_settlement,
    "cash_forward_stock": fj.feed_cash_forward_stock, "dual_currency": fj.feed_dual_currency_json,
    "index_history": fj.feed_index_history, "exchange_summary": fj.feed_exchange_summary,
    "bank_report": fj.feed_bank_report,
}
FEED_OF = {"cash_forward_stock": "cash_settlement"}


def _payloads(folder):
    return pq.read_table(os.path.join(folder, "feed_payloads.parquet")).to_pylist()


def _norm(rows):
    out = []
    for r in rows:
        v = r[4]
        out.append((r[0], r[1], r[2], r[3].isoformat(), None if v is None else round(v, 6), r[5]))
    return sorted(out, key=lambda t: tuple("" if x is None else str(x) for x in t))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_feed_matches_plain_reader(spark, name, folder):
    path = os.path.join(data_root(), folder)
    feed = FEED_OF.get(name, name)
    expected = []
    for p in _payloads(path):
        if p["feed"] == feed and p["body"] and p["body"].strip():
            expected += bf.READERS[name](p)
    got = [tuple(r) for r in JOBS[name](spark, path).collect()]
    assert _norm(got) == _norm(expected)
    if folder == "sf0.01":
        assert got


def test_fx_xml_matches_plain_reader(spark):
    path = os.path.join(data_root(), "sf0.01")
    book = {r["code"]: r["name"] for r in pq.read_table(os.path.join(path, "code_map.parquet")).to_pylist()
            if r["domain"] == "fx"}
    expected = []
    for p in _payloads(path):
        if p["feed"] == "fx_xml" and p["body"] and p["body"].strip():
            expected += bf.fx_xml(p, book)
    got = [tuple(r) for r in fj.feed_fx_xml(spark, path).collect()]
    assert got and _norm(got) == _norm(expected)
