"""Payload-level jobs: reference SQL where it can state them, plain Python elsewhere."""

import json
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from pricelake.plans import feed_jobs as fj
from pricelake.plans import payload_jobs as pj
from tests import brute_feeds as bf
from tests.compare import assert_same, duck

CASES = [
    (pj.stamp_date, pj.STAMP_DATE_SQL),
    (pj.epoch_conversion, pj.EPOCH_CONVERSION_SQL),
    (pj.select_series, pj.SELECT_SERIES_SQL),
    (pj.feed_duplicate_payloads, pj.FEED_DUPLICATE_PAYLOADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), duck(sf001), sql) > 0


def _payloads(folder):
    return pq.read_table(os.path.join(folder, "feed_payloads.parquet")).to_pylist()


def _has_rows(p, book):
    q = dict(p, series_hint=p["series_hint"] or "any:any")
    if p["feed"] == "fx_xml":
        return bool(bf.fx_xml(q, book))
    reader = bf.READERS.get("cash_forward_stock" if p["feed"] == "cash_settlement" else p["feed"])
    return bool(reader and reader(q))


def _expected_reason(p, book):
    body, ctype = p["body"], p["content_type"]
    if not body.strip():
        return "empty"
    if ctype == "application/json":
        try:
            json.loads(body)
        except ValueError:
            return "malformed"
    if ctype == "application/xml":
        try:
            ET.fromstring(body)
        except ET.ParseError:
            return "malformed"
    return None if _has_rows(p, book) else "no_rows"


def test_quarantine_reasons(spark, sf001, tmp_path):
    book = {r["code"]: r["name"] for r in pq.read_table(os.path.join(sf001, "code_map.parquet")).to_pylist()
            if r["domain"] == "fx"}
    expected = sorted((p["payload_id"], p["feed"], r) for p in _payloads(sf001)
                      if (r := _expected_reason(p, book)) is not None)
    got = sorted((r.payload_id, r.feed, r.reason)
                 for r in fj.payload_quarantine(spark, sf001, str(tmp_path / "norm")).collect())
    assert got == expected
    assert {r for _, _, r in got} >= {"empty", "malformed", "no_rows"}


def test_csv_history_matches_csv_module(spark, sf001):
    expected = []
    for p in _payloads(sf001):
        if p["feed"] == "csv_history" and p["body"].strip() and p["series_hint"] is not None:
            expected += [(r[0], r[1], r[2], r[3].isoformat(), r[4], r[5]) for r in bf.csv_history(p)]
    got = [(r[0], r[1], r[2], r[3].isoformat(), r[4], r[5]) for r in fj.feed_csv_history(spark, sf001).collect()]
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    assert got and sorted(got, key=key) == sorted(expected, key=key)


def test_parse_numbers_and_dates_agree_with_plain_reader(spark, sf001):
    nums = {(r.payload_id, r.row_pos, r.col_pos): (r.value, r.ok) for r in pj.parse_numbers(spark, sf001).collect()}
    checked = 0
    for p in _payloads(sf001):
        if p["feed"] != "bank_metals" or not p["body"].strip():
            continue
        for pos, cells in enumerate(bf.first_table(p["body"])[1:]):
            for col, text in enumerate(cells[1:], start=1):
                want = bf.num(text, "space", "comma")
                assert nums[(p["payload_id"], pos, col)] == (want, want is not None)
                checked += 1
    assert checked
    parsed = {(r.payload_id, r.row_pos): r.parsed for r in pj.parse_dates(spark, sf001).collect()}
    for p in _payloads(sf001):
        if p["feed"] == "bank_report" and p["body"].strip():
            for pos, cells in enumerate(bf.first_table(p["body"])[1:]):
                assert parsed[(p["payload_id"], pos)] == (bf.iso(cells[0]) or bf.day_first(cells[0]))


def test_profile_counts(spark, sf001):
    rows = {(r.table_name, r.column_name): r for r in pj.profile_table(spark, sf001).collect()}
    t = pq.read_table(os.path.join(sf001, "quotes.parquet"))
    for name in t.column_names:
        r = rows[("quotes", name)]
        assert r.n_rows == t.num_rows
        assert r.n_non_null == t.num_rows - t.column(name).null_count
    assert rows[("instruments", "fields")].data_type == "array<string>"


def test_sentinel_policies(spark, sf001):
    null = pj.handle_sentinels(spark, sf001, "null")
    zero = pj.handle_sentinels(spark, sf001, "zero")
    drop = pj.handle_sentinels(spark, sf001, "drop")
    assert null.count() == zero.count() > drop.count()
    assert zero.where("c1 = '-' or c2 = '-' or c3 = '-'").count() == 0
    assert null.where("c1 is null or c2 is null or c3 is null").count() >= null.count() - drop.count()
