"""Stored histories and exports over hand-made rows: vanished sources, restarts."""

import datetime as dt
import math
import threading

import pytest

from pricelake.operators import history
from pricelake.plans import feed_jobs, history_jobs
from pricelake.sources import feeds, payloads
from pricelake.streaming import jobs
from pricelake.tables import FEED_PAYLOADS, FX_RATES, QUOTES, SPOT_TICKS

D, T = dt.date, dt.datetime


def _quotes(spark, rows):
    return spark.createDataFrame([(s, i, f, d, v, "u", b, p, t) for s, i, f, d, v, b, p, t in rows], QUOTES)


ROWS = [
    ("fix_grid", "au", "am", D(2024, 1, 2), 10.0, 1, 0, T(2024, 1, 3)),
    ("index_history", "ix", "close", D(2024, 1, 2), 5.0, 2, 0, T(2024, 1, 3)),
    ("index_history", "ix", "close", D(2024, 1, 2), 6.0, 2, 1, T(2024, 1, 3)),
    ("fix_json", "au", "am", D(2024, 1, 2), math.nan, 3, 0, T(2024, 1, 3)),
    ("fix_json", "au", "am", D(2024, 1, 3), 7.0, 3, 1, T(2024, 1, 3)),
    ("fix_json", "au", "am", D(2024, 1, 3), math.nan, 4, 0, T(2024, 1, 4)),
]


def test_refresh_stores_what_survives_and_drops_vanished_sources(spark, tmp_path):
    store = str(tmp_path / "h")
    first, changed = history_jobs.refresh_histories(spark, _quotes(spark, ROWS), store)
    assert changed == ["fix_grid", "fix_json", "index_history"]
    got = {(r.source, r.obs_date.day): r.value for r in first.collect()}
    assert got == {("fix_grid", 2): 10.0, ("index_history", 2): 5.0, ("fix_json", 2): None, ("fix_json", 3): 7.0}
    assert history_jobs.refresh_histories(spark, _quotes(spark, ROWS), store)[1] == []
    second, changed = history_jobs.refresh_histories(spark, _quotes(spark, ROWS[1:]), store)
    assert changed == ["fix_grid"] and {r.source for r in second.collect()} == {"fix_json", "index_history"}
    assert history_jobs.refresh_histories(spark, _quotes(spark, ROWS), store)[1] == ["fix_grid"]


def test_a_new_checkpoint_loses_and_doubles_nothing(spark, tmp_path):
    landing, store = str(tmp_path / "in"), str(tmp_path / "h")
    _quotes(spark, ROWS[:1]).write.parquet(f"{landing}/a")
    jobs.refresh_stream(spark, f"{landing}/*", store, str(tmp_path / "c1"), files_per_batch=1)
    _quotes(spark, ROWS[1:]).write.parquet(f"{landing}/b")
    out = jobs.refresh_stream(spark, f"{landing}/*", store, str(tmp_path / "c2"), files_per_batch=100)
    want = history.apply_revision_rules(_quotes(spark, ROWS))
    assert sorted(r.source for r in out.collect()) == sorted(r.source for r in want.collect())


def test_a_backlog_of_small_files_is_one_micro_batch(spark, tmp_path):
    for k, row in enumerate(ROWS):
        _quotes(spark, [row]).coalesce(1).write.parquet(str(tmp_path / f"in/{k}"))
    out = jobs.refresh_stream(spark, str(tmp_path / "in/*"), str(tmp_path / "h"), str(tmp_path / "c"))
    assert out.count() == history.apply_revision_rules(_quotes(spark, ROWS)).count()
    assert [f.name for f in (tmp_path / "c/commits").glob("[0-9]*")] == ["0"]


def test_an_old_rate_that_lands_late_does_not_replace_a_newer_one(spark, tmp_path):
    for k, (rate, day) in enumerate([(2.0, 5), (1.0, 3), (3.0, 6)]):
        row = ("bank", "RUB", D(2024, 1, 2), " usd", 1, rate, k, T(2024, 1, day))
        spark.createDataFrame([row], FX_RATES).write.parquet(str(tmp_path / f"in/{k}"))
        out = jobs.fx_rates_stream_upsert(spark, str(tmp_path / f"in/{k}"), str(tmp_path / "rates"), str(tmp_path / f"c{k}"))
        assert [(r.currency, r.rate) for r in out.collect()] == [("USD", max(rate, 2.0))]


def test_storage_stays_bounded_over_many_micro_batches(spark, tmp_path):
    handle = jobs.refresh_handler(str(tmp_path / "h"))
    for k in range(8):
        handle(_quotes(spark, [("fix_grid", "au", "am", D(2024, 1, 2), float(k), k, 0, T(2024, 1, 3 + k))]), k)
    assert len(list((tmp_path / "h").glob("**/*.parquet"))) == 1 and not list((tmp_path / "h.staged").glob("*"))
    assert [r.value for r in jobs.history_table(str(tmp_path / "h")).read(spark).collect()] == [7.0]


def test_revisions(spark):
    at = lambda h: T(2024, 1, 3, h)
    values = [1.0, 1.0, 2.0, math.nan, None, 1.0]
    rows = [("s", "x", "f", D(2024, 1, 2), v, k, 0, at(k)) for k, v in enumerate(values)]
    out = history.revisions(_quotes(spark, rows + rows[2:3])).orderBy("revision_no").collect()
    assert [(r.revision_no, r.old_value, r.new_value, r.revised_at.hour) for r in out] == [
        (1, 1.0, 2.0, 2), (2, 2.0, None, 3), (3, None, 1.0, 5)]


def test_consolidated_history_prefers_the_home_source(spark):
    day = D(2024, 1, 2)
    rows = [("home", "x", "f", day, 1.0, 1, 0, T(2024, 1, 3)), ("other", "x", "f", day, 4.0, 2, 0, T(2024, 1, 5)),
            ("home", "x", "f", D(2024, 1, 3), 0.0, 1, 1, T(2024, 1, 4)), ("other", "x", "f", D(2024, 1, 3), 3.0, 2, 1, T(2024, 1, 4)),
            ("a", "new", "f", day, 8.0, 3, 0, T(2024, 1, 4)), ("b", "new", "f", day, 9.0, 4, 0, T(2024, 1, 6))]
    homes = spark.createDataFrame([("x", "home")], "series_id string, home_source string")
    out = {(r.series_id, r.obs_date.day): (r.value, r.source, r.from_home, r.n_sources, r.spread)
           for r in history.consolidate(_quotes(spark, rows), homes).collect()}
    assert out == {("x", 2): (1.0, "home", True, 2, 3.0), ("x", 3): (3.0, "other", False, 1, 0.0), ("new", 2): (9.0, "b", False, 2, 1.0)}


def _pages(spark, rows):
    return spark.createDataFrame([(k, feed, hint, T(2024, 1, 1), 1, kind, body) for k, (feed, hint, kind, body) in enumerate(rows)], FEED_PAYLOADS)


def test_settlement_history_reads_every_table_once(spark):
    row = "<tr><td>{}. March 2024</td><td>1,0{}0.5</td><td>2,000</td><td>{}</td></tr>"
    page = ("<table><tr><th>date</th><th>cash</th><th>3m</th><th>stock</th></tr>" + row.format("05", 1, 7) + row.format("06", 2, "-")
            + "</table><p>x</p><table>" + row.format("07", 3, 9) + row.format("08", 4, 9)[:30])
    pages = _pages(spark, [("cash_settlement", "cu", "text/html", page), ("cash_settlement", "cu", "text/html", page),
                           ("cash_settlement", None, "text/html", page), ("cash_settlement", "al", "text/html", "error")])
    out = sorted(tuple(r) for r in feeds.settlement_history(pages).collect())
    assert out == [("cu", D(2024, 3, 5), 1010.5, 2000.0, 7.0), ("cu", D(2024, 3, 7), 1030.5, 2000.0, 9.0)]


def test_json_check(spark):
    good = ['{"a": 1, "a": 2}', "[1, [2]]", '"x"', " 3 ", "null", "{}", '{"k": "]}"}']
    bad = ['{"a": 1', "{} {}", "1, 2", "", "  ", "{'a': 1}", "[1,]", "{}]", "}{", None]
    table = spark.createDataFrame([(b,) for b in good + bad], "body string")
    assert [r[0] for r in table.select(payloads.json_ok(table.body)).collect()] == [True] * len(good) + [False] * len(bad)


def test_stored_exports_keep_their_rows(spark, sf001):
    out = feed_jobs.settlement_history_backfill(spark, sf001)
    assert out.columns == ["series_id", "obs_date", "cash", "three_month", "stock"]
    assert out.count() == feeds.settlement_history(feed_jobs._payloads(spark, sf001)).count() > 0


def test_only_consecutive_repeats_are_dropped_across_years(spark):
    days = [D(2022, 12, 30), D(2022, 12, 31), D(2023, 1, 2), D(2023, 1, 3), D(2023, 1, 4), D(2025, 1, 2), D(2025, 1, 3), D(2026, 1, 2)]
    values = [1.0, 2.0, 2.0, 1.0, None, None, 3.0, 3.0]
    rows = [("s", "x", "f", day, v, k, 0, T(2026, 2, 1)) for k, (day, v) in enumerate(zip(days, values))]
    out = history.merge_distinct_values(_quotes(spark, rows[::2]), _quotes(spark, rows[1::2]), consecutive_only=True)
    assert sorted(r.batch_id for r in out.collect()) == [0, 1, 3, 4, 6]


def test_daily_closes_take_late_and_repeated_ticks(spark, tmp_path):
    ms = lambda day, hour: int(dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)
    land = lambda *ticks: (spark.createDataFrame([(i, "cu", at, T(2024, 3, 9), price, None, None) for i, at, price in ticks], SPOT_TICKS)
                           .coalesce(1).write.mode("append").parquet(str(tmp_path / "landing")))

    def run(checkpoint):
        out = jobs.spot_daily_close_stream(spark, str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / checkpoint), files_per_batch=1)
        return sorted((r.trading_day.day, r.close, r.high, r.low, r.n_ticks) for r in out.collect())

    land((1, ms(4, 2), "70,100"), (2, ms(4, 5), "70 200"), (3, ms(4, 6), "-"))
    assert run("first") == [(4, 70200.0, 70200.0, 70100.0, 2)]
    # Tick 2 comes again; tick 5 is late; tick 6 falls on the next day in Shanghai.
    land((4, ms(4, 5), "70200"), (5, ms(4, 1), "69000.5"), (6, ms(4, 17), "71000"))
    final = [(4, 70200.0, 70200.0, 69000.5, 3), (5, 71000.0, 71000.0, 71000.0, 1)]
    assert run("first") == final and run("second") == final
