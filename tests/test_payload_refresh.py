"""The whole update from stored payloads: traceable rows, one winner per key, exact mirror copies."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricelake.operators import history
from pricelake.plans import feed_jobs, history_jobs
from pricelake.sources import feeds
from pricelake.streaming import payload_history
from pricelake.tables import FEED_PAYLOADS


def test_refresh_from_payloads(spark, sf001, tmp_path):
    store = str(tmp_path / "history")
    out = history_jobs.refresh_from_payloads(spark, sf001, store=store).persist()
    kept = out.where(F.col("source") == F.col("origin_source"))
    copies = out.where(F.col("source") != F.col("origin_source"))
    assert kept.count() > 0

    obs = feed_jobs.normalised_observations(spark, sf001).select(
        F.col("feed").alias("source"), "series_id", "field", "obs_date", "value")
    cols = ["source", "series_id", "field", "obs_date", "value"]
    assert kept.select(*cols).join(obs, cols, "left_anti").where(F.col("value").isNotNull()).count() == 0

    single = [s for s, r in history.DEFAULT_RULES.items()
              if r in (history.NEWEST_LAST, history.NEWEST_FIRST, history.OLDEST_FIRST, history.NEWEST_USABLE)]
    dup = kept.where(F.col("source").isin(single)).groupBy("source", "series_id", "field", "obs_date").count()
    assert dup.where("count > 1").count() == 0

    usable = kept.where(F.col("value").isNotNull() & ~F.isnan("value"))
    last = usable.groupBy("source", "series_id", "field").agg(F.max("obs_date").alias("last"))
    pairs = {a: b for a, b in history_jobs.MIRROR_PAIRS} | {b: a for a, b in history_jobs.MIRROR_PAIRS}
    for c in copies.collect():
        assert pairs[c.source] == c.origin_source
        target = last.where((F.col("source") == c.source) & (F.col("series_id") == c.series_id)
                            & (F.col("field") == c.field)).first()
        origin = last.where((F.col("source") == c.origin_source) & (F.col("series_id") == c.series_id)
                            & (F.col("field") == c.field)).first()
        assert target is not None and target["last"] < c.obs_date
        assert origin is not None and origin["last"] == c.obs_date

    again = history_jobs.refresh_from_payloads(spark, sf001, store=store)
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0
    out.unpersist()


def _grid(*days):
    """A made-up fix grid: three heading rows, then (date, gold fix)."""
    cells = lambda *texts: "<div class=\"grid\">" + "".join(f"<div>{t}</div>" for t in texts) + "</div>"
    return "<section>" + cells("Date", "Gold") + cells("USD", "AM / PM") + cells("") + "".join(
        cells(day, f"1.0 / {gold}", "", "", "") for day, gold in days) + "</section>"


def _land(spark, path, rows):
    """One file of payloads: (id, feed, hint, day of fetch, batch, body)."""
    made = [(i, feed, hint, dt.datetime(2024, 3, day), batch, "text/html" if feed == "fix_grid" else "application/json", body)
            for i, feed, hint, day, batch, body in rows]
    spark.createDataFrame(made, FEED_PAYLOADS).coalesce(1).write.mode("append").parquet(path)


def test_payload_stream_keeps_histories(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    codes = spark.createDataFrame([], "code string, domain string, name string")

    def run(checkpoint):
        out = payload_history.payload_refresh_stream(spark, landing, codes, store, str(tmp_path / checkpoint), files_per_batch=1)
        return sorted((r.source, r.series_id, r.obs_date.day, r.value, r.origin) for r in out.where("value is not null").collect())

    fix = lambda day, value: f'[{{"d": "2024-03-0{day}", "v": [{value}]}}]'
    _land(spark, landing, [(1, "fix_json", "fix_gold", 2, 10, fix(1, 5.0)), (2, "fix_grid", None, 4, 20, _grid(("March 3, 2024", 7.0)))])
    grid = ("fix_grid", "fix_gold", 3, 7.0, "fix_grid")
    old = ("fix_json", "fix_gold", 1, 5.0, "fix_json")
    assert run("first") == [grid, old, ("fix_json", "fix_gold", 3, 7.0, "fix_grid")]

    # A landing batch with a broken payload changes nothing, though its other payload can be read.
    _land(spark, landing, [(3, "fix_json", "fix_gold", 5, 11, fix(4, 6.0)), (4, "fix_json", "fix_silver", 5, 11, "[{")])
    assert run("first") == [grid, old, ("fix_json", "fix_gold", 3, 7.0, "fix_grid")]
    assert [(r.payload_id, r.reason) for r in payload_history.rejects_table(store).read(spark).collect()] == [(4, "malformed")]

    # The lagging feed catches up, which withdraws the copy; a batch that comes late does not replace newer values.
    _land(spark, landing, [(6, "fix_json", "fix_gold", 6, 12, fix(3, 7.5))])
    _land(spark, landing, [(5, "fix_grid", None, 3, 19, _grid(("March 2, 2024", 6.5), ("March 3, 2024", 9.0)))])
    final = [("fix_grid", "fix_gold", 2, 6.5, "fix_grid"), grid, old, ("fix_json", "fix_gold", 3, 7.5, "fix_json")]
    assert run("first") == final
    # A new checkpoint reads everything again into the same histories.
    assert run("second") == final
    assert payload_history.rejects_table(store).read(spark).count() == 1


def test_a_passing_error_stops_the_stream_and_loses_nothing(spark, tmp_path, monkeypatch):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    codes = spark.createDataFrame([], "code string, domain string, name string")
    run = lambda: payload_history.payload_refresh_stream(spark, landing, codes, store, str(tmp_path / "checkpoint"), files_per_batch=1)
    _land(spark, landing, [(1, "fix_json", "fix_gold", 2, 10, '[{"d": "2024-03-01", "v": [5.0]}]'), (2, "fix_grid", None, 4, 20, "error page")])

    def full_disk(_):
        raise OSError("no space left, made up for the test")

    with monkeypatch.context() as patched:
        patched.setitem(feeds.PARSERS, "fix_json", full_disk)
        with pytest.raises(StreamingQueryException):
            run()
    assert [(r.source, r.value) for r in run().collect()] == [("fix_json", 5.0)]
    assert [(r.payload_id, r.reason) for r in payload_history.rejects_table(store).read(spark).collect()] == [(2, "no_rows")]
