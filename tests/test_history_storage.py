"""History storage and mirror checks on small hand-made rows: parts rewritten, interrupted writes, lag."""

import datetime as dt
import shutil

import pytest

from pricelake.streaming import jobs, stored_table

COLS = "source string, series_id string, field string, obs_date date, value double, unit string, " \
       "fetched_at timestamp, batch_id long, row_pos long"


def _rows(spark, rows):
    return spark.createDataFrame(rows, COLS)


def _files(spark, table):
    """Names of the files of each part."""
    files = {}
    for r in spark.read.parquet(table.root).select("_part", "_metadata.file_name").distinct().collect():
        files.setdefault(r[0], set()).add(r[1])
    return files


def test_late_row_rewrites_its_year_only(spark, tmp_path):
    d, t = dt.date, dt.datetime
    handle = jobs.refresh_handler(str(tmp_path / "history"))
    table = jobs.history_table(str(tmp_path / "history"))
    first = _rows(spark, [
        ("fix_grid", "g", "am", d(2023, 5, 2), 10.0, "USD", t(2023, 5, 3), 1, 0),
        ("fix_grid", "g", "am", d(2024, 5, 2), 11.0, "USD", t(2024, 5, 3), 2, 0),
        ("exchange_summary", "cu", "cash", d(2024, 5, 2), 9.0, "USD", t(2024, 5, 3), 3, 0),
        ("exchange_summary", "cu", "cash", d(2023, 5, 2), 9.0, "USD", t(2024, 5, 3), 3, 1),
    ])
    handle(first, 0)
    before = _files(spark, table)
    assert sorted(before) == ["exchange_summary", "fix_grid/2023", "fix_grid/2024"]
    # a revision of a 2023 fix arrives late, in a batch of its own
    late = _rows(spark, [("fix_grid", "g", "am", d(2023, 5, 2), 10.5, "USD", t(2025, 1, 9), 4, 0)])
    handle(late, 1)
    after = _files(spark, table)
    assert {k for k in after if after[k] != before[k]} == {"fix_grid/2023"}
    got = {(r.source, r.obs_date.year): r.value for r in table.read(spark).collect() if r.source == "fix_grid"}
    assert got == {("fix_grid", 2023): 10.5, ("fix_grid", 2024): 11.0}
    # first of each value ignores the date, so the whole source is one part
    assert table.read(spark, ["exchange_summary"]).count() == 1
    rows = sorted(table.read(spark).collect(), key=str)
    handle(late, 1)
    assert sorted(table.read(spark).collect(), key=str) == rows


def test_an_interrupted_overwrite_is_finished_by_the_replay(spark, tmp_path, monkeypatch):
    d, t = dt.date, dt.datetime
    monkeypatch.setattr(stored_table, "current_query", lambda _: "query")
    table = jobs.history_table(str(tmp_path / "history"))
    handle = jobs.refresh_handler(table.root)
    row = lambda day, value, batch: ("fix_grid", "g", "am", d(2024, 5, day), value, "USD", t(2024, 6, batch), batch, 0)
    handle(_rows(spark, [row(2, 10.0, 1)]), 0)

    def cut_short(self, _):
        # What a driver leaves that dies between removing the old files and moving the new ones in.
        for part in (tmp_path / "history").glob("_part=*"):
            shutil.rmtree(part)
        raise OSError("made up for the test")

    late = _rows(spark, [row(3, 11.0, 2)])
    with monkeypatch.context() as patched:
        patched.setattr(stored_table.StoredTable, "_overwrite", cut_short)
        with pytest.raises(OSError):
            handle(late, 1)
    handle(late, 1)
    assert sorted((r.obs_date.day, r.value) for r in table.read(spark).collect()) == [(2, 10.0), (3, 11.0)]


def test_mirror_lag_on_small_rows(spark):
    import math

    from pricelake.operators import history

    d, t = dt.date, dt.datetime
    rows = _rows(spark, [
        ("fix_grid", "au", "am", d(2024, 3, 4), 2050.0, "USD", t(2024, 3, 5), 1, 0),
        ("fix_grid", "au", "am", d(2024, 3, 6), math.nan, "USD", t(2024, 3, 7), 2, 0),  # unusable
        ("fix_json", "au", "am", d(2024, 3, 5), 2051.0, "USD", t(2024, 3, 6), 3, 0),
        ("fix_grid", "ag", "am", d(2024, 3, 5), 23.1, "USD", t(2024, 3, 6), 1, 1),
        ("fix_json", "ag", "am", d(2024, 3, 5), 23.2, "USD", t(2024, 3, 6), 3, 1),
        ("fix_json", "pt", "am", d(2024, 3, 1), 900.0, "USD", t(2024, 3, 2), 4, 0),
        ("other", "au", "am", d(2024, 3, 9), 1.0, "USD", t(2024, 3, 9), 5, 0),
    ])
    got = {(r.series_id, r.field): (r.last_a, r.last_b, r.leader, r.lag_days)
           for r in history.mirror_lag(rows, [("fix_grid", "fix_json")]).collect()}
    assert got == {
        ("au", "am"): (d(2024, 3, 4), d(2024, 3, 5), "fix_json", 1),
        ("ag", "am"): (d(2024, 3, 5), d(2024, 3, 5), None, 0),
        ("pt", "am"): (None, d(2024, 3, 1), None, None),
    }


def test_a_snapshot_leaves_other_sources_alone(spark, tmp_path):
    from pricelake.plans import history_jobs

    d, t, store = dt.date, dt.datetime, str(tmp_path / "store")
    schema = "source string, series_id string, field string, obs_date date, value double, unit string, batch_id long, row_pos long, fetched_at timestamp"

    def land(rows):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / "data" / "quotes.parquet"))

    metals = [("bank_metals", "au", "sell", d(2024, 5, k), 60.0 + k, "RUB", k, 0, t(2024, 5, k, 9)) for k in (2, 3)]
    grid = [("fix_grid", "ag", "am", d(2024, 5, 2), None, "USD", 7, k, t(2024, 5, 2, 9)) for k in (0, 1)]
    land(metals + grid)
    snapshot = lambda *sources: sorted((r.source, r.batch_id, r.row_pos, r.value) for r in history_jobs.replace_history_snapshot(
        spark, str(tmp_path / "data"), sources, store).collect())
    assert snapshot("bank_metals") == [("bank_metals", 3, 0, 63.0)]
    assert snapshot("fix_grid") == [("fix_grid", 7, 0, None), ("fix_grid", 7, 1, None)]
    assert {r.source for r in spark.read.parquet(store).collect()} == {"bank_metals", "fix_grid"}
    land(metals[:1] + [("bank_metals", "pt", "sell", d(2024, 5, 9), 30.0, "RUB", 9, 0, t(2024, 5, 9, 9))])
    assert snapshot("bank_metals", "fix_grid") == [("bank_metals", 9, 0, 30.0), ("fix_grid", 7, 0, None), ("fix_grid", 7, 1, None)]
