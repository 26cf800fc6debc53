"""Settling and history merges sort shuffle partitions, not whole scan tasks, and deal their rows once."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pricelake.operators import align, diagnostics, history, settle
from pricelake.plans import align_jobs
from pricelake.streaming.stored_table import StoredTable
from pricelake.tables import QUOTES


@pytest.fixture
def quotes(spark):
    at = dt.datetime(2024, 5, 1, 12)
    rows = [("feed", "s", f, dt.date(2024, 4, d), float(d + b), None, b, d, at + dt.timedelta(days=b))
            for f in ("cash", "stock") for d in range(1, 21) for b in (1, 2)]
    return spark.createDataFrame(rows, QUOTES)


def below_exchange(df):
    """What the plan does before its only exchange."""
    parts = df._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert len(parts) == 2
    return parts[1]


def test_series_are_dealt_once_and_sorted_afterwards(quotes):
    settled = settle.settle(quotes)
    for df in (settled, settle.latest_rows(quotes), diagnostics.acf(settled), diagnostics.decompose(settled)):
        plan = below_exchange(df)
        assert "Sort" not in plan and "Aggregate" not in plan
    assert {(r.obs_date.day, r.value) for r in settled.collect()} == {(d, d + 2.0) for d in range(1, 21)}


@pytest.fixture
def stored(spark, quotes, tmp_path, monkeypatch):
    """A folder with the quotes in a file that counts as a table of many partitions."""
    quotes.coalesce(1).write.parquet(str(tmp_path / "quotes.parquet"))
    size = next((tmp_path / "quotes.parquet").glob("*.parquet")).stat().st_size
    monkeypatch.setattr(settle, "BYTES_PER_PARTITION", size // 50)
    return str(tmp_path)


def dealt_into(df):
    """Number of partitions of the plan's only exchange."""
    return int(re.search(r"hashpartitioning\(.*?, (\d+)\)", below_exchange(df)).group(1))


def test_fields_are_aligned_with_one_exchange(quotes):
    settled = settle.settle(quotes, deal_by=("series_id", "obs_date"))
    wide = align.align(align.prefer_source(settled, "feed"), ("cash", "stock"), "inner")
    assert "Aggregate" not in below_exchange(wide)
    assert wide.count() == 20


def test_partitions_of_left_aligned_fields_follow_the_size(spark, stored):
    assert dealt_into(align_jobs.align_left(spark, stored)) >= 50
    assert align_jobs.align_left(spark, stored).count() == 20


def test_partitions_of_outer_aligned_fields_follow_the_size(spark, stored):
    assert dealt_into(align_jobs.align_outer(spark, stored)) >= 50
    assert align_jobs.align_outer(spark, stored).count() == 20


def test_revision_rules_sort_after_the_exchange(quotes):
    kept = history.apply_revision_rules(quotes, {"feed": history.NEWEST_LAST})
    plan = below_exchange(kept)
    assert "Sort" not in plan and "Aggregate" not in plan
    assert {r.batch_id for r in kept.collect()} == {2} and kept.count() == 40


def test_replacing_a_table_computes_its_rows_once(spark, quotes, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    table = StoredTable(str(tmp_path / "t"), QUOTES)
    assert table.replace(spark, quotes.mapInArrow(count, QUOTES), F.col("source")) == ["feed"]
    assert seen.value == table.read(spark).count() == 80
    assert not list((tmp_path / "t.staged").iterdir())
