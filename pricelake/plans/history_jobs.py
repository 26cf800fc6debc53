"""Jobs that merge landed quote batches into histories, and the sinks around them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.operators import aggregate, history
from pricelake.operators.settle import latest_rows, settle
from pricelake.operators.series import latest_n
from pricelake.plans.sql import LATEST_CTE, SETTLED_CTE, with_ctes
from pricelake.session import job_dir, run_dir
from pricelake.sources import quarantine, sinks
from pricelake.streaming import payload_history
from pricelake.streaming.payload_history import MIRROR_PAIRS
from pricelake.streaming.stored_table import StoredTable
from pricelake.tables import read_table

KEY = list(history.KEY)
CUTOFF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
CUTOFF_SQL = "TIMESTAMPTZ '2020-01-01 00:00:00+00'"


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def _split(spark, data_dir, cutoff):
    return history.split_at(_quotes(spark, data_dir), cutoff)


def fx_as_quotes(fx: DataFrame) -> DataFrame:
    """Official rates in the quote layout: one series per bank and currency as stored."""
    return fx.select(F.lit("fx_rates").alias("source"),
                     F.concat_ws("/", "bank_code", "currency").alias("series_id"),
                     F.lit("rate").alias("field"), F.col("rate_date").alias("obs_date"),
                     F.col("rate").alias("value"), "batch_id", "fetched_at")


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed quote rows and all official rates, aligned by column name."""
    quotes = _quotes(spark, data_dir)
    fx = fx_as_quotes(read_table(spark, data_dir, "fx_rates"))
    return history.append([quotes, fx]).select(
        "source", "series_id", "field", "obs_date", "value", "unit", "batch_id", "row_pos", "fetched_at")


APPEND_BATCHES_SQL = """
SELECT source, series_id, field, obs_date, value, unit, batch_id, row_pos, fetched_at FROM quotes
UNION ALL
SELECT 'fx_rates', bank_code || '/' || currency, 'rate', rate_date, rate, NULL, batch_id, NULL, fetched_at
FROM fx_rates
"""


def merge_distinct(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Old history and new batches merged as a union without exact duplicates."""
    old, new = _split(spark, data_dir, cutoff)
    return history.merge_distinct(old, new, [*KEY, "value"])


MERGE_DISTINCT_SQL = "SELECT DISTINCT source, series_id, field, obs_date, value FROM quotes"


def merge_keep_new(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF,
                   within_batch: str = "last") -> DataFrame:
    """Upsert: the newest batch's row replaces the stored one whole."""
    old, new = _split(spark, data_dir, cutoff)
    return history.merge_keep_new(old, new, within_batch=within_batch).select(
        *KEY, "value", "batch_id", "row_pos")


MERGE_KEEP_NEW_SQL = """
SELECT source, series_id, field, obs_date, value, batch_id, row_pos FROM (
  SELECT *, row_number() OVER (PARTITION BY source, series_id, field, obs_date
                               ORDER BY fetched_at DESC, batch_id DESC, row_pos DESC) AS rn
  FROM quotes) t WHERE rn = 1
"""


def merge_keep_old(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Insert-only: a stored row never changes; inside a batch the first row wins."""
    old, new = _split(spark, data_dir, cutoff)
    return history.merge_keep_old(old, new).select(*KEY, "value", "batch_id", "row_pos")


MERGE_KEEP_OLD_SQL = """
SELECT source, series_id, field, obs_date, value, batch_id, row_pos FROM (
  SELECT *, row_number() OVER (PARTITION BY source, series_id, field, obs_date
                               ORDER BY fetched_at, batch_id, row_pos) AS rn
  FROM quotes) t WHERE rn = 1
"""


def merge_coalesce(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Cell-level upsert: a usable new value wins, otherwise the stored value stays."""
    old, new = _split(spark, data_dir, cutoff)
    return history.merge_coalesce(old, new)


MERGE_COALESCE_SQL = f"""
WITH ranked AS (
  SELECT source, series_id, field, obs_date, value, fetched_at >= {CUTOFF_SQL} AS is_new,
         row_number() OVER (PARTITION BY source, series_id, field, obs_date, fetched_at >= {CUTOFF_SQL}
                            ORDER BY fetched_at DESC, batch_id DESC, row_pos DESC) AS rn
  FROM quotes),
o AS (SELECT * FROM ranked WHERE rn = 1 AND NOT is_new),
n AS (SELECT * FROM ranked WHERE rn = 1 AND is_new)
SELECT coalesce(n.source, o.source) AS source, coalesce(n.series_id, o.series_id) AS series_id,
       coalesce(n.field, o.field) AS field, coalesce(n.obs_date, o.obs_date) AS obs_date,
       CASE WHEN n.value IS NOT NULL AND NOT isnan(n.value) THEN n.value ELSE o.value END AS value
FROM n FULL OUTER JOIN o USING (source, series_id, field, obs_date)
"""


def merge_distinct_values(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF,
                          consecutive_only: bool = False) -> DataFrame:
    """First arrival of each distinct value per series, dropping stale re-reads."""
    old, new = _split(spark, data_dir, cutoff)
    return history.merge_distinct_values(old, new, consecutive_only=consecutive_only)


MERGE_DISTINCT_VALUES_SQL = """
SELECT source, series_id, field, obs_date, value, batch_id, row_pos FROM (
  SELECT *, row_number() OVER (PARTITION BY source, series_id, field, value
                               ORDER BY fetched_at, batch_id, row_pos) AS rn
  FROM quotes) t WHERE rn = 1
"""


def changed_rows(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Rows that differ between the history before and after the batches since ``cutoff``."""
    quotes = _quotes(spark, data_dir)
    before = latest_rows(quotes.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp")))
    after = latest_rows(quotes)
    return history.changed_rows(before, after, [*KEY, "value"])


CHANGED_ROWS_SQL = f"""
WITH before AS (
  SELECT source, series_id, field, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY source, series_id, field, obs_date
                                 ORDER BY fetched_at DESC, batch_id DESC, row_pos DESC) AS rn
    FROM quotes WHERE fetched_at < {CUTOFF_SQL}) t WHERE rn = 1),
{LATEST_CTE.strip().replace('latest AS', 'after AS', 1)}
SELECT 'added' AS side, * FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before) a
UNION ALL
SELECT 'removed' AS side, * FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after) r
"""


def unpublished_rows(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF,
                     n: int = 5) -> DataFrame:
    """Settled rows not among the last ``n`` rows already published before ``cutoff``."""
    quotes = _quotes(spark, data_dir)
    published = latest_n(settle(quotes.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp"))),
                         n=n).drop("rank")
    current = settle(quotes)
    return history.unpublished_rows(current, published, [*KEY, "value"]).select(*KEY, "value")


UNPUBLISHED_ROWS_SQL = with_ctes(SETTLED_CTE) + f"""
, published AS (
  SELECT * FROM (
    SELECT source, series_id, field, obs_date, value,
           row_number() OVER (PARTITION BY source, series_id, field ORDER BY obs_date DESC) AS rk
    FROM (
      SELECT source, series_id, field, obs_date, value FROM (
        SELECT *, row_number() OVER (PARTITION BY source, series_id, field, obs_date
                                     ORDER BY fetched_at DESC, batch_id DESC, row_pos DESC) AS rn
        FROM quotes WHERE value IS NOT NULL AND NOT isnan(value) AND fetched_at < {CUTOFF_SQL}) t
      WHERE rn = 1) s) p
  WHERE rk <= 5)
SELECT c.* FROM settled c
WHERE NOT EXISTS (SELECT 1 FROM published p
                  WHERE p.source = c.source AND p.series_id = c.series_id AND p.field = c.field
                    AND p.obs_date = c.obs_date AND p.value IS NOT DISTINCT FROM c.value)
"""


def duplicate_census(spark: SparkSession, data_dir: str,
                     cols: tuple[str, ...] = ("source", "series_id", "field", "obs_date")) -> DataFrame:
    """Rows, distinct keys, repeats and exact repeats of the landed quotes."""
    return aggregate.duplicate_census(_quotes(spark, data_dir), list(cols))


DUPLICATE_CENSUS_SQL = """
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT source, series_id, field, obs_date FROM quotes) d) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT source, series_id, field, obs_date FROM quotes) d) AS n_repeats,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quotes) e) AS n_exact_repeats
FROM quotes
"""


HISTORY_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("field", T.StringType()),
    T.StructField("obs_date", T.DateType()), T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()), T.StructField("row_pos", T.LongType()),
    T.StructField("source", T.StringType()),
])


def refresh_histories(spark: SparkSession, quotes: DataFrame, store: str,
                      rules=history.DEFAULT_RULES) -> tuple[DataFrame, list[str]]:
    """Apply each source's revision rule and store one history per source.

    Only sources whose surviving rows differ from what is stored are written;
    one that has vanished from ``quotes`` leaves the store.  Returns the stored
    histories and the sources that changed.
    """
    survivors = history.apply_revision_rules(quotes, rules)
    table = StoredTable(store, HISTORY_SCHEMA)
    changed = table.replace(spark, survivors, "source")
    return table.read(spark), changed


def daily_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge all landed quote batches into one stored history per source."""
    store = store or job_dir(spark, "daily_refresh", data_dir)
    stored, _ = refresh_histories(spark, _quotes(spark, data_dir), store)
    return stored.select(*KEY, "value", "batch_id")


DAILY_REFRESH_SQL = """
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY source, series_id, field, obs_date
                       ORDER BY fetched_at DESC, batch_id DESC, row_pos DESC) AS r_newest_last,
    row_number() OVER (PARTITION BY source, series_id, field, obs_date
                       ORDER BY fetched_at DESC, batch_id DESC, row_pos ASC) AS r_newest_first,
    row_number() OVER (PARTITION BY source, series_id, field, obs_date
                       ORDER BY fetched_at, batch_id, row_pos) AS r_oldest,
    row_number() OVER (PARTITION BY source, series_id, field, obs_date
                       ORDER BY (value IS NULL OR isnan(value)), fetched_at DESC, batch_id DESC, row_pos DESC) AS r_usable,
    row_number() OVER (PARTITION BY source, series_id, field, value
                       ORDER BY fetched_at, batch_id, row_pos) AS r_first_value,
    row_number() OVER (PARTITION BY source, series_id, field, obs_date, value
                       ORDER BY fetched_at, batch_id, row_pos) AS r_distinct,
    row_number() OVER (PARTITION BY batch_id, row_pos ORDER BY fetched_at) AS r_copy
  FROM quotes),
newest_batch AS (
  SELECT batch_id AS nb FROM quotes WHERE source = 'bank_metals'
  ORDER BY fetched_at DESC, batch_id DESC LIMIT 1)
SELECT source, series_id, field, obs_date,
       CASE WHEN source <> 'fix_json' OR NOT isnan(value) THEN value END AS value, batch_id FROM ranked
WHERE (source = 'fix_grid' AND r_newest_last = 1)
   OR (source = 'index_history' AND r_newest_first = 1)
   OR (source IN ('cash_settlement', 'dual_currency') AND r_oldest = 1)
   OR (source = 'fix_json' AND r_usable = 1)
   OR (source = 'exchange_summary' AND r_first_value = 1)
   OR (source NOT IN ('fix_grid', 'index_history', 'cash_settlement', 'dual_currency', 'fix_json',
                      'exchange_summary', 'bank_metals') AND r_distinct = 1)
   OR (source = 'bank_metals' AND r_copy = 1 AND batch_id = (SELECT nb FROM newest_batch))
"""


def replace_history_snapshot(spark: SparkSession, data_dir: str,
                             sources: tuple[str, ...] = ("bank_metals",),
                             store: str | None = None) -> DataFrame:
    """Full-refresh sources: the newest batch of each replaces everything stored for it.

    ``store`` is a Parquet table partitioned by source.  Only the partitions of
    the listed sources are overwritten and returned; the others stay as they are.
    """
    store = store or f"{job_dir(spark, 'snapshots', data_dir)}/histories"
    newest = history.newest_batch_rows(_quotes(spark, data_dir), sources)
    newest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(store)
    stored = spark.read.schema(newest.schema).parquet(store).where(F.col("source").isin(*sources))
    return stored.select(*KEY, "value", "batch_id", "row_pos")


REPLACE_HISTORY_SNAPSHOT_SQL = """
WITH nb AS (
  SELECT source, batch_id AS nb FROM quotes WHERE source = 'bank_metals'
  ORDER BY fetched_at DESC, batch_id DESC LIMIT 1)
SELECT DISTINCT ON (q.batch_id, q.row_pos) q.source, q.series_id, q.field, q.obs_date, q.value, q.batch_id, q.row_pos
FROM quotes q JOIN nb ON q.source = nb.source AND q.batch_id = nb.nb
"""

def reconcile_mirror_feeds(spark: SparkSession, data_dir: str, pairs=MIRROR_PAIRS) -> DataFrame:
    """Rows to copy from the leading feed of each mirror pair to the lagging one."""
    return history.reconcile_latest(_quotes(spark, data_dir), list(pairs)).select(
        "target_source", "origin_source", "series_id", "field", "obs_date", "value")


RECONCILE_MIRROR_FEEDS_SQL = """
WITH latest AS (
  SELECT source, series_id, field, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY source, series_id, field
                                 ORDER BY obs_date DESC, fetched_at DESC, batch_id DESC, row_pos DESC) AS rn
    FROM quotes WHERE value IS NOT NULL AND NOT isnan(value)) t WHERE rn = 1),
pairs(a, b) AS (VALUES ('exchange_summary', 'cash_settlement'), ('fix_grid', 'fix_json')),
both_sides AS (
  SELECT pairs.a, pairs.b, la.series_id, la.field, la.obs_date AS da, la.value AS va,
         lb.obs_date AS db, lb.value AS vb
  FROM pairs JOIN latest la ON la.source = pairs.a
             JOIN latest lb ON lb.source = pairs.b AND lb.series_id = la.series_id AND lb.field = la.field)
SELECT b AS target_source, a AS origin_source, series_id, field, da AS obs_date, va AS value
FROM both_sides WHERE da > db
UNION ALL
SELECT a, b, series_id, field, db, vb FROM both_sides WHERE db > da
"""


def mirror_feed_lag(spark: SparkSession, data_dir: str, pairs=MIRROR_PAIRS) -> DataFrame:
    """Per mirror pair and series: the last settled date of each feed and the days one lags."""
    return history.mirror_lag(_quotes(spark, data_dir), list(pairs))


MIRROR_FEED_LAG_SQL = """
WITH last AS (
  SELECT source, series_id, field, max(obs_date) AS d
  FROM quotes WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
pairs(a, b) AS (VALUES ('exchange_summary', 'cash_settlement'), ('fix_grid', 'fix_json')),
sides AS (
  SELECT a AS feed_a, b AS feed_b, series_id, field,
         max(CASE WHEN source = a THEN d END) AS last_a, max(CASE WHEN source = b THEN d END) AS last_b
  FROM pairs JOIN last ON last.source IN (a, b) GROUP BY ALL)
SELECT *, CASE WHEN last_a > last_b THEN feed_a WHEN last_b > last_a THEN feed_b END AS leader,
       abs(datediff('day', last_b, last_a))::INTEGER AS lag_days
FROM sides
"""


def refresh_from_payloads(spark: SparkSession, data_dir: str, store: str | None = None,
                          pairs=MIRROR_PAIRS) -> DataFrame:
    """The whole update from stored payloads: normalise, merge by each feed's rule, reconcile mirrors.

    Every stored payload is normalised into observations; a landing batch with
    a rejected payload (see :func:`pricelake.plans.feed_jobs.payload_quarantine`)
    leaves its feed's history alone.  The merged histories are stored, then the
    lagging feed of each mirror pair receives the leading feed's latest row.
    Columns: ``source, series_id, field, obs_date, value, origin_source`` (the
    feed a row came from; differs from ``source`` only for mirror copies).
    """
    store = store or job_dir(spark, "payload_refresh", data_dir)
    payloads = read_table(spark, data_dir, "feed_payloads")
    found = quarantine.normalise(spark, payloads, read_table(spark, data_dir, "code_map"), run_dir(spark, "normalise"))
    landed = payload_history.landed_rows(quarantine.read_observations(spark, found["observations"]),
                                         quarantine.read_rejects(spark, found["rejects"]), payloads)
    own = payload_history.own_table(store)
    own.replace(spark, history.apply_revision_rules(landed), history.history_part())
    payload_history.store_copies(own.read(spark), payload_history.copies_table(store), pairs)
    return payload_history.published(spark, store).withColumnRenamed("origin", "origin_source")


def export_history_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every source's history as CSV (one folder per source) and read it back."""
    out_dir = out_dir or run_dir(spark, "csv_export")
    hist = latest_rows(_quotes(spark, data_dir))
    sinks.export_csv(hist.select("series_id", "field", "obs_date", "value", "source"), out_dir, ["source"])
    schema = T.StructType([
        T.StructField("series_id", T.StringType()), T.StructField("field", T.StringType()),
        T.StructField("obs_date", T.DateType()), T.StructField("value", T.DoubleType()),
        T.StructField("source", T.StringType())])
    back = sinks.read_csv_export(spark, out_dir, schema)
    return back.select(*KEY, "value")


EXPORT_HISTORY_CSV_SQL = with_ctes(LATEST_CTE) + "SELECT * FROM latest"


def publish_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All histories and per-unit rates as one long table partitioned by dataset.

    ``out_dir`` must be new; by default each run gets a folder of its own.
    """
    from pricelake.operators import fx as fxops

    out_dir = out_dir or run_dir(spark, "catalog")
    hist = latest_rows(_quotes(spark, data_dir)).select(
        F.col("source").alias("dataset"), F.col("series_id").alias("instrument"),
        F.col("field").alias("measure"), F.col("obs_date").alias("date"), "value")
    rates = fxops.latest_rates(read_table(spark, data_dir, "fx_rates")).select(
        F.lit("fx_rates").alias("dataset"),
        F.concat_ws("/", "bank_code", "currency").alias("instrument"),
        F.lit("rate_per_unit").alias("measure"), F.col("rate_date").alias("date"),
        F.col("per_unit").alias("value"))
    catalog = hist.unionByName(rates)
    catalog.write.partitionBy("dataset").parquet(out_dir)
    schema = T.StructType([
        T.StructField("instrument", T.StringType()), T.StructField("measure", T.StringType()),
        T.StructField("date", T.DateType()), T.StructField("value", T.DoubleType()),
        T.StructField("dataset", T.StringType())])
    back = spark.read.schema(schema).parquet(out_dir)
    return back.select("dataset", "instrument", "measure", "date", "value")


def _publish_catalog_sql() -> str:
    from pricelake.plans.sql import FX_LATEST_CTE

    return with_ctes(LATEST_CTE, FX_LATEST_CTE) + """
SELECT source AS dataset, series_id AS instrument, field AS measure, obs_date AS date, value FROM latest
UNION ALL
SELECT 'fx_rates', bank_code || '/' || currency, 'rate_per_unit', rate_date, per_unit FROM fx_latest
"""


PUBLISH_CATALOG_SQL = _publish_catalog_sql()


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change a source made to a value it had published: old value, new value, when."""
    return history.revisions(_quotes(spark, data_dir))


QUOTE_REVISIONS_SQL = """
WITH q AS (SELECT DISTINCT source, series_id, field, obs_date, fetched_at, batch_id, row_pos,
                  CASE WHEN NOT isnan(value) THEN value END AS value FROM quotes),
r AS (SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS rn FROM q
      WINDOW w AS (PARTITION BY source, series_id, field, obs_date ORDER BY fetched_at, batch_id, row_pos))
SELECT source, series_id, field, obs_date,
       CAST(row_number() OVER (PARTITION BY source, series_id, field, obs_date ORDER BY rn) AS INTEGER) AS revision_no,
       old_value, value AS new_value, fetched_at AS revised_at
FROM r WHERE rn > 1 AND value IS DISTINCT FROM old_value
"""


def consolidated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily history per instrument: its home feed's value, or another feed's where that has none."""
    return history.consolidate(_quotes(spark, data_dir), read_table(spark, data_dir, "instruments"))


CONSOLIDATED_QUOTES_SQL = """
WITH s AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, series_id, field, obs_date
                                 ORDER BY fetched_at DESC, batch_id DESC, row_pos DESC) AS rn
    FROM quotes WHERE value IS NOT NULL AND NOT isnan(value) AND value <> 0) WHERE rn = 1),
h AS (SELECT s.*, coalesce(s.source = i.home_source, false) AS home FROM s LEFT JOIN instruments i USING (series_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id, field, obs_date
                                   ORDER BY home DESC, fetched_at DESC, batch_id DESC, row_pos DESC) AS pick,
        count(*) OVER k AS n_sources, max(value) OVER k - min(value) OVER k AS spread
      FROM h WINDOW k AS (PARTITION BY series_id, field, obs_date))
SELECT series_id, field, obs_date, value, source, home AS from_home, n_sources, spread FROM r WHERE pick = 1
"""
