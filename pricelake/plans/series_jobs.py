"""Jobs over settled quote series: calendars, fills, windows and period means."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import aggregate, series
from pricelake.operators.settle import SERIES_KEYS, settle
from pricelake.plans.sql import CALENDAR_CTE, SETTLED_CTE, with_ctes
from pricelake.tables import read_table

KEYS = list(SERIES_KEYS)


def settled_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled value per (source, series_id, field, obs_date) of all landed quotes."""
    return settle(read_table(spark, data_dir, "quotes"))


def yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of settled quotes per series and calendar year."""
    return aggregate.yearly_mean(settled_quotes(spark, data_dir)).select(
        *KEYS, F.col("year").cast("int"), F.col("n_observed").cast("bigint"), "mean_observed")


YEARLY_MEAN_SQL = with_ctes(SETTLED_CTE) + """
SELECT source, series_id, field, CAST(year(obs_date) AS INTEGER) AS year,
       count(*) AS n_observed, avg(value) AS mean_observed
FROM settled GROUP BY ALL
"""


def calendar_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean over calendar days, each quote weighted by the days it was in force."""
    return aggregate.calendar_yearly_mean(settled_quotes(spark, data_dir)).select(
        *KEYS, F.col("year").cast("int"), "n_days", "mean_calendar")


CALENDAR_YEARLY_MEAN_SQL = with_ctes(SETTLED_CTE, CALENDAR_CTE) + """
SELECT source, series_id, field, CAST(year(day) AS INTEGER) AS year,
       count(*) AS n_days, avg(value) AS mean_calendar
FROM calendar GROUP BY ALL
"""


def monthly_mean(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Mean of settled quotes per series, year and month, optionally for one year."""
    return aggregate.monthly_mean(settled_quotes(spark, data_dir), year=year).select(
        *KEYS, F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("n").cast("bigint"), "mean")


MONTHLY_MEAN_SQL = with_ctes(SETTLED_CTE) + """
SELECT source, series_id, field, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(month(obs_date) AS INTEGER) AS month, count(*) AS n, avg(value) AS mean
FROM settled GROUP BY ALL
"""


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per calendar day of each settled series; added days are null."""
    return series.daily_calendar(settled_quotes(spark, data_dir))


DAILY_CALENDAR_SQL = with_ctes(SETTLED_CTE, CALENDAR_CTE) + """
SELECT source, series_id, field, day AS obs_date,
       CASE WHEN day = start_date THEN value END AS value, day = start_date AS observed
FROM calendar
"""


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days with the last settled value carried forward."""
    return series.forward_fill(settled_quotes(spark, data_dir))


FORWARD_FILL_SQL = with_ctes(SETTLED_CTE, CALENDAR_CTE) + """
SELECT source, series_id, field, day AS obs_date, value AS filled FROM calendar
"""


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days filled on straight lines between neighbouring settled values."""
    return series.interpolate_linear(settled_quotes(spark, data_dir))


INTERPOLATE_LINEAR_SQL = with_ctes(SETTLED_CTE, CALENDAR_CTE) + """
SELECT source, series_id, field, day AS obs_date,
       CASE WHEN day = start_date THEN value
            ELSE value + (next_value - value) * (day - start_date) / (next_date - start_date) END AS value
FROM calendar
"""


def rolling_mean(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Trailing mean over ``n`` calendar days, null unless all are settled."""
    return series.rolling_mean(settled_quotes(spark, data_dir), n=n)


ROLLING_MEAN_SQL = with_ctes(SETTLED_CTE, CALENDAR_CTE) + """
, days AS (
  SELECT source, series_id, field, day, CASE WHEN day = start_date THEN value END AS v FROM calendar)
SELECT source, series_id, field, day AS obs_date,
       CASE WHEN count(v) OVER w = 3 THEN avg(v) OVER w END AS rolling_mean
FROM days
WINDOW w AS (PARTITION BY source, series_id, field ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def difference(spark: SparkSession, data_dir: str, lag: int = 1) -> DataFrame:
    """Settled value minus the value ``lag`` settled days earlier."""
    return series.difference(settled_quotes(spark, data_dir), lag=lag)


DIFFERENCE_SQL = with_ctes(SETTLED_CTE) + """
SELECT source, series_id, field, obs_date, diff FROM (
  SELECT source, series_id, field, obs_date,
         value - lag(value) OVER (PARTITION BY source, series_id, field ORDER BY obs_date) AS diff,
         row_number() OVER (PARTITION BY source, series_id, field ORDER BY obs_date) AS rn
  FROM settled) t
WHERE rn > 1
"""


def abs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute percentage change between consecutive settled quotes."""
    return series.abs_return(settled_quotes(spark, data_dir))


ABS_RETURN_SQL = with_ctes(SETTLED_CTE) + """
SELECT source, series_id, field, obs_date,
       CASE WHEN prev <> 0 THEN 100 * abs(value / prev - 1) END AS abs_return
FROM (
  SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn
  FROM settled WINDOW w AS (PARTITION BY source, series_id, field ORDER BY obs_date)) t
WHERE rn > 1
"""


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each settled day within its series."""
    return series.number_rows(settled_quotes(spark, data_dir)).select(*KEYS, "obs_date", "pos")


NUMBER_ROWS_SQL = with_ctes(SETTLED_CTE) + """
SELECT source, series_id, field, obs_date,
       row_number() OVER (PARTITION BY source, series_id, field ORDER BY obs_date) - 1 AS pos
FROM settled
"""


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All settled rows ordered by series and date, with their position in the series."""
    return series.sort_history(settled_quotes(spark, data_dir)).select(
        *KEYS, "obs_date", "value", "pos")


SORT_HISTORY_SQL = with_ctes(SETTLED_CTE) + """
SELECT source, series_id, field, obs_date, value,
       row_number() OVER (PARTITION BY source, series_id, field ORDER BY obs_date) - 1 AS pos
FROM settled ORDER BY source, series_id, field, obs_date
"""


def latest_quotes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most recent settled values of each series (rank 1 = latest)."""
    return series.latest_n(settled_quotes(spark, data_dir), n=n).select(
        *KEYS, "obs_date", "value", F.col("rank").cast("int"))


LATEST_QUOTES_SQL = with_ctes(SETTLED_CTE) + """
SELECT source, series_id, field, obs_date, value, rank FROM (
  SELECT source, series_id, field, obs_date, value,
         CAST(row_number() OVER (PARTITION BY source, series_id, field ORDER BY obs_date DESC) AS INTEGER) AS rank
  FROM settled) t
WHERE rank <= 5
"""


def holdout_split(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Flag the last ``n`` settled days of each series as test rows."""
    return series.holdout_split(settled_quotes(spark, data_dir), n=n).select(
        *KEYS, "obs_date", "is_test")


HOLDOUT_SPLIT_SQL = with_ctes(SETTLED_CTE) + """
SELECT source, series_id, field, obs_date,
       row_number() OVER (PARTITION BY source, series_id, field ORDER BY obs_date DESC) <= 3 AS is_test
FROM settled
"""


def filter_dates(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 12, 31),
                 lookback_days: int = 31, closed_only: bool = True) -> DataFrame:
    """Settled rows within a look-back window ending at ``as_of``.

    The date predicate is applied to the raw scan, below the settle aggregate,
    so it reaches the Parquet reader as a pushed filter.
    """
    start = as_of - dt.timedelta(days=lookback_days)
    cond = (F.col("obs_date") >= F.lit(start)) & (F.col("obs_date") <= F.lit(as_of))
    if closed_only:
        cond = cond & (F.col("obs_date") < F.lit(as_of))
    quotes = read_table(spark, data_dir, "quotes").where(cond)
    return settle(quotes).select(*KEYS, "obs_date", "value")


def filter_dates_sql(as_of: dt.date = dt.date(2026, 12, 31), lookback_days: int = 31,
                     closed_only: bool = True) -> str:
    """DuckDB SQL stating what :func:`filter_dates` returns for these parameters."""
    day = f"DATE '{as_of.isoformat()}'"
    open_day = f" AND obs_date < {day}" if closed_only else ""
    return with_ctes(SETTLED_CTE) + f"""
SELECT source, series_id, field, obs_date, value FROM settled
WHERE obs_date BETWEEN {day} - {int(lookback_days)} AND {day}{open_day}
"""


FILTER_DATES_SQL = filter_dates_sql()


def take_by_position(spark: SparkSession, data_dir: str, n: int = 10, end: str = "last") -> DataFrame:
    """The last (or first) ``n`` landed rows of each batch in source order."""
    quotes = read_table(spark, data_dir, "quotes")
    return series.take_by_position(quotes, n=n, end=end).select(
        "batch_id", "row_pos", *KEYS, "obs_date", "value")


TAKE_BY_POSITION_SQL = """
SELECT batch_id, row_pos, source, series_id, field, obs_date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY row_pos DESC) AS rn
  FROM (SELECT DISTINCT batch_id, row_pos, source, series_id, field, obs_date, value FROM quotes) d) t
WHERE rn <= 10
"""
