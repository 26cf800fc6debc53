"""Aggregations: period means, calendar-weighted means, census and profiles.

All of these are planned by Spark as a partial aggregate, an exchange on the
group keys and a final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.series import with_next
from pricelake.operators.settle import SERIES_KEYS


def yearly_mean(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
                value: str = "value") -> DataFrame:
    """Count and mean of observed rows per series and calendar year."""
    return (df.where(F.col(value).isNotNull())
              .groupBy(*keys, F.year(date).alias("year"))
              .agg(F.count(F.col(value)).alias("n_observed"), F.avg(value).alias("mean_observed")))


def monthly_mean(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
                 value: str = "value", year: int | None = None, out: str = "mean") -> DataFrame:
    """Count and mean per series, year and month; optionally for one year only."""
    if year is not None:
        start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
        end = F.make_date(F.lit(year), F.lit(12), F.lit(31))
        df = df.where(F.col(date).between(start, end))
    return (df.where(F.col(value).isNotNull())
              .groupBy(*keys, F.year(date).alias("year"), F.month(date).alias("month"))
              .agg(F.count(F.col(value)).alias("n"), F.avg(value).alias(out)))


def _year_spans(df: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    seg = with_next(df, keys, date, value)
    last_day = F.coalesce(F.date_sub(F.col("_next_date"), 1), F.col(date))
    seg = seg.withColumn("_last", last_day).withColumn(
        "year", F.explode(F.sequence(F.year(date), F.year("_last"))))
    first_in_year = F.greatest(F.col(date), F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    last_in_year = F.least(F.col("_last"), F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return seg.withColumn("_days", (F.datediff(last_in_year, first_in_year) + 1).cast("bigint"))


def yearly_means(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
                 value: str = "value") -> DataFrame:
    """Observed and calendar-weighted yearly means in a single aggregate.

    Each observation's in-force span is split by year; the piece in the
    observation's own year also counts it as an observed row.
    """
    own_year = F.col("year") == F.year(date)
    return (_year_spans(df, keys, date, value)
            .groupBy(*keys, "year")
            .agg(F.count(F.when(own_year, F.col(value))).alias("n_observed"),
                 F.sum("_days").alias("n_days"),
                 F.avg(F.when(own_year, F.col(value))).alias("mean_observed"),
                 (F.sum(F.col(value) * F.col("_days")) / F.sum("_days")).alias("mean_calendar")))


def calendar_yearly_mean(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
                         value: str = "value") -> DataFrame:
    """Mean over every calendar day, each observation weighted by the days it was in force.

    An observation stays in force until the day before the next one (across New
    Year too); the last one covers only its own day.  Instead of materialising
    one row per day, each in-force span is split by calendar year and weighted
    by its length, so the cost is one row per observation and year touched.
    """
    return (_year_spans(df, keys, date, value)
               .groupBy(*keys, "year")
               .agg(F.sum("_days").alias("n_days"),
                    (F.sum(F.col(value) * F.col("_days")) / F.sum("_days")).alias("mean_calendar")))


def duplicate_census(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows, distinct groups over ``cols``, repeats, and exact repeats over all columns.

    Two chained aggregations and no join: distinct full rows per group first
    (NaN equal to NaN, null equal to null, as in Spark grouping), then groups.
    """
    all_cols = df.columns
    full = df.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_n"))
    groups = full.groupBy(*cols).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_full"))
    return groups.agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        (F.sum("_rows") - F.sum("_full")).cast("bigint").alias("n_exact_repeats"))
