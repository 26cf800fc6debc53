"""Window operators over one row per series and date.

All windows here share ``Window.partitionBy(keys).orderBy(date)``, so chained
calls reuse one exchange.  Inputs must be unique per (keys, date), as settled
values are.  A series holds at most one row per calendar day, so one window
partition is bounded by the length of the calendar, not by the data volume.

Calendar filling never joins a date dimension: each observed row knows the next
observed date through ``lead`` and expands its own gap with
``explode(sequence(...))`` inside the same stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.settle import SERIES_KEYS


def series_window(keys: Sequence[str], date: str):
    return Window.partitionBy(*keys).orderBy(date)


def with_next(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
              value: str = "value") -> DataFrame:
    """Add the next observed date and value of the same series."""
    w = series_window(keys, date)
    return (df.withColumn("_next_date", F.lead(date).over(w))
              .withColumn("_next_value", F.lead(value).over(w)))


def _expand_gaps(df: DataFrame, date: str) -> DataFrame:
    """One row per calendar day from each observed date up to the day before the next."""
    last_day = F.coalesce(F.date_sub(F.col("_next_date"), 1), F.col(date))
    return df.withColumn("_day", F.explode(F.sequence(F.col(date), last_day)))


def daily_calendar(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
                   value: str = "value") -> DataFrame:
    """Every day from each series' first to last date; added days carry a null value."""
    out = _expand_gaps(with_next(df, keys, date, value), date)
    observed = F.col("_day") == F.col(date)
    return out.select(*keys, F.col("_day").alias(date),
                      F.when(observed, F.col(value)).alias(value),
                      observed.alias("observed"))


def forward_fill(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
                 value: str = "value", out: str = "filled") -> DataFrame:
    """Calendar rows with the last observed value carried forward."""
    seg = _expand_gaps(with_next(df, keys, date, value), date)
    return seg.select(*keys, F.col("_day").alias(date), F.col(value).alias(out))


def interpolate_linear(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
                       value: str = "value") -> DataFrame:
    """Calendar rows; added days lie on the straight line between their neighbours."""
    seg = _expand_gaps(with_next(df, keys, date, value), date)
    span = F.datediff(F.col("_next_date"), F.col(date))
    step = F.datediff(F.col("_day"), F.col(date))
    line = F.col(value) + (F.col("_next_value") - F.col(value)) * step / span
    filled = F.when(step == 0, F.col(value)).otherwise(line)
    return seg.select(*keys, F.col("_day").alias(date), filled.alias(value))


def rolling_mean(df: DataFrame, n: int = 3, keys: Sequence[str] = SERIES_KEYS,
                 date: str = "obs_date", value: str = "value", out: str = "rolling_mean") -> DataFrame:
    """Trailing mean of ``n`` calendar days, null unless all ``n`` days are observed.

    Computed on observed rows: the mean of the last ``n`` observed rows counts
    only when they are ``n`` consecutive days.  Added calendar days are null.
    """
    w = series_window(keys, date)
    frame = w.rowsBetween(-(n - 1), 0)
    full = ((F.count(F.col(value)).over(frame) == n)
            & (F.datediff(F.col(date), F.min(F.col(date)).over(frame)) == n - 1))
    with_mean = (df.withColumn("_roll", F.when(full, F.avg(F.col(value)).over(frame)))
                   .withColumn("_next_date", F.lead(date).over(w)))
    seg = _expand_gaps(with_mean, date)
    observed = F.col("_day") == F.col(date)
    return seg.select(*keys, F.col("_day").alias(date), F.when(observed, F.col("_roll")).alias(out))


def difference(df: DataFrame, lag: int = 1, keys: Sequence[str] = SERIES_KEYS,
               date: str = "obs_date", value: str = "value", out: str = "diff") -> DataFrame:
    """Value minus the value ``lag`` rows earlier; rows without a predecessor are dropped."""
    prev = F.lag(F.col(value), lag).over(series_window(keys, date))
    has_prev = F.lag(F.lit(1), lag).over(series_window(keys, date)).isNotNull()
    return (df.select(*keys, date, (F.col(value) - prev).alias(out), has_prev.alias("_has"))
              .where("_has").drop("_has"))


def abs_return(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
               value: str = "value", out: str = "abs_return") -> DataFrame:
    """``100 * |x / previous - 1|`` between consecutive observed rows; null after a zero."""
    w = series_window(keys, date)
    prev = F.lag(F.col(value)).over(w)
    ret = F.when(prev != 0, F.lit(100.0) * F.abs(F.col(value) / prev - 1))
    return (df.select(*keys, date, ret.alias(out),
                      F.lag(F.lit(1)).over(w).isNotNull().alias("_has"))
              .where("_has").drop("_has"))


def number_rows(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
                out: str = "pos") -> DataFrame:
    """Zero-based position of each row within its series by date."""
    return df.withColumn(out, (F.row_number().over(series_window(keys, date)) - 1).cast("bigint"))


def sort_history(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date") -> DataFrame:
    """Rows ordered by series then date ascending (nulls last), with their position."""
    numbered = number_rows(df, keys, date)
    return numbered.orderBy(*[F.col(k).asc_nulls_last() for k in keys], F.col(date).asc_nulls_last())


def latest_n(df: DataFrame, n: int = 5, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
             out: str = "rank") -> DataFrame:
    """The ``n`` most recent rows of each series; rank 1 is the latest.

    The rank filter is planned as a ``WindowGroupLimit`` before the exchange,
    so only ``n`` rows per series and map task are shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def holdout_split(df: DataFrame, n: int = 3, keys: Sequence[str] = SERIES_KEYS,
                  date: str = "obs_date", out: str = "is_test") -> DataFrame:
    """Flag the ``n`` latest rows of each series as test rows."""
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    return df.withColumn(out, F.row_number().over(w) <= n)


def take_by_position(df: DataFrame, n: int = 10, end: str = "last", batch: str = "batch_id",
                     pos: str = "row_pos") -> DataFrame:
    """First or last ``n`` rows of each batch in source order, whatever their dates.

    Copies of a row share ``(batch_id, row_pos)`` and count once: they share
    a dense rank, and are dropped only after the cut.  The rank filter is
    planned as a ``WindowGroupLimit`` before the exchange, so a map task ships
    at most ``n`` positions of each batch (with their copies), and even a batch
    holding a large share of all rows costs no more than that to shuffle.
    """
    if end not in ("first", "last"):
        raise ValueError("end must be 'first' or 'last'")
    order = F.col(pos).asc() if end == "first" else F.col(pos).desc()
    w = Window.partitionBy(batch).orderBy(order)
    return (df.withColumn("_rk", F.dense_rank().over(w))
              .where(F.col("_rk") <= n).drop("_rk")
              .dropDuplicates([batch, pos]))
