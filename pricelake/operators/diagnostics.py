"""Series diagnostics and simple forecasts as window plans.

Input is one row per (series keys, date) with a value, as settled quotes are.
Every operator here uses windows partitioned by the series keys and ordered by
date, so Spark plans one exchange on the keys and one sort, and the aggregates
that follow reuse that partitioning.  No Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pricelake.operators.settle import SERIES_KEYS

Z95 = 1.96


def _ordered(keys: Sequence[str], date: str):
    return Window.partitionBy(*keys).orderBy(date)


def _whole(keys: Sequence[str], date: str):
    return _ordered(keys, date).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def positioned(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date") -> DataFrame:
    """Adds ``pos`` (1-based position in date order) and ``n`` (length of the series)."""
    return (df.withColumn("pos", F.row_number().over(_ordered(keys, date)))
              .withColumn("n", F.count(F.lit(1)).over(_whole(keys, date))))


def trailing_mean(value: str, w: int, keys: Sequence[str], date: str) -> Column:
    """Mean of the last ``w`` values up to the row; null until ``w`` values exist."""
    frame = _ordered(keys, date).rowsBetween(-(w - 1), 0)
    return F.when(F.count(F.col(value)).over(frame) == w, F.avg(value).over(frame))


def moving_average_forecast(df: DataFrame, window: int = 3, horizon: int = 3,
                            keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
                            value: str = "value") -> DataFrame:
    """Trend-extended moving average: ``m_T + h * (m_T - m_{T-1})`` for steps 1..horizon.

    The forecast date of step h is the h-th calendar day after the last date.
    Series with fewer than ``window + 1`` values are absent.
    """
    w = _ordered(keys, date)
    x = positioned(df, keys, date).withColumn("_m", trailing_mean(value, window, keys, date))
    x = x.withColumn("_m1", F.lag("_m", 1).over(w))
    last = x.where((F.col("pos") == F.col("n")) & (F.col("n") >= window + 1))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    out = last.select(*keys, date, "_m", "_m1", F.explode(steps).alias("step"))
    return out.select(*keys, F.col("step").cast("int"), F.date_add(F.col(date), F.col("step")).alias("date"),
                      (F.col("_m") + F.col("step") * (F.col("_m") - F.col("_m1"))).alias("forecast"))


def holdout_forecasts(df: DataFrame, holdout: int | Sequence[int], window: int = 3, keys: Sequence[str] = SERIES_KEYS,
                      date: str = "obs_date", value: str = "value") -> DataFrame:
    """Test rows (the last ``holdout`` values) with the moving-average forecast beside the actual.

    The model sees only the training part: ``m`` is the mean of the last
    ``window`` training values and ``m1`` the same one row earlier.  Series
    with fewer than ``holdout + window + 1`` values are absent.  Several
    lengths share one pass over the series and are told apart by a column
    ``holdout``; only the last rows of a series are repeated for them.
    """
    several = not isinstance(holdout, int)
    lengths = list(holdout) if several else [holdout]
    x = positioned(df, keys, date).withColumn("_m", trailing_mean(value, window, keys, date))
    x = x.where(F.col("pos") >= F.col("n") - max(lengths) - 1)
    x = x.withColumn("holdout", F.explode(F.array(*[F.lit(n) for n in lengths])))
    whole = Window.partitionBy(*keys, "holdout")
    cut = F.col("n") - F.col("holdout")
    x = (x.withColumn("_mT", F.max(F.when(F.col("pos") == cut, F.col("_m"))).over(whole))
          .withColumn("_mT1", F.max(F.when(F.col("pos") == cut - 1, F.col("_m"))).over(whole)))
    test = x.where((F.col("pos") > cut) & (F.col("n") >= F.col("holdout") + window + 1))
    step = (F.col("pos") - cut).cast("int")
    return test.select(*keys, *["holdout"] * several, date, step.alias("step"), F.col(value).alias("actual"),
                       (F.col("_mT") + step * (F.col("_mT") - F.col("_mT1"))).alias("forecast"), cut.cast("long").alias("n_train"))


def rmse(side_by_side: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Root mean squared error of ``forecast`` against ``actual`` per series."""
    err = F.pow(F.col("forecast") - F.col("actual"), 2)
    return side_by_side.groupBy(*keys).agg(F.first("n_train").alias("n_train"),
                                           F.sqrt(F.avg(err)).alias("rmse"))


def decompose(df: DataFrame, period: int = 7, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
              value: str = "value") -> DataFrame:
    """Additive decomposition: centred moving-average trend, zero-sum phase means, residual.

    Phases are positions modulo ``period``.  The phase windows are partitioned
    by (keys, phase), which the keys' partitioning already satisfies: no second
    exchange.  Series with fewer than ``2 * period`` values are absent.
    """
    w = _ordered(keys, date)
    x = positioned(df, keys, date).where(F.col("n") >= 2 * period)
    half = period // 2
    frame = w.rowsBetween(-half, half)
    full = F.count(F.col(value)).over(frame) == (period if period % 2 else period + 1)
    if period % 2:
        trend = F.when(full, F.avg(value).over(frame))
    else:
        ends = F.lag(value, half).over(w) + F.lead(value, half).over(w)
        trend = F.when(full, (F.sum(value).over(frame) - 0.5 * ends) / period)
    x = x.withColumn("trend", trend).withColumn("_phase", (F.col("pos") - 1) % period)
    by_phase = Window.partitionBy(*keys, "_phase")
    x = (x.withColumn("_pm", F.avg(F.col(value) - F.col("trend")).over(by_phase))
          .withColumn("_pn", F.count(F.lit(1)).over(by_phase)))
    grand = F.sum(F.col("_pm") / F.col("_pn")).over(Window.partitionBy(*keys)) / period
    x = x.withColumn("season", F.col("_pm") - grand)
    return x.select(*keys, date, "trend", "season",
                    (F.col(value) - F.col("trend") - F.col("season")).alias("residual"))


def autocovariances(df: DataFrame, max_lag: int = 10, keys: Sequence[str] = SERIES_KEYS,
                    date: str = "obs_date", value: str = "value", diff: bool = False) -> DataFrame:
    """Per series: ``n`` and ``acf`` (array of c_k / c_0 for k = 0..max_lag, divisor n).

    With ``diff`` the first differences are used.  Series with ``n <= max_lag``
    or zero variance are absent.  One window pass for the lags, then a
    grouped sum that reuses the window's partitioning.
    """
    w = _ordered(keys, date)
    x = df.select(*keys, date, F.col(value).alias("_x"))
    if diff:
        x = x.withColumn("_x", F.col("_x") - F.lag("_x", 1).over(w)).where(F.col("_x").isNotNull())
    x = x.withColumn("_d", F.col("_x") - F.avg("_x").over(Window.partitionBy(*keys)))
    for k in range(1, max_lag + 1):
        x = x.withColumn(f"_l{k}", F.lag("_d", k).over(w))
    sums = [F.sum(F.col("_d") * F.col("_d")).alias("_c0")] + [
        F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_c{k}") for k in range(1, max_lag + 1)]
    c = x.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_x").alias("_low"), F.max("_x").alias("_high"), *sums)
    # A flat series is told by its values: rounding can leave its variance just above zero.
    c = c.where((F.col("n") > max_lag) & (F.col("_low") < F.col("_high")))
    acf = F.array(*[F.coalesce(F.col(f"_c{k}"), F.lit(0.0)) / F.col("_c0") for k in range(max_lag + 1)])
    return c.select(*keys, "n", acf.alias("acf"))


def acf(df: DataFrame, max_lag: int = 10, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
        value: str = "value", diff: bool = False) -> DataFrame:
    """Autocorrelation at lags 0..max_lag with Bartlett 95 % bands (0 at lag 0)."""
    c = autocovariances(df, max_lag, keys, date, value, diff)
    sq = F.transform("acf", lambda a: a * a)
    band = F.transform(F.sequence(F.lit(0), F.lit(max_lag)), lambda k: F.when(
        k == 0, F.lit(0.0)).otherwise(
        F.lit(Z95) * F.sqrt((1 + 2 * F.aggregate(F.slice(sq, 2, F.greatest(k - 1, F.lit(0))), F.lit(0.0),
                                                 lambda s, v: s + v)) / F.col("n"))))
    out = c.select(*keys, F.posexplode(F.arrays_zip(F.col("acf").alias("acf"), band.alias("band"))).alias("lag", "_z"))
    return out.select(*keys, F.col("lag").cast("int"), F.col("_z.acf").alias("acf"), F.col("_z.band").alias("band"))


def seasonal_forecast(df: DataFrame, horizon: int = 3, min_values: int = 30, keys: Sequence[str] = SERIES_KEYS,
                      date: str = "obs_date", value: str = "value") -> DataFrame:
    """Forecasts of ``w[t] = a * w[t-5] + b * w[t-10]``, where w is the series differenced at lags 1 and 5.

    The fit is a least-squares regression on two variables, so five grouped
    sums hold all it needs.  ``unique`` tells whether it has one solution;
    where it has many (flat or strictly periodic series) the smallest is
    taken.  Series with fewer than ``min_values`` values are absent.
    """
    w = _ordered(keys, date)
    x = df.select(*keys, date, F.col(value).alias("_x"))
    past = {k: F.lag("_x", k).over(w) for k in (1, 5, 6)}
    change = F.col("_x") - past[1] - past[5] + past[6]
    noise = 1e-13 * (F.abs("_x") + F.abs(past[1]) + F.abs(past[5]) + F.abs(past[6]))   # what rounding leaves of a zero
    x = x.withColumn("_w", F.when(F.abs(change) <= noise, F.lit(0.0)).otherwise(change))
    x = x.withColumn("_w5", F.lag("_w", 5).over(w)).withColumn("_w10", F.lag("_w", 10).over(w))
    both = F.col("_w10").isNotNull()
    last = lambda c, n: F.transform(F.slice(F.sort_array(F.collect_list(F.struct(date, c)), asc=False), 1, n), lambda s: s[c])
    sums = {"s11": ("_w5", "_w5"), "s12": ("_w5", "_w10"), "s22": ("_w10", "_w10"), "y1": ("_w5", "_w"), "y2": ("_w10", "_w")}
    fit = x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), last("_x", 6).alias("_xs"), last("_w", 10).alias("_ws"),
        *[F.sum(F.when(both, F.col(p) * F.col(q))).alias(name) for name, (p, q) in sums.items()]).where(F.col("_n") >= min_values)
    det, size = F.expr("s11 * s22 - s12 * s12"), F.expr("s11 + s22")
    fit = fit.withColumn("unique", det > F.expr("1e-10 * s11 * s22"))
    solve = lambda exact, y: F.when(F.col("unique"), F.expr(exact) / det).when(size > 0, F.col(y) / size).otherwise(F.lit(0.0))
    fit = fit.withColumn("a", solve("y1 * s22 - y2 * s12", "y1")).withColumn("b", solve("y2 * s11 - y1 * s12", "y2"))

    # Newest values first: each step puts the next change and the next value in front.
    def step(state: Column, _: Column) -> Column:
        xs, ws = state["xs"], state["ws"]
        change = F.col("a") * F.get(ws, F.lit(4)) + F.col("b") * F.get(ws, F.lit(9))
        return F.struct(F.concat(F.array(F.get(xs, F.lit(0)) + F.get(xs, F.lit(4)) - F.get(xs, F.lit(5)) + change), xs).alias("xs"),
                        F.concat(F.array(change), ws).alias("ws"))

    ahead = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.struct(F.col("_xs").alias("xs"), F.col("_ws").alias("ws")), step)
    return (fit.select(*keys, "a", "b", "unique", F.posexplode(F.reverse(F.slice(ahead["xs"], 1, horizon))).alias("step", "forecast"))
            .select(*keys, (F.col("step") + 1).cast("int").alias("step"), "a", "b", "unique", "forecast"))


def best_forecast(df: DataFrame, holdout: int = 3, window: int = 3, min_values: int = 30, keys: Sequence[str] = SERIES_KEYS,
                  date: str = "obs_date", value: str = "value") -> DataFrame:
    """Forecasts by the better of the moving average and the seasonal regression, with both holdout errors.

    ``rmse_seasonal`` is null where the seasonal fit is impossible or not
    unique; the average wins then and in ties.  Series with fewer than
    ``holdout + window + 1`` values are absent.
    """
    keys = list(keys)
    x = positioned(df, keys, date).where(F.col("n") >= holdout + window + 1)
    train, test = x.where(F.col("pos") <= F.col("n") - holdout), x.where(F.col("pos") > F.col("n") - holdout)
    actual = test.select(*keys, (F.col("pos") - F.col("n") + holdout).cast("int").alias("step"), F.col(value).alias("_actual"))
    averaged = moving_average_forecast(train, window, holdout, keys, date, value).select(*keys, "step", F.col("forecast").alias("_average"))
    seasonal = (seasonal_forecast(train, holdout, min_values, keys, date, value).where("unique")
                .select(*keys, "step", F.col("forecast").alias("_seasonal")))
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("_actual"), F.lit(2))))
    scores = (actual.join(averaged, [*keys, "step"]).join(seasonal, [*keys, "step"], "left").groupBy(*keys)
              .agg(error("_average").alias("rmse_average"), error("_seasonal").alias("rmse_seasonal")))
    better = F.coalesce(F.col("rmse_seasonal") < F.col("rmse_average"), F.lit(False))
    return (moving_average_forecast(x, window, holdout, keys, date, value).select(*keys, "step", F.col("forecast").alias("_average"))
            .join(seasonal_forecast(x, holdout, min_values, keys, date, value)
                  .select(*keys, "step", F.col("forecast").alias("_seasonal")), [*keys, "step"], "left")
            .join(scores, keys)
            .select(*keys, "step", F.when(better, "seasonal").otherwise("average").alias("model"),
                    F.when(better, F.col("_seasonal")).otherwise(F.col("_average")).alias("forecast"), "rmse_average", "rmse_seasonal"))


def _durbin_levinson(r) -> list[float]:
    """Partial autocorrelations from autocorrelations (index 0 is lag 0)."""
    r = list(r)
    out, phi = [1.0], []
    for k in range(1, len(r)):
        num = r[k] - sum(phi[j] * r[k - 1 - j] for j in range(len(phi)))
        den = 1.0 - sum(phi[j] * r[j + 1] for j in range(len(phi)))
        a = num / den if den != 0 else float("nan")
        phi = [phi[j] - a * phi[len(phi) - 1 - j] for j in range(len(phi))] + [a]
        out.append(a)
    return out


def durbin_levinson(acfs: Column) -> Column:
    """Arrow-batched UDF applying the Durbin-Levinson recursion to an array column."""
    @pandas_udf("array<double>")
    def run(batch: pd.Series) -> pd.Series:
        return batch.apply(_durbin_levinson)

    return run(acfs)


def pacf(df: DataFrame, max_lag: int = 10, keys: Sequence[str] = SERIES_KEYS, date: str = "obs_date",
         value: str = "value") -> DataFrame:
    """Yule-Walker partial autocorrelation at lags 0..max_lag with 1.96 / sqrt(n) bands.

    The recursion runs on one short array per series (``max_lag + 1`` values),
    in an Arrow-batched UDF.
    """
    c = autocovariances(df, max_lag, keys, date, value)
    out = c.select(*keys, "n", F.posexplode(durbin_levinson(F.col("acf"))).alias("lag", "pacf"))
    return out.select(*keys, F.col("lag").cast("int"), "pacf", (Z95 / F.sqrt(F.col("n"))).alias("band"))
