"""Augmented Dickey-Fuller test of many series, as least squares on one matrix of lag products per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.operators.fitting import differences, lag_products, let, normal_cdf, series_arrays, sweep, total
from pricelake.operators.settle import SERIES_KEYS

# Published response surface of the test with a constant: the p-value is the normal
# distribution at a polynomial in the statistic, one below and one above SPLIT.
LOWEST, SPLIT, HIGHEST = -18.83, -1.61, 2.74
BELOW = (2.1659, 1.4412, 0.038269)
ABOVE = (1.7339, 0.93202, -0.12745, -0.010368)


def p_value(statistic: Column) -> Column:
    """Chance of a statistic this low if the series has a unit root."""
    polynomial = lambda c: sum((F.lit(b) * F.pow(statistic, F.lit(k)) for k, b in enumerate(c[1:], 1)), F.lit(c[0]))
    return (F.when(statistic < LOWEST, 0.0).when(statistic > HIGHEST, 1.0)
            .otherwise(normal_cdf(F.when(statistic <= SPLIT, polynomial(BELOW)).otherwise(polynomial(ABOVE)))))


def _products(y: Column, d: Column, lags: Column) -> Column:
    """Products of: constant, level ``y``, ``lags`` earlier changes ``d``, and the change they explain."""
    ones, now = F.transform(d, lambda _: F.lit(1.0)), F.array(F.lit(0))
    return lag_products(F.size(d) - lags, (ones, now), (y, F.array(F.lit(1))), (d, F.concat(_up_to(lags), now)))


def _up_to(lags: Column) -> Column:
    return F.filter(F.sequence(F.lit(0), lags), lambda k: k > 0)


def _left(matrix: Column) -> Column:
    """Sum of squares that the swept regressors leave."""
    return F.element_at(F.element_at(matrix, -1), -1)


def _best_lags(matrix: Column, most: Column, rows: Column) -> Column:
    """Lag count with the lowest Akaike criterion; each sweep adds the next lag, so all counts share one matrix."""
    def longer(s: Column, k: Column) -> Column:
        return let(sweep(s["m"], k + 1), lambda m: F.struct(m.alias("m"), F.concat(s["aics"], F.array(F.struct(
            F.coalesce(rows * F.log(_left(m) / rows) + 2 * k, F.lit(float("inf"))).alias("aic"), k.alias("lags")))).alias("aics")))

    none = F.array().cast("array<struct<aic:double,lags:int>>")
    start = F.struct(matrix.alias("m"), none.alias("aics"))
    without = F.struct((rows * F.log(_left(matrix) / rows)).alias("aic"), F.lit(0).alias("lags"))
    return F.array_min(F.concat(F.array(without), F.aggregate(_up_to(most), start, longer)["aics"]))["lags"]


def _tested(rows: DataFrame, min_values: int) -> DataFrame:
    """Adds ``lags``, ``n_obs`` and ``statistic`` to rows with a series ``x``; null where a regression has no unique solution."""
    varied = (F.size("x") >= min_values) & F.exists("x", lambda v: v != F.element_at("x", 1))
    rows = rows.withColumn("x", F.when(varied, F.col("x")))
    n = F.size("x")
    most = F.least(F.ceil(12 * F.pow(n / 100, F.lit(0.25))), F.floor(n / 2) - 2).cast("int")
    level = lambda matrix: F.aggregate(F.array(F.lit(0), F.lit(1)), matrix, lambda m, k: sweep(m, k))
    # The test does not depend on the mean; without it the sums lose fewer digits.
    centred = let(total(F.col("x")) / n, lambda mean: F.transform("x", lambda v: v - mean))
    rows = rows.withColumn("_y", centred).withColumn("_d", differences(F.col("x"))).withColumn("_most", most)
    y, d = F.col("_y"), F.col("_d")
    rows = rows.withColumn("_m", _products(y, d, F.col("_most"))).withColumn("_m", level(F.col("_m")))
    rows = rows.withColumn("lags", _best_lags(F.col("_m"), F.col("_most"), F.size(d) - F.col("_most")))
    rows = rows.withColumn("_m", _products(y, d, F.col("lags")))
    rows = rows.withColumn("_m", F.aggregate(_up_to(F.col("lags")), level(F.col("_m")), lambda m, k: sweep(m, k + 1)))
    rows = rows.withColumn("n_obs", F.size(d) - F.col("lags"))
    error = F.sqrt(-F.col("_m")[1][1] * _left(F.col("_m")) / (F.col("n_obs") - 2 - F.col("lags")))
    rows = rows.withColumn("statistic", F.try_divide(F.element_at(F.col("_m")[1], -1), error))
    return rows.withColumn("statistic", F.when(F.abs("statistic") < float("inf"), F.col("statistic")))


def stationarity(df: DataFrame, alpha: float = 0.05, min_values: int = 20, keys: Sequence[str] = SERIES_KEYS,
                 date: str = "obs_date", value: str = "value") -> DataFrame:
    """Augmented Dickey-Fuller test with a constant on the levels and first differences of every series.

    The number of lagged changes minimises Akaike's criterion up to ``12 * (n /
    100) ** 0.25``.  One row per series and ``form`` (``level``,
    ``difference``): ``statistic``, ``p_value``, ``lags``, ``n_obs``,
    ``stationary`` (p-value at most ``alpha``) and ``status``.  A form that is
    flat, exactly periodic or shorter than ``min_values`` has status
    ``failed`` and nulls.
    """
    forms = F.array(F.struct(F.lit("level").alias("form"), F.col("x").alias("x")),
                    F.struct(F.lit("difference").alias("form"), differences(F.col("x")).alias("x")))
    rows = series_arrays(df, keys, date, value).select(*keys, F.explode(forms).alias("_f")).select(*keys, "_f.*")
    tested = _tested(rows, min_values)
    fine = F.col("statistic").isNotNull()
    found = {"statistic": F.col("statistic"), "p_value": p_value(F.col("statistic")), "lags": F.col("lags"), "n_obs": F.col("n_obs"),
             "stationary": p_value(F.col("statistic")) <= alpha}
    return tested.select(*keys, "form", *[F.when(fine, c).alias(name) for name, c in found.items()],
                         F.when(fine, "ok").otherwise("failed").alias("status"))


def stationary_after(series: DataFrame, alpha: float = 0.05, min_values: int = 20, most: int = 2) -> DataFrame:
    """``series`` (with a series ``x`` per row) and ``d``, the differences it takes until the test finds it stationary.

    ``most`` where it never does; 1 where the test fails.
    """
    own = series.columns
    rows = series.withColumn("_own", F.struct(*own)).withColumn("d", F.lit(None).cast("int"))
    for d in range(most):
        tested = _tested(rows, min_values)
        found = F.when(F.col("statistic").isNull(), 1).when(p_value(F.col("statistic")) <= alpha, d)
        rows = tested.select("_own", differences(F.col("x")).alias("x"), F.coalesce("d", found).alias("d"))
    return rows.select("_own.*", F.coalesce("d", F.lit(most)).alias("d"))
