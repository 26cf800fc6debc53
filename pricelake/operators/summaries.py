"""Coefficients, standard errors and information criteria of the fitted models, one row per coefficient."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.operators import arima
from pricelake.operators.fitting import differences, lag_products, let, normal_cdf, series_arrays, sweep
from pricelake.operators.settle import SERIES_KEYS


def _term(name: str, estimate: Column, error: Column) -> Column:
    return F.struct(F.lit(name).alias("term"), estimate.alias("estimate"), error.alias("std_error"))


def _arima_terms(fit: Column, n: Column) -> Column:
    """Errors from the inverted information matrix of an ARMA(1,1) process; null where phi and theta cancel out."""
    phi, theta = fit["phi"], fit["at"]
    own, other, both = 1 / (1 - phi * phi), 1 / (1 - theta * theta), 1 / (1 + phi * theta)
    det = own * other - both * both
    error = lambda part: F.when(det > 1e-9, F.sqrt(F.try_divide(part, det * n)))
    return F.array(_term("phi", phi, error(other)), _term("theta", theta, error(own)))


def model_summary(df: DataFrame, min_arima: int = 20, min_seasonal: int = 30, keys: Sequence[str] = SERIES_KEYS,
                  date: str = "obs_date", value: str = "value") -> DataFrame:
    """Summary of the ARIMA(1,1,1) fit (``arima``) and the seasonal regression (``seasonal``) of every series.

    ``p_value`` tests that a coefficient is zero.  ``log_likelihood``, ``aic``
    and ``bic`` belong to the model and count the error variance as a
    parameter.  A model that cannot be fitted to a series gives one row with
    nulls and status ``failed``.
    """
    rows = series_arrays(df, keys, date, value).withColumn("_w", differences(F.col("x")))
    rows = rows.withColumn("_changed", F.exists("_w", lambda w: w != 0)).withColumn("_s", differences(F.col("_w"), 5))
    rows = rows.withColumn("_f", arima.fit(F.when((F.size("x") >= min_arima) & F.col("_changed"), F.col("_w"))))
    # Least squares of each change on those 5 and 10 places before.
    rows = rows.withColumn("_s", F.when((F.size("x") >= min_seasonal) & F.col("_changed"), F.col("_s")))
    n, days = F.size("_w"), F.size("_s") - 10
    rows = rows.withColumn("_m", lag_products(days, (F.col("_s"), F.array(F.lit(5), F.lit(10), F.lit(0)))))
    rows = rows.withColumn("_m", F.aggregate(F.array(F.lit(0), F.lit(1)), F.col("_m"), lambda m, k: sweep(m, k)))
    left = F.col("_m")[2][2]
    error = lambda k: F.sqrt(-F.col("_m")[k][k] * left / (days - 2))
    model = lambda name, terms, cost, size: F.struct(F.lit(name).alias("model"), terms.alias("terms"), cost.alias("cost"), size.alias("n_obs"))
    models = F.array(
        model("arima", _arima_terms(F.col("_f"), n), F.col("_f.cost"), n),
        model("seasonal", F.array(_term("lag 5", F.col("_m")[0][2], error(0)), _term("lag 10", F.col("_m")[1][2], error(1))),
              days * F.log(left / days), days))
    out = rows.select(*keys, F.explode_outer(models).alias("_o"))
    fine = F.coalesce(F.abs("_o.cost") < float("inf"), F.lit(False))
    none = F.array(_term("", F.lit(None).cast("double"), F.lit(None).cast("double")))
    out = out.select(*keys, "_o.model", F.when(fine, F.col("_o.cost")).alias("_cost"), F.when(fine, F.col("_o.n_obs")).alias("n_obs"),
                     F.explode_outer(F.when(fine, F.col("_o.terms")).otherwise(none)).alias("_t"))
    cost = F.col("_cost") + F.col("n_obs") * (1 + math.log(2 * math.pi))
    z = F.try_divide(F.col("_t.estimate"), F.col("_t.std_error"))
    return out.select(*keys, "model", F.nullif("_t.term", F.lit("")).alias("term"), "_t.estimate", "_t.std_error",
                      let(z, lambda v: 2 * normal_cdf(-F.abs(v))).alias("p_value"), (-cost / 2).alias("log_likelihood"),
                      (cost + 6).alias("aic"), (cost + 3 * F.log("n_obs")).alias("bic"), "n_obs",
                      F.when(F.col("n_obs").isNull(), "failed").otherwise("ok").alias("status"))
