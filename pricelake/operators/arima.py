"""ARIMA(1,1,1) by exact maximum likelihood, over one array per series."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pricelake.operators.fitting import differences, series_arrays
from pricelake.operators.settle import SERIES_KEYS

Z95 = 1.959964
EDGE = 0.9995   # largest size of phi and theta
TOGETHER = 64


def lowest(cost: Callable[[np.ndarray], dict[str, np.ndarray]], shape: tuple[int, ...], points: int, rounds: int) -> dict[str, np.ndarray]:
    """What ``cost`` gives at the number between -EDGE and EDGE with the smallest ``cost``, for each place of ``shape``.

    ``cost`` takes numbers ``at`` along a last axis.  A grid of ``points``
    numbers is searched first; each round then looks at four numbers around
    the best one, a third as far apart.
    """
    def best(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        least = found["cost"].min(axis=-1, keepdims=True)
        at = np.where(found["cost"] == least, found["at"], np.inf).argmin(axis=-1)[..., None]
        return {name: np.take_along_axis(v, at, -1) for name, v in found.items()}

    step = 2 * EDGE / (points - 1)
    found = best(cost(np.broadcast_to(-EDGE + np.arange(points) * step, (*shape, points))))
    for k in range(rounds):
        near = cost(np.clip(found["at"] + np.array([-2.0, -1.0, 1.0, 2.0]) * (step / 3 ** (k + 1)), -EDGE, EDGE))
        found = best({name: np.concatenate([v, near[name]], axis=-1) for name, v in found.items()})
    return {name: v[..., 0] for name, v in found.items()}


def _filtered(w: np.ndarray, sizes: np.ndarray, theta: np.ndarray) -> dict[str, np.ndarray]:
    """Sums over u, the changes freed of their moving average, that hold the likelihood of every phi.

    With u[t] = w[t] - theta * u[t-1], the errors that follow from a zero start
    are u[t] - phi * u[t-1].  The unknown start adds a multiple of b[t] =
    (-theta) ** (t - 1) to them.  Longer series come first in ``w``, so those
    that still have a change at t are its first rows.
    """
    u, before, uu, uv, vv, ub, vb, bb = np.zeros((8, *theta.shape))
    b = np.ones(theta.shape)
    for t, left in enumerate(np.searchsorted(-sizes, -np.arange(w.shape[1]))):
        old, start = u[:left].copy(), b[:left]
        new = w[:left, t, None] - theta[:left] * old
        for total, a, c in ((uu, new, new), (uv, new, old), (vv, old, old), (ub, new, start), (vb, old, start), (bb, start, start)):
            total[:left] += a * c
        u[:left], before[:left] = new, old
        b[:left] *= -theta[:left]
    return {"u": u, "before": before, "b": b, "uu": uu, "uv": uv, "vv": vv, "ub": ub, "vb": vb, "bb": bb}


def _likelihood(s: dict[str, np.ndarray], n: np.ndarray, theta: np.ndarray, phi: np.ndarray) -> dict[str, np.ndarray]:
    """Minus twice the log likelihood without constants (``cost``), for the best error variance (``variance``).

    ``start`` is the expected part of the first change that the unseen past explains.
    """
    spread = (phi + theta) * (phi + theta) / (1 - phi * phi)   # variance of the start in units of the error's
    crossed = s["ub"] - phi * s["vb"]
    seen = s["bb"] * spread + 1
    variance = (s["uu"] - 2 * phi * s["uv"] + phi * phi * s["vv"] - crossed * crossed * spread / seen) / n
    cost = np.where(variance > 0, n * np.log(variance) + np.log(seen), np.inf)
    return {"cost": np.where(np.isnan(cost), np.inf, cost), "at": phi, "variance": variance, "start": crossed * spread / seen}


def _fits(series: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Fits of several series, the longest first."""
    sizes = np.array([len(x) for x in series])
    w = np.zeros((len(series), sizes[0]))
    for row, x in zip(w, series):
        row[:len(x)] = x

    def best_phi(theta: np.ndarray) -> dict[str, np.ndarray]:
        s = _filtered(w, sizes, theta)
        sums = {name: v[..., None] for name, v in s.items()}
        f = lowest(lambda phi: _likelihood(sums, sizes[:, None, None], theta[..., None], phi), theta.shape, 21, 7)
        return {"cost": f["cost"], "at": theta, "phi": f["at"], "variance": f["variance"],
                "error": s["u"] - f["at"] * s["before"] + s["b"] / theta * f["start"]}

    # An even number of points keeps theta away from zero, which the last term divides by.
    with np.errstate(all="ignore"):
        return lowest(best_phi, (len(series),), 20, 7)


def fit(w: Column) -> Column:
    """The best theta (``at``) with its phi, error variance and last expected error; nulls where ``w`` is null.

    Series are fitted ``TOGETHER`` at a time, since numpy steps through many as fast as through one.
    """
    @pandas_udf("cost double, at double, phi double, variance double, error double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame(np.nan, index=range(len(batch)), columns=["cost", "at", "phi", "variance", "error"])
            order = sorted((k for k, x in enumerate(batch) if x is not None and len(x)), key=lambda k: -len(batch.iloc[k]))
            for first in range(0, len(order), TOGETHER):
                some = order[first:first + TOGETHER]
                found = _fits([batch.iloc[k] for k in some])
                out.iloc[some] = np.column_stack([found[c] for c in out.columns])
            yield out

    return run(w)


def arima_forecast(df: DataFrame, horizon: int = 3, min_values: int = 20, keys: Sequence[str] = SERIES_KEYS,
                   date: str = "obs_date", value: str = "value") -> DataFrame:
    """ARIMA(1,1,1) forecasts with 95 % intervals for steps 1 to ``horizon``.

    Changes from value to value follow ARMA(1,1) with zero mean; phi and theta
    maximise the exact likelihood.  Series that are flat or have fewer than
    ``min_values`` values give one row with step 0 and status ``failed``.
    """
    series = series_arrays(df, keys, date, value).withColumn("_w", differences(F.col("x")))
    usable = (F.size("x") >= min_values) & F.exists("_w", lambda w: w != 0)
    fitted = series.withColumn("_f", fit(F.when(usable, F.col("_w"))))
    phi, theta, last = F.col("_f.phi"), F.col("_f.at"), F.element_at("x", -1)
    first = phi * F.element_at("_w", -1) + theta * F.col("_f.error")

    def ahead(state: Column, step: Column) -> Column:
        # weight: what an error adds to the level of this step; share: phi ** (step - 1)
        return F.struct((state["level"] + first * state["share"]).alias("level"), (state["share"] * phi).alias("share"),
                        (state["weight"] + state["share"] * (phi + theta)).alias("weight"),
                        (state["spread"] + state["weight"] * state["weight"]).alias("spread"),
                        F.concat(state["rows"], F.array(F.struct(
                            step.alias("step"), (state["level"] + first * state["share"]).alias("forecast"),
                            F.sqrt(F.col("_f.variance") * (state["spread"] + state["weight"] * state["weight"])).alias("error")))).alias("rows"))

    none = F.array().cast("array<struct<step:int,forecast:double,error:double>>")
    start = F.struct(last.alias("level"), F.lit(1.0).alias("share"), F.lit(1.0).alias("weight"), F.lit(0.0).alias("spread"), none.alias("rows"))
    failed = F.array(F.struct(F.lit(0).alias("step"), F.lit(None).cast("double").alias("forecast"), F.lit(None).cast("double").alias("error")))
    steps = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, ahead)["rows"]
    fine = F.col("_f.cost") < float("inf")
    out = fitted.select(*keys, F.explode_outer(F.when(fine, steps).otherwise(failed)).alias("_r"))
    off = Z95 * F.col("_r.error")
    return out.select(*keys, "_r.step", "_r.forecast", (F.col("_r.forecast") - off).alias("lower"), (F.col("_r.forecast") + off).alias("upper"),
                      F.when(F.col("_r.step") > 0, "ok").otherwise("failed").alias("status"))
