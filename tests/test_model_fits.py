"""Fitted models against plain numpy versions, on series made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest

from pricelake.operators import arima, summaries
from pricelake.operators import stationarity as st


def series(spark, named):
    start = dt.date(2020, 1, 1)
    rows = [("src", key, "close", start + dt.timedelta(days=k), float(v)) for key, values in named.items() for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "source string, series_id string, field string, obs_date date, value double").repartition(4)


def arma(rng, n, phi, theta):
    e, w = rng.normal(size=n + 1), [0.0]
    for t in range(1, n + 1):
        w.append(phi * w[-1] + e[t] + theta * e[t - 1])
    return np.array(w[1:])


def exact_cost(w, phi, theta):
    """Minus twice the log likelihood, from the full covariance matrix, and the forecast parts it gives."""
    n = len(w)
    lag0 = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    lag1 = (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    gamma = np.array([lag0] + [lag1 * phi ** k for k in range(n + 2)])
    cov = gamma[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    solved = np.linalg.solve(cov, w)
    variance = w @ solved / n
    ahead = [gamma[h + np.arange(n, 0, -1) - 1] @ solved for h in range(1, 4)]
    return n * np.log(variance) + np.linalg.slogdet(cov)[1], variance, ahead


@pytest.fixture(scope="module")
def named():
    rng = np.random.default_rng(3)
    made = {f"arma{k}": 1000 + np.cumsum(arma(rng, n, phi, theta))
            for k, (n, phi, theta) in enumerate([(80, 0.6, 0.3), (150, -0.5, 0.2), (60, 0.2, -0.7), (200, 0.9, 0.5)])}
    return made | {"flat": [5.0] * 40, "short": [1.0, 2, 4] * 6, "line": range(30)}


def test_arima_has_the_highest_exact_likelihood(spark, named):
    found = {}
    for r in arima.arima_forecast(series(spark, named)).collect():
        found.setdefault(r.series_id, []).append(r)
    for key in ("flat", "short"):
        (row,) = found[key]
        assert (row.step, row.forecast, row.lower, row.upper, row.status) == (0, None, None, None, "failed")
    assert {r.status for r in found["line"]} == {"ok"}
    for key in (k for k in named if k.startswith("arma")):
        x = np.asarray(named[key], float)
        w = np.diff(x)
        grid = [(exact_cost(w, p, t)[0], p, t) for p in np.linspace(-0.98, 0.98, 41) for t in np.linspace(-0.98, 0.98, 41)]
        cost, phi, theta = min(grid)
        for width in (0.03, 0.01, 3e-3, 1e-3, 3e-4, 1e-4, 3e-5, 1e-5):
            near = [(exact_cost(w, p, t)[0], p, t) for p in phi + width * np.arange(-2, 3) for t in theta + width * np.arange(-2, 3)
                    if abs(p) < 1 and abs(t) < 1]
            cost, phi, theta = min(near)
        _, variance, ahead = exact_cost(w, phi, theta)
        rows = sorted(found[key], key=lambda r: r.step)
        assert [r.forecast for r in rows] == pytest.approx(x[-1] + np.cumsum(ahead), rel=1e-6)
        weights = 1 + np.concatenate([[0], np.cumsum((phi + theta) * phi ** np.arange(2))])
        error = np.sqrt(variance * np.cumsum(weights ** 2))
        assert [(r.upper - r.lower) / 2 for r in rows] == pytest.approx(1.959964 * error, rel=2e-3)


def plain_test(x):
    """The statistic by numpy's least squares, with the lag count of the lowest AIC on a common sample."""
    d, n = np.diff(x), len(x)
    most = min(int(np.ceil(12 * (n / 100) ** 0.25)), n // 2 - 2)

    def fit(lags, drop):
        y = d[drop:]
        columns = np.stack([np.ones(len(y)), x[drop:-1]] + [d[drop - k:-k] for k in range(1, lags + 1)], 1)
        beta, *_ = np.linalg.lstsq(columns, y, rcond=None)
        left = ((y - columns @ beta) ** 2).sum()
        inverse = np.linalg.inv(columns.T @ columns)
        return len(y) * np.log(left / len(y)) + 2 * lags, beta[1] / np.sqrt(inverse[1, 1] * left / (len(y) - lags - 2))

    lags = min(range(most + 1), key=lambda k: fit(k, most)[0])
    return fit(lags, lags)[1], lags


def test_stationarity_equals_plain_least_squares(spark, named):
    rng = np.random.default_rng(8)
    more = {"noise": rng.normal(size=120) + 50, "walk": 5000 + np.cumsum(rng.normal(size=300))}
    found = {(r.series_id, r.form): r for r in st.stationarity(series(spark, named | more)).collect()}
    for key, values in (named | more).items():
        for form, x in (("level", np.asarray(values, float)), ("difference", np.diff(values))):
            r = found[key, form]
            if key in ("flat", "short") or (key, form) == ("line", "difference"):
                assert (r.status, r.statistic, r.p_value, r.stationary) == ("failed", None, None, None)
            elif key != "line":
                assert (r.statistic, r.lags) == (pytest.approx(plain_test(x)[0], rel=1e-6), plain_test(x)[1])
                assert r.stationary == (r.p_value <= 0.05)
    assert found["noise", "level"].stationary and not found["walk", "level"].stationary and found["walk", "difference"].stationary


def test_p_values_at_the_published_critical_values(spark):
    rows = spark.createDataFrame([(-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.10), (-1.57, 0.50), (-0.44, 0.90), (0.60, 0.99)], "s double, p double")
    for r in rows.select("p", st.p_value(rows.s).alias("found")).collect():
        assert r.found == pytest.approx(r.p, abs=0.006)


def regression_scores(w, long, value_lags, candidates):
    """AIC of each candidate by numpy's least squares on lagged values and on the errors of a long autoregression."""
    w = np.asarray(w) / np.sqrt(np.mean(np.square(w)))
    lag = lambda x, k, first: x[first - k:len(x) - k]
    a = np.linalg.lstsq(np.stack([lag(w, k, long) for k in range(1, long + 1)], 1), w[long:], rcond=None)[0]
    e = w[long:] - sum(c * lag(w, k + 1, long) for k, c in enumerate(a))
    y, scores = w[long + 3:], {}
    for p, q, s in candidates:
        columns = [lag(w, k, long + 3) for k in value_lags[:p] + value_lags[3:3 + s]] + [lag(e, k, 3) for k in range(1, q + 1)]
        left = y - np.stack(columns, 1) @ np.linalg.lstsq(np.stack(columns, 1), y, rcond=None)[0] if columns else y
        scores[p, q, s] = len(y) * np.log((left ** 2).mean()) + 2 * (len(columns) + 1)
    return scores


def clustered(seed, n=1200):
    """Prices whose absolute returns vary around 30 % with a known variance, and that variance on the last days."""
    rng, variance, e, price, known = np.random.default_rng(seed), 4.0, 0.0, [100.0], []
    for _ in range(n):
        variance = 0.2 + 0.25 * e * e + 0.7 * variance
        e = variance ** 0.5 * rng.normal()
        known.append(variance)
        price.append(price[-1] * (1 + (-1 if price[-1] > 100 else 1) * (30 + e) / 100))
    return price, known[-7:]


def test_summaries(spark, named):
    rows = {}
    for r in summaries.model_summary(series(spark, named)).collect():
        rows.setdefault((r.series_id, r.model), {})[r.term] = r
    w = np.diff(named["arma3"])
    fit = rows["arma3", "arima"]
    phi, theta = fit["phi"].estimate, fit["theta"].estimate
    assert (phi, theta) == (pytest.approx(0.9, abs=0.1), pytest.approx(0.5, abs=0.15))
    cost = exact_cost(w, phi, theta)[0] + len(w) * (1 + np.log(2 * np.pi))
    assert (fit["phi"].log_likelihood, fit["phi"].aic, fit["phi"].bic) == pytest.approx((-cost / 2, cost + 6, cost + 3 * np.log(len(w))))
    information = np.array([[1 / (1 - phi ** 2), 1 / (1 + phi * theta)], [1 / (1 + phi * theta), 1 / (1 - theta ** 2)]]) * len(w)
    assert [fit["phi"].std_error, fit["theta"].std_error] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(information))))
    s = w[5:] - w[:-5]
    columns, y = np.stack([s[5:-5], s[:-10]], 1), s[10:]
    beta, left = np.linalg.lstsq(columns, y, rcond=None)[:2]
    error = np.sqrt(np.diag(np.linalg.inv(columns.T @ columns)) * left / (len(y) - 2))
    fit = rows["arma3", "seasonal"]
    assert [fit["lag 5"].estimate, fit["lag 10"].estimate] == pytest.approx(beta)
    assert [fit["lag 5"].std_error, fit["lag 10"].std_error] == pytest.approx(error)
    z = abs(beta / error)
    assert [fit["lag 5"].p_value, fit["lag 10"].p_value] == pytest.approx([math.erfc(v / 2 ** 0.5) for v in z], abs=1e-6)
    assert fit["lag 5"].n_obs == len(y)
    for key in ("flat", "short"):
        for model in ("arima", "seasonal"):
            assert [(r.term, r.estimate, r.aic, r.status) for r in rows[key, model].values()] == [(None, None, None, "failed")]


def test_arima_fits_do_not_depend_on_the_series_fitted_beside_them():
    draw = np.random.default_rng(5)
    series = [draw.normal(size=n) for n in (60, 41, 41, 19)]
    together = arima._fits(series)
    for k, w in enumerate(series):
        alone = arima._fits([w])
        assert {name: v[k] for name, v in together.items()} == pytest.approx({name: v[0] for name, v in alone.items()})
