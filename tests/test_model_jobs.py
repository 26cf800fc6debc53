"""Diagnostics and forecasts: worked examples on built series, reference SQL on the tables."""

import datetime as dt
import math

import numpy as np
import pytest

from pricelake.operators import diagnostics


def _series(spark, values, key="s"):
    start = dt.date(2024, 1, 1)
    rows = [("src", key, "close", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source string, series_id string, field string, obs_date date, value double")


def test_moving_average_example(spark):
    out = diagnostics.moving_average_forecast(_series(spark, [10, 12, 14, 13, 18])).orderBy("step").collect()
    assert [r.forecast for r in out] == pytest.approx([17, 19, 21])
    assert out[0].date == dt.date(2024, 1, 6)


def test_rmse_example(spark):
    side = diagnostics.holdout_forecasts(_series(spark, [10, 12, 14, 13, 18, 17, 20, 19]), 3)
    (row,) = diagnostics.rmse(side).collect()
    assert row.rmse == pytest.approx(1.290994, abs=1e-6)
    assert row.n_train == 5


def test_acf_and_pacf_examples(spark):
    rows = diagnostics.acf(_series(spark, [1, 2, 3, 4, 5]), max_lag=2).orderBy("lag").collect()
    assert [r.acf for r in rows] == pytest.approx([1, 0.4, -0.1])
    assert rows[1].band == pytest.approx(1.96 / math.sqrt(5))
    assert rows[2].band == pytest.approx(1.96 * math.sqrt((1 + 2 * 0.16) / 5))
    pac = diagnostics.pacf(_series(spark, [1, 2, 3, 4, 5]), max_lag=2).orderBy("lag").collect()
    assert pac[2].pacf == pytest.approx(-0.309524, abs=1e-6)


def test_short_and_constant_series_are_absent(spark):
    for flat in (3, 0.1):
        assert diagnostics.acf(_series(spark, [flat] * 20), max_lag=2).count() == 0
        assert diagnostics.pacf(_series(spark, [flat] * 20), max_lag=2).count() == 0
    assert diagnostics.acf(_series(spark, [5, 6, 7, 8, 9, 10]), max_lag=2, diff=True).count() == 0
    assert diagnostics.moving_average_forecast(_series(spark, [1, 2, 3])).count() == 0
    assert diagnostics.decompose(_series(spark, list(range(13)))).count() == 0


def test_decompose_phases_sum_to_zero(spark):
    vals = [10 + i * 0.5 + (3 if i % 7 == 2 else 0) for i in range(35)]
    out = diagnostics.decompose(_series(spark, vals)).orderBy("obs_date").collect()
    seasons = [r.season for r in out[:7]]
    assert sum(seasons) == pytest.approx(0, abs=1e-9)
    assert out[0].trend is None and out[3].trend == pytest.approx(np.mean(vals[0:7]))


def test_decompose_with_an_even_period(spark):
    vals = [k + (5 if k % 4 == 1 else 0) for k in range(24)]
    out = diagnostics.decompose(_series(spark, vals), 4).orderBy("obs_date").collect()
    # Half weights at both ends of the window: (v0 / 2 + v1 + v2 + v3 + v4 / 2) / 4.
    assert out[1].trend is None and out[2].trend == pytest.approx((vals[0] / 2 + vals[1] + vals[2] + vals[3] + vals[4] / 2) / 4)


def _seasonal(x, horizon):
    """The same forecast with numpy's least squares."""
    x = list(map(float, x))
    w = [x[t] - x[t - 1] - x[t - 5] + x[t - 6] for t in range(6, len(x))]
    rows = np.array([(w[t - 5], w[t - 10]) for t in range(10, len(w))])
    a, b = np.linalg.lstsq(rows, np.array(w[10:]), rcond=None)[0]
    for _ in range(horizon):
        w.append(a * w[-5] + b * w[-10])
        x.append(x[-1] + x[-5] - x[-6] + w[-1])
    return a, b, x[-horizon:]


def test_seasonal_forecast_matches_plain_least_squares(spark):
    rng = np.random.default_rng(0)
    x = np.cumsum(rng.normal(size=80)) + 5 * np.sin(np.arange(80) * 2 * np.pi / 5)
    a, b, ahead = _seasonal(x, 12)
    out = diagnostics.seasonal_forecast(_series(spark, x), 12).orderBy("step").collect()
    assert [r.step for r in out] == list(range(1, 13)) and all(r.unique for r in out)
    assert (out[0].a, out[0].b) == pytest.approx((a, b)) and [r.forecast for r in out] == pytest.approx(ahead)


def test_flat_and_periodic_series_are_forecast_too(spark):
    for x, ahead in (([0.1] * 30, [0.1] * 3), ([1, 2, 3, 4, 5] * 7, [1, 2, 3]), ([0.1 * k for k in range(40)], [4.0, 4.1, 4.2])):
        out = diagnostics.seasonal_forecast(_series(spark, x)).orderBy("step").collect()
        assert [r.forecast for r in out] == pytest.approx(ahead) and not out[0].unique
    assert diagnostics.seasonal_forecast(_series(spark, range(29))).count() == 0


def test_the_better_model_forecasts(spark):
    rng = np.random.default_rng(1)
    season = np.tile([10.0, 20, 5, 30, 1], 12) + rng.normal(size=60) * 0.1
    rows = diagnostics.best_forecast(_series(spark, season)).orderBy("step").collect()
    assert [r.model for r in rows] == ["seasonal"] * 3 and [r.forecast for r in rows] == pytest.approx(_seasonal(season, 3)[2])
    errors = np.array(_seasonal(season[:-3], 3)[2]) - season[-3:]
    assert rows[0].rmse_seasonal == pytest.approx(np.sqrt((errors ** 2).mean())) and rows[0].rmse_average > rows[0].rmse_seasonal
    for values in ([4] * 50, [1, 2, 4, 3, 5, 6, 8]):
        rows = diagnostics.best_forecast(_series(spark, values)).collect()
        assert [(r.model, r.rmse_seasonal) for r in rows] == [("average", None)] * 3
    assert diagnostics.best_forecast(_series(spark, range(6))).count() == 0
