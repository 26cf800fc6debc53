"""Merge, rate and alignment jobs against their reference SQL at sf0.01."""

import pytest


def test_convert_rounding_options(spark):
    import datetime as dt

    from pricelake.operators import fx

    day = dt.date(2024, 3, 5)
    prices = spark.createDataFrame([("cu", day, 100.0)], "series_id string, obs_date date, value double")
    cross = spark.createDataFrame([(day, 0.138765)], "rate_date date, cross_rate double")
    default = fx.convert(prices, cross).first()
    assert default["_converted"] == 13.876 and default["_rate_shown"] == 0.1388
    first = fx.convert(prices, cross, rate_first_scale=3).first()
    assert first["_converted"] == 13.9
    raw = fx.convert(prices, cross, price_scale=None, rate_scale=None).first()
    assert raw["_converted"] == 100.0 * 0.138765
    missing = spark.createDataFrame([(day.replace(day=6), 0.14)], "rate_date date, cross_rate double")
    assert fx.convert(prices, missing).count() == 0
