"""Settled-series jobs against their reference SQL at sf0.01."""

import pytest

from pricelake.plans import series_jobs as sj
from tests.compare import assert_same, duck

CASES = [
    (sj.yearly_mean, sj.YEARLY_MEAN_SQL),
    (sj.calendar_yearly_mean, sj.CALENDAR_YEARLY_MEAN_SQL),
    (sj.monthly_mean, sj.MONTHLY_MEAN_SQL),
    (sj.daily_calendar, sj.DAILY_CALENDAR_SQL),
    (sj.forward_fill, sj.FORWARD_FILL_SQL),
    (sj.interpolate_linear, sj.INTERPOLATE_LINEAR_SQL),
    (sj.rolling_mean, sj.ROLLING_MEAN_SQL),
    (sj.difference, sj.DIFFERENCE_SQL),
    (sj.abs_return, sj.ABS_RETURN_SQL),
    (sj.number_rows, sj.NUMBER_ROWS_SQL),
    (sj.latest_quotes, sj.LATEST_QUOTES_SQL),
    (sj.holdout_split, sj.HOLDOUT_SPLIT_SQL),
    (sj.filter_dates, sj.FILTER_DATES_SQL),
    (sj.take_by_position, sj.TAKE_BY_POSITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    n = assert_same(job(spark, sf001), duck(sf001), sql, rtol=1e-7)
    assert n > 0 or job is sj.filter_dates


def test_sort_history_order(spark, sf001):
    assert_same(sj.sort_history(spark, sf001), duck(sf001), sj.SORT_HISTORY_SQL, ordered=True)


@pytest.mark.parametrize("closed_only", [True, False])
def test_filter_dates_inside_the_data(spark, sf001, closed_only):
    import datetime as dt

    from pricelake.plans import series_jobs as sj

    as_of = dt.date(2020, 6, 30)
    got = sj.filter_dates(spark, sf001, as_of=as_of, lookback_days=45, closed_only=closed_only)
    want = sj.filter_dates_sql(as_of, 45, closed_only)
    assert assert_same(got, duck(sf001), want) > 0
