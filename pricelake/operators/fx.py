"""Official exchange rates: cleaning, per-unit rates, cross rates and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators import aggregate, series


def clean_currency(col: str = "currency"):
    """Currency codes as published are sometimes padded or lower case."""
    return F.upper(F.trim(F.col(col)))


def per_unit(rate: str = "rate", lot: str = "lot_size"):
    """Rate of one currency unit; a missing lot size means one unit."""
    return F.try_divide(F.col(rate), F.coalesce(F.col(lot), F.lit(1)).cast("double"))


def latest_rates(fx: DataFrame) -> DataFrame:
    """One rate per (bank_code, currency, rate_date): the row of the latest fetch.

    Rows of one fetch that disagree are resolved deterministically: a present
    rate before a missing one, then the larger rate and lot size.
    """
    order = F.struct("fetched_at", "batch_id", "rate", "lot_size")
    picked = (fx.withColumn("currency", clean_currency())
                .groupBy("bank_code", "currency", "rate_date")
                .agg(F.max_by(F.struct("lot_size", "rate", "base_currency"), order).alias("_r")))
    return picked.select("bank_code", "currency", "rate_date",
                         F.col("_r.base_currency").alias("base_currency"),
                         F.col("_r.lot_size").alias("lot_size"), F.col("_r.rate").alias("rate"),
                         per_unit("_r.rate", "_r.lot_size").alias("per_unit"))


def cross_rates(rates: DataFrame, base: str = "CNY", quote: str = "USD") -> DataFrame:
    """Price of one ``base`` unit in ``quote`` units per bank and date where both are known.

    A conditional aggregate over the two currencies instead of a self-join:
    one exchange on (bank_code, rate_date).
    """
    both = (rates.where(F.col("currency").isin(base, quote) & F.col("per_unit").isNotNull())
                 .groupBy("bank_code", "rate_date")
                 .agg(F.max(F.when(F.col("currency") == base, F.col("per_unit"))).alias("_b"),
                      F.max(F.when(F.col("currency") == quote, F.col("per_unit"))).alias("_q")))
    return (both.where(F.col("_b").isNotNull() & F.col("_q").isNotNull())
                .select("bank_code", "rate_date", F.try_divide("_b", "_q").alias("cross_rate")))


def daily_cross(cross: DataFrame) -> DataFrame:
    """Every day from the first to the last cross date, the last cross carried forward."""
    return series.forward_fill(cross, keys=["bank_code"], date="rate_date", value="cross_rate",
                               out="cross_rate")


def convert(prices: DataFrame, cross: DataFrame, date: str = "obs_date", value: str = "value",
            rate: str = "cross_rate", price_scale: int | None = 3, rate_scale: int | None = 4,
            rate_first_scale: int | None = None) -> DataFrame:
    """Prices times the same day's cross rate; days without a rate are dropped.

    Rounding is half to even: the converted price to ``price_scale`` places
    and the shown rate to ``rate_scale`` places (``None`` leaves a value
    unrounded).  ``rate_first_scale`` rounds the rate before multiplying, as
    some published tables do.  The rate side holds at most one row per
    calendar day, so its size is bounded by the calendar; the join strategy is
    left to adaptive execution (broadcast below the size threshold,
    sort-merge above it).
    """
    joined = prices.join(cross.withColumnRenamed("rate_date", date), date)
    applied = F.col(rate) if rate_first_scale is None else F.bround(F.col(rate), rate_first_scale)
    usd = F.col(value) * applied
    shown = F.col(rate)
    if price_scale is not None:
        usd = F.bround(usd, price_scale)
    if rate_scale is not None:
        shown = F.bround(shown, rate_scale)
    return joined.withColumn("_converted", usd).withColumn("_rate_shown", shown)


def yearly_average_rate(rates: DataFrame) -> DataFrame:
    """Observed and calendar-weighted yearly means of per-unit rates."""
    kept = rates.where(F.col("per_unit").isNotNull())
    return aggregate.yearly_means(kept, keys=["bank_code", "currency"], date="rate_date",
                                  value="per_unit")
