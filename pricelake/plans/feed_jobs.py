"""Jobs that read stored feed payloads into typed observations, one job per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelake.sources import feeds
from pricelake.tables import read_table


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_payloads")


def feed_fx_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.fx_table(_payloads(spark, data_dir))


def feed_fx_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.fx_xml(_payloads(spark, data_dir), read_table(spark, data_dir, "code_map"))


def feed_bank_metals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.bank_metals(_payloads(spark, data_dir))


def feed_fix_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.fix_grid(_payloads(spark, data_dir))


def feed_fix_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.fix_json(_payloads(spark, data_dir))


def feed_spot_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.spot_snapshot(_payloads(spark, data_dir))


def feed_spot_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.spot_range(_payloads(spark, data_dir))


def feed_spot_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.spot_chart(_payloads(spark, data_dir))


def feed_cash_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.cash_settlement(_payloads(spark, data_dir))


def feed_cash_forward_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.cash_forward_stock(_payloads(spark, data_dir))


def feed_dual_currency_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.dual_currency(_payloads(spark, data_dir))


def feed_index_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return feeds.index_history(_payloads(spark, data_dir), as_of=as_of)


def feed_exchange_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.exchange_summary(_payloads(spark, data_dir))


def feed_bank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.bank_report(_payloads(spark, data_dir))


def feed_csv_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.csv_history(_payloads(spark, data_dir))


def payload_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise every stored payload; return the rejected ones with their reason.

    Observations and rejects are written below ``out_dir`` (default: a folder
    of this job below the shared folder).
    """
    from pricelake.session import run_dir
    from pricelake.sources import quarantine

    out_dir = out_dir or run_dir(spark, "normalise")
    paths = quarantine.normalise(spark, _payloads(spark, data_dir), read_table(spark, data_dir, "code_map"), out_dir)
    return quarantine.read_rejects(spark, paths["rejects"])


def normalised_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored payload of every feed normalised into one observation table, with its feed.

    The same run writes the rejects (see :func:`payload_quarantine`).
    """
    from pricelake.session import run_dir
    from pricelake.sources import quarantine

    out_dir = out_dir or run_dir(spark, "normalise")
    paths = quarantine.normalise(spark, _payloads(spark, data_dir), read_table(spark, data_dir, "code_map"), out_dir)
    return quarantine.read_observations(spark, paths["observations"])


def settlement_history_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each metal's history of cash, three-month price and stock from every table of all settlement pages.

    The history is written below ``out_dir`` (by default a new folder) as
    comma-separated text with a header, one folder per metal, and read back.
    """
    from pricelake.session import run_dir
    from pricelake.sources import sinks

    out_dir = out_dir or run_dir(spark, "settlement_history")
    found = feeds.settlement_history(_payloads(spark, data_dir))
    sinks.export_csv(found.repartition("series_id"), out_dir, ["series_id"])
    schema = T.StructType([*(T.StructField(c, found.schema[c].dataType) for c in ("obs_date", "cash", "three_month", "stock")),
                           T.StructField("series_id", T.StringType())])
    return sinks.read_csv_export(spark, out_dir, schema).select(*found.columns)
