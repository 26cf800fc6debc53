"""Declared schemas of the stored tables and a reader that uses them.

Schemas are declared, never inferred: a scan reads exactly these columns and
types, so Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FX_RATES = T.StructType([
    T.StructField("bank_code", T.StringType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SPOT_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("price", T.StringType()),
    T.StructField("change", T.StringType()),
    T.StructField("unit", T.StringType()),
])

FEED_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("series_hint", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("home_source", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("tz", T.StringType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("note", T.StringType()),
])

CODE_MAP = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "quotes": QUOTES,
    "fx_rates": FX_RATES,
    "spot_ticks": SPOT_TICKS,
    "feed_payloads": FEED_PAYLOADS,
    "instruments": INSTRUMENTS,
    "code_map": CODE_MAP,
}

# Canonical long form of one observation read from a payload.
OBSERVATIONS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("row_pos", T.LongType()),
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_bytes(df: DataFrame) -> int | None:
    """Size of the files that ``df`` reads, or None when some of its rows are not from files."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]
    return None if any(s >= 2 ** 63 - 1 for s in sizes) else sum(sizes)   # rows of unknown size count as the largest long
