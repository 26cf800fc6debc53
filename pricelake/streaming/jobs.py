"""Streaming refresh of histories, daily spot closes, current official rates and payload intake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions import dates
from pricelake.operators import history
from pricelake.operators.fx import clean_currency
from pricelake.sources import quarantine
from pricelake.streaming.stored_table import StoredTable, current_query
from pricelake.tables import FEED_PAYLOADS, FX_RATES, QUOTES, SPOT_TICKS, OBSERVATIONS


BYTES_PER_BATCH = 1 << 30


def landing_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the Parquet files of a landing folder, oldest first.

    A micro-batch takes up to ``BYTES_PER_BATCH`` of files.  Each one plans
    its jobs and rewrites stored parts anew, so a backlog of many small files
    should not become as many micro-batches.  ``files_per_batch`` limits the
    number of files instead.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).option("latestFirst", "false").parquet(landing)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything landed so far, micro-batch by micro-batch, then stop."""
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(handler).trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- history refresh

HISTORY = history.EMPTY_HISTORY


def history_table(store: str) -> StoredTable:
    return StoredTable(store, HISTORY)


def refresh_handler(store: str, rules=history.DEFAULT_RULES):
    """foreachBatch function: fold a micro-batch of landed quotes into the stored history.

    Every revision rule picks rows by a total order (or keeps distinct rows),
    so folding batch by batch gives the same survivors as one full refresh,
    whatever the split of rows into micro-batches.  The history is stored in
    parts (a year of a source under a date-keyed rule, else the whole source)
    and only the parts the micro-batch touches are read and rewritten; only
    the list of those parts reaches the driver.  The micro-batch is read again
    rather than cached: its files are small beside its rows in memory, which
    the merge needs for sorting.
    """
    table = history_table(store)
    part = history.history_part(rules)
    cols = HISTORY.fieldNames()

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*cols)
        parts = sorted(r[0] for r in batch.select(part.alias("p")).distinct().collect())
        if not parts:
            return
        current = table.read(spark, parts)
        merged = history.apply_revision_rules(current.unionByName(batch), rules)
        table.update(spark, epoch, merged, part)

    return handle


def refresh_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Apply all newly landed quote files to the stored history; returns the history."""
    run_available(landing_stream(spark, landing, QUOTES, files_per_batch), refresh_handler(store), checkpoint)
    return history_table(store).read(spark)


# ---------------------------------------------------------------- upserts by month

MONTH = "month"


def month_of(date_col: str) -> Column:
    """Partition value of a row: its year and month, ``yyyy-MM``, or ``undated``."""
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit("undated"))


def with_month(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(MONTH, T.StringType())])


def upsert_handler(table: StoredTable, keys: list[str], date_col: str, choose: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function: replace the rows of the updated keys, month by month.

    With ``choose``, which picks one row per key, stored and new rows compete
    instead, so a late row need not win.

    The table is partitioned by the month of ``date_col``; a micro-batch reads
    and rewrites only the months its updates fall in, so its cost follows the
    late data it carries, not the size of the table.  Only the list of those
    months (at most one per calendar month) reaches the driver.
    """
    cols = table.schema.fieldNames()

    def handle(updates: DataFrame, epoch: int) -> None:
        spark = updates.sparkSession
        updates = updates.withColumn(MONTH, month_of(date_col)).select(*cols).persist()
        try:
            months = sorted(r[0] for r in updates.select(MONTH).distinct().collect())
            if not months:
                return
            current = table.read(spark, months)
            if choose:
                merged = choose(current.unionByName(updates)).withColumn(MONTH, month_of(date_col))
            else:
                merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
            table.update(spark, epoch, merged, MONTH)
        finally:
            updates.unpersist()

    return handle


# ---------------------------------------------------------------- daily spot close

DAILY_CLOSE = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("trading_day", T.DateType()),
    T.StructField("close", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("n_ticks", T.LongType()),
])
DISTINCT_TICKS = with_month(T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("trading_day", T.DateType()),
    T.StructField("event_ms", T.LongType()), T.StructField("px", T.DoubleType()), T.StructField("tick_id", T.LongType()),
]))


def readable_price(price: Column) -> Column:
    """Tick price text without commas and white space, when it is then a plain decimal."""
    text = F.regexp_replace(price, r"[,\s]", "")
    return F.when(text.rlike(r"^-?\d+(?:\.\d+)?$"), text.cast("double"))


def readable_ticks(ticks: DataFrame, tz: str = "Asia/Shanghai") -> DataFrame:
    """Ticks with a readable price, dated by their trading day in ``tz``."""
    t = ticks.select("tick_id", "series_id", "event_ms", readable_price(F.col("price")).alias("px"))
    return t.where(F.col("px").isNotNull()).withColumn(
        "trading_day", dates.local_date(F.timestamp_millis(F.col("event_ms")), tz))


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per series, instant and price, with the smallest id of its deliveries."""
    return ticks.groupBy("series_id", "trading_day", "event_ms", "px", MONTH).agg(F.min("tick_id").alias("tick_id"))


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Close, high, low and number of distinct ticks per series and trading day."""
    order = F.struct(F.col("event_ms"), (-F.col("tick_id")).alias("first"))
    return ticks.groupBy("series_id", "trading_day", MONTH).agg(
        F.max_by("px", order).alias("close"), F.max("px").alias("high"), F.min("px").alias("low"), F.count("*").alias("n_ticks"))


def tick_handler(ticks: StoredTable, daily: StoredTable, tz: str = "Asia/Shanghai"):
    """foreachBatch function: add new ticks to their months and recompute the days of these months.

    A tick counts however late it arrives, so what has been seen is kept as a
    table by month, not as stream state: a micro-batch reads only the months
    its ticks fall in.  Adding the same ticks again changes nothing, so a
    failure between the two tables is mended by the replay.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = readable_ticks(batch, tz).withColumn(MONTH, month_of("trading_day")).select(*DISTINCT_TICKS.fieldNames()).persist()
        try:
            months = sorted(r[0] for r in new.select(MONTH).distinct().collect())
            if not months:
                return
            ticks.update(spark, epoch, distinct_ticks(ticks.read(spark, months).unionByName(new)), MONTH)
            daily.update(spark, epoch, daily_closes(ticks.read(spark, months)), MONTH)
        finally:
            new.unpersist()

    return handle


def spot_daily_close_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Daily close, high, low and tick count per series from the tick stream; returns the table."""
    ticks, daily = StoredTable(f"{store}/ticks", DISTINCT_TICKS), StoredTable(f"{store}/days", with_month(DAILY_CLOSE))
    run_available(landing_stream(spark, landing, SPOT_TICKS, files_per_batch), tick_handler(ticks, daily), checkpoint)
    return daily.read(spark).select(*DAILY_CLOSE.fieldNames())


# ---------------------------------------------------------------- current official rates

CURRENT_RATES = T.StructType([
    T.StructField("bank_code", T.StringType()), T.StructField("currency", T.StringType()),
    T.StructField("rate_date", T.DateType()), T.StructField("lot_size", T.IntegerType()),
    T.StructField("rate", T.DoubleType()),
])
CURRENT_RATES_STORE = with_month(T.StructType([*CURRENT_RATES.fields, FX_RATES["fetched_at"], FX_RATES["batch_id"]]))
RATE_KEYS = ["bank_code", "currency", "rate_date"]


def current_rate_updates(rates: DataFrame) -> DataFrame:
    """Per (bank, currency, day) the row of the newest fetch.

    Ties inside one fetch prefer a present rate, then the larger rate and lot
    size, so the result does not depend on how rows are split into batches.
    """
    r = rates.withColumn("currency", clean_currency("currency"))
    order = F.struct("fetched_at", "batch_id", F.col("rate").isNotNull().alias("has_rate"), "rate",
                     F.col("lot_size").isNotNull().alias("has_lot"), "lot_size")
    picked = r.groupBy(*RATE_KEYS).agg(F.max_by(F.struct("lot_size", "rate", "fetched_at", "batch_id"), order).alias("_r"))
    return picked.select(*RATE_KEYS, "_r.*")


def current_rates_table(store: str) -> StoredTable:
    return StoredTable(store, CURRENT_RATES_STORE)


def fx_rates_stream_upsert(spark: SparkSession, landing: str, store: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Current table of official rates kept from the rate stream; returns the table.

    The table keeps when each rate was fetched, so late rows are judged
    against it and no stream state is needed.
    """
    table = current_rates_table(store)
    rates = landing_stream(spark, landing, FX_RATES, files_per_batch).withColumn("currency", clean_currency("currency"))
    run_available(rates, upsert_handler(table, RATE_KEYS, "rate_date", current_rate_updates), checkpoint)
    return table.read(spark).select(*CURRENT_RATES.fieldNames())


# ---------------------------------------------------------------- payload intake

INGESTED = T.StructType(OBSERVATIONS.fields + [T.StructField("feed", T.StringType()),
                                               T.StructField("epoch", T.StringType())])


def ingest_handler(out_dir: str, code_map: DataFrame):
    """foreachBatch function: normalise a micro-batch of payloads into observations and rejects.

    Both outputs are partitioned by a micro-batch id that the query's own id
    is part of, and that partition is overwritten: a replayed batch rewrites
    exactly its own rows, and a query with a new checkpoint none of another's.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        epoch = f"{current_query(batch.sparkSession)}:{epoch}"
        batch = batch.persist()
        parts = [quarantine.parse(batch, code_map, f).withColumn("feed", F.lit(f)) for f in quarantine.FEEDS]
        obs = parts[0]
        for p in parts[1:]:
            obs = obs.unionByName(p)
        (obs.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{out_dir}/observations"))
        observed = (batch.sparkSession.read.schema(INGESTED).parquet(f"{out_dir}/observations")
                    .where(F.col("epoch") == epoch).select("payload_id"))
        rej = quarantine.rejects(batch, code_map, observed=observed).withColumn("epoch", F.lit(epoch))
        (rej.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch").parquet(f"{out_dir}/rejects"))
        batch.unpersist()

    return handle


def payload_stream_ingest(spark: SparkSession, landing: str, code_map: DataFrame, out_dir: str,
                          checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Normalise newly landed payloads exactly once; returns all observations so far."""
    run_available(landing_stream(spark, landing, FEED_PAYLOADS, files_per_batch),
                  ingest_handler(out_dir, code_map), checkpoint)
    return spark.read.schema(INGESTED).parquet(f"{out_dir}/observations")


def read_ingest_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(quarantine.REJECTS.fields + [T.StructField("epoch", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/rejects")
