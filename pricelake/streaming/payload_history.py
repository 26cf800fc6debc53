"""Histories kept current from stored payloads, in one run or as a stream.

A landing batch is what one fetch run of a feed stored: all payloads with the
same feed and batch id.  It counts as a whole: if one of its payloads is
rejected, none of its rows reaches the history.  The feeds' own rows are
merged under their revision rules.  Then the lagging feed of each mirror pair
gets a copy of the leading feed's latest row; copies are kept apart from the
feeds' own rows, so they never take part in a comparison and vanish once it
no longer calls for them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.operators import history
from pricelake.sources import quarantine, sinks
from pricelake.streaming import jobs
from pricelake.streaming.stored_table import StoredTable
from pricelake.tables import FEED_PAYLOADS

MIRROR_PAIRS = (("exchange_summary", "cash_settlement"), ("fix_grid", "fix_json"))

PUBLISHED = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("series_id", T.StringType()),
    T.StructField("field", T.StringType()), T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.DoubleType()), T.StructField("origin", T.StringType()),
])
REJECTS = jobs.with_month(quarantine.REJECTS)


def landed_rows(observations: DataFrame, rejects: DataFrame, payloads: DataFrame,
                rules: Mapping[str, str] = history.DEFAULT_RULES) -> DataFrame:
    """Observations as rows for the revision rules, without those of landing batches that hold a rejected payload.

    Payloads take their place by fetch time, then id.  Under a full-refresh
    rule the payloads of a landing batch stay together.  A payload without a
    batch id is a landing batch of its own.
    """
    lone = F.when(F.col("batch_id").isNull(), F.col("payload_id"))
    batch = Window.partitionBy("feed", "batch_id", lone)
    bad = rejects.select("payload_id", F.lit(True).alias("_bad")).distinct()
    fetched = payloads.select("payload_id", "feed", "batch_id", "fetched_at").distinct().join(bad, "payload_id", "left")
    whole = (fetched.withColumn("_broken", F.count("_bad").over(batch) > 0)
             .withColumn("_last", F.max("fetched_at").over(batch)).where(~F.col("_broken")))
    together = F.col("feed").isin([s for s, rule in rules.items() if rule == history.NEWEST_BATCH])
    places = whole.select("payload_id", F.when(together, F.col("_last")).otherwise(F.col("fetched_at")).alias("fetched_at"),
                          F.when(together, F.coalesce("batch_id", "payload_id")).otherwise(F.col("payload_id")).alias("batch_id"))
    return observations.join(places, "payload_id").select(
        F.col("feed").alias("source"), "series_id", "field", "obs_date", "value", F.lit(None).cast("string").alias("unit"),
        "fetched_at", "batch_id", F.col("row_pos").cast("long").alias("row_pos"))


def own_table(store: str) -> StoredTable:
    return jobs.history_table(f"{store}/own")


def copies_table(store: str) -> StoredTable:
    return StoredTable(f"{store}/copies", PUBLISHED)


def rejects_table(store: str) -> StoredTable:
    return StoredTable(f"{store}/rejects", REJECTS)


def store_copies(own: DataFrame, table: StoredTable, pairs: Sequence[tuple[str, str]] = MIRROR_PAIRS) -> None:
    """Make the mirror copies that the feeds' own rows call for now the stored ones."""
    copies = history.reconcile_latest(own, list(pairs)).select(
        F.col("target_source").alias("source"), "series_id", "field", "obs_date", "value", F.col("origin_source").alias("origin"))
    table.replace(own.sparkSession, copies, "source")


def published(spark: SparkSession, store: str) -> DataFrame:
    """The stored histories with their mirror copies; ``origin`` is the feed a value came from."""
    own = own_table(store).read(spark).select("source", "series_id", "field", "obs_date", "value", F.col("source").alias("origin"))
    return own.unionByName(copies_table(store).read(spark))


def payload_handler(store: str, code_map: DataFrame, rules: Mapping[str, str] = history.DEFAULT_RULES,
                    pairs: Sequence[tuple[str, str]] = MIRROR_PAIRS):
    """foreachBatch function: normalise newly landed payloads and fold them into the stored histories.

    A micro-batch must hold whole landing batches.  It may be replayed, and a
    new checkpoint may read everything again: rejects are keyed by payload,
    the revision rules give the same rows however often a row arrives, and
    the mirror copies are derived anew from the stored histories.
    """
    own, copies, rejected = own_table(store), copies_table(store), rejects_table(store)
    fold = jobs.refresh_handler(own.root, rules)
    add_rejects = jobs.upsert_handler(rejected, ["payload_id"], "fetched_at")

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        folder = f"{store}/intake/{uuid.uuid4().hex}"
        found = quarantine.normalise(spark, batch, code_map, folder)
        rejects = quarantine.read_rejects(spark, found["rejects"])
        add_rejects(rejects, epoch)
        payloads = spark.read.schema(FEED_PAYLOADS).parquet(found["payloads"])
        fold(landed_rows(quarantine.read_observations(spark, found["observations"]), rejects, payloads, rules), epoch)
        sinks.remove(spark, folder)
        store_copies(own.read(spark), copies, pairs)

    return handle


def payload_refresh_stream(spark: SparkSession, landing: str, code_map: DataFrame, store: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Fold all newly landed payload files into the stored histories; returns these with their mirror copies.

    Each file must hold whole landing batches.
    """
    jobs.run_available(jobs.landing_stream(spark, landing, FEED_PAYLOADS, files_per_batch), payload_handler(store, code_map), checkpoint)
    return published(spark, store)
