"""Training shards in random order, by a two-pass external shuffle.

Pass one scatters the records over buckets that fit in memory, by a seeded
hash.  Pass two draws a Fisher-Yates permutation of each bucket.  Buckets laid
end to end are one random order of all records; the shards are equal slices
of it, written as one folder each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.common import new_folder, write_once

BUCKET_BYTES = 64 * 2 ** 20   # text of one bucket, which one task holds in memory
SEED = 29


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def text_crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def fisher_yates(n: int, seed: int) -> np.ndarray:
    """A random permutation of 0 to n - 1: each place swaps with a random one at or before it."""
    return np.random.Generator(np.random.PCG64(seed)).permutation(n)


def _shuffled(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """The rows of one bucket in random order, numbered from 0 in their last column.

    Rows arrive in any order, so they are first put in order of their key;
    a task that runs again gives the same result.
    """
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    del batches
    bucket = rows["_bucket"][0].as_py()
    order = np.asarray(pc.sort_indices(rows.select(["_key"]), sort_keys=[("_key", "ascending")]))
    order = order[fisher_yates(len(order), seed * 1_000_003 + bucket)]
    slots = np.arange(len(order))
    for k in range(0, len(order), 2000):
        part = rows.drop_columns(["_key"]).take(pa.array(order[k:k + 2000])).append_column("_at", pa.array(slots[k:k + 2000]))
        yield from part.combine_chunks().to_batches()


def write_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", path: str | None = None,
                 bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> DataFrame:
    """Write ``docs`` as ``shards`` shards and return the written table.

    All columns are kept and ``shard`` (from 0) and ``slot`` (from 0, without
    gaps, the place in the shard) are added; columns of ``docs`` with these
    names are replaced.  Shard sizes differ by one record at most.  Every row
    is written once: repeated rows, null ids and null texts too.  An empty
    table gives an empty result.  ``path`` defaults to a new folder below the
    shared folder.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(text_bytes(F.col(text_col)) + 64)).first()[0] or 0
    buckets = 1 + size // bucket_bytes
    key = F.xxhash64(F.lit(seed), F.col(id_col), text_crc32(F.col(text_col)))
    bucket = F.pmod(key, F.lit(buckets)).cast("int")

    counts = docs.groupBy(bucket.alias("_of")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = write_once(counts.select("_of", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"),
                                      F.sum("n").over(everything).alias("_total")), "shard-buckets")

    scattered = docs.withColumn("_key", key).withColumn("_bucket", bucket).repartitionById(buckets, F.col("_bucket"))
    schema = scattered.drop("_key").withColumn("_at", F.lit(0).cast("long")).schema
    shuffled = scattered.mapInArrow(lambda batches: _shuffled(batches, seed), schema)

    # The first ``extra`` shards hold one record more than the others.
    place, small, extra = F.col("_start") + F.col("_at"), F.expr(f"_total div {shards}"), F.col("_total") % shards
    border = extra * (small + 1)
    placed = (shuffled.join(starts, F.col("_bucket") == F.col("_of"))
              .withColumn("_place", place).withColumn("_small", small).withColumn("_extra", extra).withColumn("_border", border)
              .withColumn("shard", F.expr("int(if(_place < _border, _place div (_small + 1), "
                                          "_extra + (_place - _border) div greatest(_small, 1)))"))
              .withColumn("slot", F.expr("_place - shard * _small - least(shard, _extra)"))
              .select(*docs.columns, "shard", "slot"))
    path = path or new_folder(spark, "shards")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
