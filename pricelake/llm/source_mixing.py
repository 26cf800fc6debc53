"""Mixing sources to target weights by systematic sampling.

Every source gets a target size.  A document is expected to appear
target / source size times; the running sum of these expectations over the
documents of a source, plus one random offset, emits a copy at each integer
it crosses.  Documents are taken in order of size, so small and large ones
are drawn alike and a source misses its target by about one document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.common import WORD, write_once

WEIGHTS = (5, 2, 1)   # weights of the sources in order of name, repeating
MAX_REPEAT = 3        # a source's target is at most this many times its size
SEED = 17
DRAWS = 32            # random offsets tried per source


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    The sources share the total size by weight.  A target stops at
    ``max_repeat`` times its source's size and the excess goes to the others
    by weight.  In order of size per weight the capped sources come first, so
    the share per weight follows from running sums: it is the first one that
    does not exceed the next source's cap.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy("room", F.asc_nulls_last("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    all_rows = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (sizes.withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
            .withColumn("weight", weight)
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("share", left / F.sum("weight").over(after))
            .withColumn("share", F.first(F.when(F.col("share") <= F.col("room"), F.col("share")), ignorenulls=True).over(all_rows))
            .withColumn("target", F.coalesce(F.least("cap", F.col("share") * F.col("weight")), "cap"))
            .select("source", "source_size", "target"))


def _copies(offset: Column) -> Column:
    """Integers crossed between a document's running expectation before and after it."""
    up_to = lambda rank: F.floor(F.col("_rate") * rank + offset)
    return F.least(up_to(F.col("_rank") + 1) - up_to(F.col("_rank")), F.ceil("_rate"))


def mix(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source", weights: tuple[int, ...] = WEIGHTS,
        max_repeat: int = MAX_REPEAT, seed: int = SEED) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` (of its source) and ``copies``, the times the mix takes it.

    The offset of each source is the one of ``DRAWS`` random numbers in
    [0, 1) that brings its sum of size times copies nearest to the target.
    The result depends on the rows and the seed alone, not on their order.
    Null sources form one source, the last by name.  Documents of size 0 are
    drawn like others.  Columns of ``docs`` with the names above are replaced.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    order = [F.asc_nulls_last("_source"), F.desc("size"), F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col)]
    rows = docs.select(*own, size.alias("size"), F.col(source_col).alias("_source"))
    # A sorted table whose row numbers stay fixed: place = (partition, row within it).
    rows = write_once(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("_place", F.monotonically_increasing_id()), "mix-rows")
    part = F.shiftright("_place", 33)

    pieces = rows.groupBy("_source", part.alias("_part")).agg(
        F.count("*").alias("n"), F.min("_place").alias("first"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = write_once(pieces.withColumn("shift", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")), "mix-pieces")
    sizes = pieces.groupBy(F.col("_source").alias("source")).agg(F.sum("words").alias("source_size"))
    targets = write_once(source_targets(sizes, weights, max_repeat).withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), "mix-targets")
    ranks = pieces.join(targets, F.col("_source").eqNullSafe(F.col("source"))).select(
        F.col("_source").alias("_of"), F.col("_part").alias("_in"), "shift", F.col("rate").alias("_rate"), "source_size", "target")
    ranks = write_once(ranks, "mix-ranks")
    ranked = (rows.join(ranks, F.col("_source").eqNullSafe(F.col("_of")) & (part == F.col("_in")))
              .withColumn("_rank", F.col("_place") + F.col("shift")))

    draw = lambda k: F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "_source"), F.lit(2 ** 20)) / 2 ** 20
    taken = ranked.groupBy("_source").agg(F.first("target").alias("aim"), *[
        F.sum(_copies(draw(k)) * F.col("size")).alias(f"taken_{k}") for k in range(DRAWS)])
    offsets = write_once(taken.select(F.col("_source").alias("_for"), F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{k}") - F.col("aim")).alias("miss"), draw(k).alias("offset"))
        for k in range(DRAWS)]))["offset"].alias("_offset")), "mix-offsets")
    return (ranked.join(offsets, F.col("_source").eqNullSafe(F.col("_for")))
            .select(*own, "size", "source_size", "target", _copies(F.col("_offset")).cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
                    weights: tuple[int, ...] = WEIGHTS, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """The mix itself: each document as many times as it was drawn, columns untouched; sizes are words."""
    # The documents travel whole, so none of their columns can clash with those of the mix.
    packed = docs.select(F.struct("*").alias("_doc"), F.col(id_col).alias("_id"), F.col(source_col).alias("_from"),
                         word_count(F.col(text_col)).alias("_words"))
    drawn = mix(packed, F.col("_words"), "_id", "_from", weights, max_repeat)
    return drawn.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_doc.*")
