"""Near-duplicate documents by SimHash fingerprints and BK-trees.

1. A fingerprint per document, from the hashes of its word shingles.
2. Distinct fingerprints are dealt to shards such that any two within the
   radius share a shard: cut into segments, they agree on all but at most
   ``radius`` of these, so one shard per choice of the agreeing segments is
   enough.
3. Each shard's BK-tree links the fingerprints within the radius.  A large
   shard (a big group of near copies) is cut into blocks; the tree of each
   block goes to the tasks that hold the others.
4. Connected components over the links name each group by its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pricelake.llm.bktree import Forest, spanning_links
from pricelake.llm.common import as_bytes, map_texts, write_once
from pricelake.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4          # fingerprints link at this many differing bits or fewer
HASH_SEED = 42
BLOCK = 4096          # fingerprints of one shard that one task holds as a tree

# Row b: the bits of byte b, highest first, as eight one-byte counters in a 64-bit word.
_COUNTERS = ((np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1).astype(np.uint8).view(np.uint64).reshape(256)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = ends[width - 1:] if len(words) >= width else ends[-1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in zip((ends - lengths).tolist(), last.tolist())])
    counters = _COUNTERS[np.frombuffer(hashes, np.uint8).reshape(-1, 8)]
    # One-byte counters hold up to 255, so they are widened after every 255 shingles.
    sums = np.add.reduceat(counters, np.arange(0, len(last), 255), axis=0).view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * sums > len(last)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """Id and ``print`` (signed 64-bit SimHash) of every row."""
    return map_texts(docs, {id_col: id_col, "text": text_col}, lambda text: (fingerprint(text, width),), "print long")


def agreeing_masks(count: int, radius: int = MAX_BITS, shard: int = 256) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` bits agree on one of them.

    With m segments, some m - radius of them are equal.  More segments make
    smaller shards and more copies, so m grows with the number of
    fingerprints, until evenly spread ones come to ``shard`` a shard at most.
    """
    m = radius + 1
    while count > shard * 2 ** (64 * (m - radius) / m) and m < 4 * radius:
        m += 1
    edges = [round(64 * i / m) for i in range(m + 1)]
    segments = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(segments, m - radius)]
    return [x - (1 << 64) if x >> 63 else x for x in masks]


def near_links(distinct: DataFrame, count: int, radius: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of ``print`` within ``radius`` bits.

    ``distinct`` holds ``count`` different fingerprints, one a row.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in agreeing_masks(count, radius)])
    dealt = distinct.select("print", F.posexplode(masks).alias("mask", "bits")).select(
        "print", "mask", F.col("print").bitwiseAND(F.col("bits")).alias("part"))
    crowded = (dealt.groupBy("mask", "part").count().where(F.col("count") > block)
               .select("mask", "part", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    placed = (dealt.join(crowded, ["mask", "part"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("print", F.xxhash64("mask", "part", F.least("own", "other"), F.greatest("own", "other")).alias("shard"),
                      (F.col("own") <= F.col("other")).alias("in_tree"), (F.col("own") >= F.col("other")).alias("asks")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        prints = rows["print"].to_numpy().view(np.uint64)
        shards = rows["shard"].to_numpy()
        in_tree, asks = rows["in_tree"].to_numpy(), rows["asks"].to_numpy()
        order = np.argsort(shards, kind="stable")
        prints, in_tree, asks = prints[order], in_tree[order], asks[order]
        starts = np.flatnonzero(np.r_[True, shards[order][1:] != shards[order][:-1]])
        ends = np.r_[starts[1:], len(order)]
        # Shards are searched in runs of about four blocks, which bounds the pairs held at once.
        cuts = np.unique(np.searchsorted(ends, np.arange(0, len(order), 4 * block)))
        for lo, hi in zip(cuts, np.r_[cuts[1:], len(starts)]):
            s, e = starts[lo], ends[hi - 1]
            group = np.repeat(np.arange(hi - lo), ends[lo:hi] - starts[lo:hi])
            part, tree, ask = prints[s:e], in_tree[s:e], asks[s:e]
            present = np.isin(group, group[tree])
            names, numbered = np.unique(group[tree], return_inverse=True)
            forest = Forest(part[tree], numbered)
            asking = np.flatnonzero(ask & present)
            a, b = [], []
            for k in range(0, len(asking), 1024):
                q, node = forest.search(part[asking[k:k + 1024]], np.searchsorted(names, group[asking[k:k + 1024]]), radius)
                x, y = asking[k:k + 1024][q], np.flatnonzero(tree)[node]
                a.append(x[x != y])
                b.append(y[x != y])
            if a and (links := spanning_links(np.concatenate(a), np.concatenate(b), e - s)):
                x, y = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(part[x].view(np.int64)), pa.array(part[y].view(np.int64))], ["a", "b"])

    tasks = max(8, count // 500_000, int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return placed.repartition(tasks, "shard").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS,
                    radius: int = MAX_BITS) -> DataFrame:
    """Id, ``print`` and ``component_id`` of every row.

    ``component_id`` is the smallest id among the documents reachable over
    links of at most ``radius`` bits, the document itself included.  Texts
    without words (null ones too) share fingerprint 0 and so one group.  Equal
    texts have equal fingerprints.  Null ids stay in the result but never name
    a group, which has a null name if all its ids are null.
    """
    return _grouped(docs, id_col, text_col, width, radius).select(id_col, "print", "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int, radius: int) -> DataFrame:
    """Near duplicates with ``root``, a fingerprint that tells groups apart even if an id names several."""
    prints = write_once(fingerprints(docs, id_col, text_col, width), "fingerprints")
    classes = write_once(prints.groupBy("print").agg(F.min(id_col).alias("first")), "fingerprint-classes")
    linked = connected_components(near_links(classes.select("print"), classes.count(), radius))
    member = linked.select(F.col("node").alias("print"), "root").union(linked.select("root", "root").distinct())
    names = member.join(classes, "print").groupBy("root").agg(F.min("first").alias("group_first"))
    groups = (classes.join(member.join(names, "root").select("print", "group_first", "root"), "print", "left")
              .select("print", F.coalesce("group_first", "first").alias("component_id"), F.coalesce("root", "print").alias("root")))
    return prints.join(groups, "print").select(id_col, "print", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS,
                         radius: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; all columns untouched.

    Rows without an id can't be told apart and stay.  Rows that repeat an id
    are told apart by their fingerprints: one row of each group stays.
    """
    found = write_once(_grouped(docs, id_col, text_col, width, radius), "near-duplicates")
    spare = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_id")).distinct()
    twice = found.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).count().where("count > 1").select("_id")
    if twice.isEmpty():
        return docs.join(spare, docs[id_col] == spare["_id"], "left_anti")
    twice = write_once(twice, "repeated-ids")
    place, names = docs.columns.index(text_col), [*docs.columns, "_print"]

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(text, width) for text in as_bytes(batch.column(place))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], names)

    chosen = (found.where(F.col(id_col) == F.col("component_id")).join(twice, F.col(id_col) == F.col("_id"), "left_semi")
              .groupBy("root").agg(F.min(F.struct(F.col(id_col).alias("_id"), F.col("print").alias("_kept"))).alias("first")).select("first.*"))
    repeated = (docs.join(twice, docs[id_col] == twice["_id"], "left_semi")
                .mapInArrow(printed, StructType([*docs.schema.fields, StructField("_print", LongType())])))
    repeated = repeated.join(chosen, (F.col(id_col) == F.col("_id")) & (F.col("_print") == F.col("_kept")), "left_semi")
    gone = spare.union(twice)
    return (docs.join(gone, docs[id_col] == gone["_id"], "left_anti")
            .unionByName(repeated.dropDuplicates([id_col, "_print"]).drop("_print")))
