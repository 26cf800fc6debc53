"""Resampling documents towards a target text, by importance weights of hashed word runs.

Every run of one to three words falls into a bucket by its CRC-32.  A bucket
that is more frequent in the target than in the corpus counts for a document,
a rarer one against it.  The sum of these gains plus Gumbel noise orders the
documents, so taking the highest scores draws without replacement with
probabilities in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import as_bytes, numbered, write_once
from pricelake.llm.span_crc import crc32_spans

BUCKETS = 10_000
RUN = 3                # words of the longest feature
MIN_WORDS = 20         # shorter documents are scored but never drawn
PERCENT = 5            # of the documents long enough
SEED = 42
GROUP_BYTES = 1 << 17  # text handled at a time; a longer document is handled alone

# Words are ASCII letters and digits and everything beyond ASCII.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _groups(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > GROUP_BYTES:
            yield first, k
            first, size = k, 0
        size += len(text) + 1
    if size:
        yield first, len(texts)


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case with one space after each, their starts and ends there, and their texts' indexes."""
    joined = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    inside = _IN_WORD[joined]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    after = np.cumsum([len(text) + 1 for text in texts])
    owner = np.searchsorted(after, starts, side="right")
    kept = inside.copy()
    kept[ends] = True
    data = np.where(inside, joined, np.uint8(32))[kept]
    lengths = ends - starts
    packed = np.cumsum(lengths + 1) - 1
    return data, packed - lengths, packed, owner


def features(texts: list[bytes], buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, text indexes and buckets of all runs of one to ``RUN`` words, repeats included, some texts at a time."""
    for low, high in _groups(texts):
        data, starts, ends, owner = _words(texts[low:high])
        for run in range(1, min(RUN, len(starts)) + 1):
            last = slice(run - 1, None)
            whole = owner[last] == owner[:len(owner) - run + 1]
            if whole.any():
                found = crc32_spans(data, starts[:len(starts) - run + 1][whole], ends[last][whole])
                yield run, low + owner[last][whole], found % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; one partial count per task is shuffled."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, bucket in features(as_bytes(batch.column(0)), buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(text_col).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets)
    counts[[r.bucket for r in found]] = [r.n for r in found]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed frequencies in target and corpus, rounded down."""
    up = (target + 1) * (corpus.sum() + len(corpus))
    down = (corpus + 1) * (target.sum() + len(target))
    return np.array([math.floor(1000 * math.log(x)) for x in up / down], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_words``, ``n_features`` and ``weight`` (sum of gains) of every document."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(1))
            words, count, weight = (np.zeros(len(texts), np.int64) for _ in range(3))
            for run, owner, bucket in features(texts, len(gains)):
                found = np.bincount(owner, minlength=len(texts))
                count += found
                words += found if run == 1 else 0
                weight += np.bincount(owner, gains[bucket], len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, count, weight))],
                                             [id_col, "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(weighed, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def gumbel_noise(id_col: Column, seed: int = SEED) -> Column:
    """A thousand times a Gumbel number, rounded down, drawn from a hash of the seed and the id (null: no text)."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("long") + 0.5) / 2 ** 32
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, id_col: str = "doc_id",
             text_col: str = "text", buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Id, ``n_features``, ``weight``, ``score`` and ``rank`` of every document of ``docs``.

    ``rank`` counts the drawn documents from 1, by falling score and then
    rising id; it is null for the others.  ``percent`` of the documents with
    ``min_words`` words or more are drawn.  Null texts and texts without words
    have weight 0.  Repeated rows are documents of their own and tie.  Other
    columns of ``docs`` are not read.  Only the bucket counts reach the driver.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))
    weighed = weigh(docs, gains, id_col, text_col)
    # Written, since sorting reads its input twice.
    scored = write_once(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(id_col), seed)), "weights")
    long_enough = F.col("n_words") >= min_words
    ranked = numbered(scored, [F.desc(long_enough), F.desc("score"), F.asc_nulls_last(id_col)], "resampled")
    drawn = ranked.agg(F.expr(f"count_if(n_words >= {min_words}) * {percent} div 100")).first()[0]
    return ranked.select(id_col, "n_features", "weight", "score", F.when(F.col("_number") <= drawn, F.col("_number")).alias("rank"))
