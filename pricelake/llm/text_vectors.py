"""Hashed counts of byte n-grams, and labelled samples of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import as_bytes

# Odd multipliers of a multiplicative hash, one per byte of an n-gram.
_MULTIPLIERS = (40503, 30011, 52837, 24593)


def ngram_counts(text: bytes, n: int, bits: int) -> np.ndarray:
    """How often each of 2 ** ``bits`` buckets gets an n-gram of the text's bytes."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint16)
    size = len(codes) - n + 1
    if size <= 0:
        return np.zeros(1 << bits, np.int64)
    hashed = codes[:size] * np.uint16(_MULTIPLIERS[0])
    for k in range(1, n):
        hashed = (hashed ^ (hashed >> 7)) * np.uint16(_MULTIPLIERS[k]) + codes[k:k + size]
    hashed *= np.uint16(_MULTIPLIERS[0])
    return np.bincount(hashed >> (16 - bits), minlength=1 << bits)


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id; models never learn from these."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def labelled_vectors(docs: DataFrame, labels: DataFrame, limit: int,
                     vector: Callable[[bytes], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and labels of at most ``limit`` labelled documents, chosen evenly by a hash of their id.

    ``docs`` has columns id and text, ``labels`` id and label, in this order.
    The choice needs only the labels, so the documents are filtered in place.
    The vectors are made on the executors; the driver receives ``limit`` of
    them at most.  Rows without a label or id are not used.
    """
    docs, labels = docs.toDF("id", "text"), labels.toDF("id", "label").where("id is not null and label is not null")
    labels = labels.groupBy("id").agg(F.max(F.col("label").cast("string")).alias("label"))
    chosen = labels.orderBy(F.xxhash64("id"), "id").limit(limit)
    chosen = docs.join(F.broadcast(chosen), "id").select("id", "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [vector(text).astype(np.float32).tobytes() for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(made, pa.binary())],
                                             ["id", "label", "vector"])

    kind = docs.schema["id"].dataType.simpleString()
    found = chosen.mapInArrow(run, f"id {kind}, label string, vector binary").orderBy("id").limit(limit).collect()
    if not found:
        return np.empty((0, 0), np.float32), np.empty(0, str)
    return np.stack([np.frombuffer(r.vector, np.float32) for r in found]), np.array([r.label for r in found])
