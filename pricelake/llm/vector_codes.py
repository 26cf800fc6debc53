"""Compressing vectors to a few bytes: one codebook per part of the vector, trained by Lloyd's algorithm.

Training keeps each part of a vector as a member of its codebook entry.
Members live in the task that owns their (position, entry, salt).  Every round
the owners sum up their members for the new entries, compare each member with
them, and send on only those that are now nearer to another entry; the others
stay where they are.  The salt spreads an entry that holds many members over
several owners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 4       # parts of a vector
ENTRIES = 256   # entries of each part's codebook; one byte names one
ROUNDS = 4
SCALE = 1024    # components are counted in units of 1 / SCALE
_LIMIT = 2.0 ** 200
_STRIDE = 7919  # keeps the owners of neighbouring entries apart


def kept_vector(vector: Column) -> Column:
    """True for vectors whose components are all there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """One row of whole units per vector, rounded down."""
    flat = np.asarray(column.flatten(), np.float64)
    return np.clip(np.floor(flat * SCALE), -_LIMIT, _LIMIT).reshape(len(column), -1)


def nearest(members: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each member's nearest entry, the lower one in ties, and the squared distance.

    Exact as long as no component exceeds 2 ** 23 units; larger ones are compared in rounded doubles.
    """
    entry, distance = np.empty(len(members), np.int64), np.empty(len(members))
    for k in range(0, len(members), 4096):
        some = members[k:k + 4096]
        apart = (book ** 2).sum(1) - 2 * some @ book.T
        entry[k:k + 4096] = best = apart.argmin(1)
        distance[k:k + 4096] = ((some - book[best]) ** 2).sum(1)
    return entry, distance


def _owner(position: np.ndarray, entry: np.ndarray, salt: np.ndarray, salts: int, tasks: int) -> np.ndarray:
    return (position * salts + entry * _STRIDE + salt) % tasks


def _dealt(members: np.ndarray, salts: int, tasks: int) -> Iterator[tuple[int, bytes]]:
    """Members as one block for each owner."""
    owner = _owner(*(members[c].astype(np.int64) for c in ("position", "entry", "salt")), salts, tasks)
    order = np.argsort(owner, kind="stable")
    borders = np.flatnonzero(np.diff(owner[order])) + 1
    for some in np.split(order, borders) if len(order) else ():
        yield int(owner[some[0]]), members[some].tobytes()


def _totals(members: np.ndarray) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Count and sum of the members of each (position, entry)."""
    if not len(members):
        return
    key = members["position"].astype(np.int64) * ENTRIES + members["entry"]
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    sums = np.add.reduceat(members["part"][order].astype(np.float64), first)
    counts = np.diff(first, append=len(order))
    for k, n, total in zip(key[order][first], counts, sums):
        yield divmod(int(k), ENTRIES), np.append(total, n)


def _updated(resident: RDD, books: np.ndarray) -> np.ndarray:
    """Entries moved to the mean of their members, rounded down; unused ones stay."""
    totals = (resident.mapPartitions(lambda blocks: _totals(_joined(blocks, books)))
              .reduceByKey(lambda a, b: a + b).collectAsMap())
    books = books.copy()
    for (position, entry), total in totals.items():
        books[position, entry] = [int(x) // int(total[-1]) for x in total[:-1]]
    return books


def _member_type(books: np.ndarray) -> np.dtype:
    return np.dtype([("position", "u1"), ("entry", "u1"), ("salt", "<i4"), ("part", "<f8", (books.shape[2],))])


def _joined(blocks: Iterator[tuple[int, bytes]], books: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(block for _, block in blocks), _member_type(books))


def train(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
          rounds: int = ROUNDS) -> np.ndarray | None:
    """The codebooks, as an array of (part, entry, component) in whole units; None without any vector to learn from.

    They start as the vectors with the smallest ids.  Vectors that are null,
    or hold null or non-finite components, or are not as long as the first
    one, are not used.  The driver holds the codebooks only.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(kept_vector(F.col("v")))
    first = usable.orderBy(F.asc_nulls_last("id"), "v").limit(entries).collect()
    if not first:
        return None
    usable = usable.where(F.size("v") == len(first[0].v))
    if any(len(r.v) != len(first[0].v) for r in first):
        first = usable.orderBy(F.asc_nulls_last("id"), "v").limit(entries).collect()
    if len(first[0].v) % parts:
        raise ValueError(f"vectors of {len(first[0].v)} components cannot be cut into {parts} equal parts")
    books = seeds = _matrix(pa.array([r.v for r in first])).reshape(len(first), parts, -1).transpose(1, 0, 2)

    # Even if all vectors were equal, no (position, entry, salt) would get more than an equal share.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salts = -(-tasks // parts)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _matrix(batch.column(1)).reshape(batch.num_rows, parts, -1)
            members = np.empty((parts, batch.num_rows), _member_type(seeds))
            members["salt"] = np.asarray(batch.column(0))
            for position in range(parts):
                members[position]["position"] = position
                members[position]["entry"] = nearest(cut[:, position], seeds[position])[0]
                members[position]["part"] = cut[:, position]
            blocks = list(_dealt(members.reshape(-1), salts, tasks))
            yield pa.RecordBatch.from_arrays([pa.array([o for o, _ in blocks], pa.int32()), pa.array([b for _, b in blocks], pa.binary())],
                                             ["owner", "members"])

    salt = F.pmod(F.xxhash64("id", "v"), F.lit(salts)).cast("int")
    resident = (usable.select(salt, "v").mapInArrow(begin, "owner int, members binary").rdd
                .map(lambda row: (row[0], bytes(row[1]))).partitionBy(tasks))
    compared: list[RDD] = []
    for last in range(1, rounds + 1):
        books = _updated(resident, books)
        if last < rounds:
            compared.append(_compared(resident, books, salts, tasks).persist(StorageLevel.MEMORY_AND_DISK))
            # Both sides keep the partitioner, so their union moves nothing.
            stay = compared[-1].mapPartitionsWithIndex(lambda own, blocks: (b for b in blocks if b[0] == own), True)
            move = compared[-1].mapPartitionsWithIndex(lambda own, blocks: (b for b in blocks if b[0] != own))
            resident = stay.union(move.partitionBy(tasks))
    for old in compared:
        old.unpersist()
    return books


def _compared(resident: RDD, books: np.ndarray, salts: int, tasks: int) -> RDD:
    """Members of every owner with their nearest entries, in blocks by their next owner."""
    def run(blocks: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
        members = _joined(blocks, books).copy()
        for position in range(len(books)):
            here = members["position"] == position
            members["entry"][here] = nearest(members["part"][here].astype(np.float64), books[position])[0]
        return _dealt(members, salts, tasks)

    return resident.mapPartitions(run, preservesPartitioning=True)


def encode(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``code`` (two hex digits per part) and ``error`` (squared distance in units) for the vector column.

    Rows whose vector is unusable or of another length are dropped.
    """
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    parts, _, width = books.shape
    usable = vectors.where(kept_vector(F.col(vector_col)) & (F.size(vector_col) == parts * width)).select(*others, vector_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _matrix(batch.column(len(others))).reshape(batch.num_rows, parts, width)
            found = [nearest(cut[:, k], books[k]) for k in range(parts)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            error = np.minimum(sum(distance for _, distance in found), 2.0 ** 62).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([row.tobytes().hex() for row in codes], pa.string()),
                                              pa.array(error)], [*others, "code", "error"])

    schema = usable.drop(vector_col).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema
    for field in schema:
        field.nullable = True
    return usable.mapInArrow(run, schema)


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, bytes.fromhex(code))]) / SCALE


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all components in whole units, by part, entry and place."""
    return hashlib.sha256(",".join(str(int(x)) for x in books.reshape(-1)).encode()).hexdigest()
