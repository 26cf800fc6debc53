"""Codebooks against a plain version in whole numbers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import vector_codes as v

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=4, entries=256, rounds=4):
    """Codebooks, and code and error of each kept row, with Python integers."""
    cut = lambda x: [[math.floor(1024 * c) for c in x[k * len(x) // parts:(k + 1) * len(x) // parts]] for k in range(parts)]
    kept = sorted((i, cut(x)) for i, x in rows if x is not None and all(c is not None and math.isfinite(c) for c in x))
    books = [[x[k] for _, x in kept[:entries]] for k in range(parts)]
    best = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))
    for _ in range(rounds):
        for k in range(parts):
            members = {}
            for _, x in kept:
                members.setdefault(best(x[k], books[k])[1], []).append(x[k])
            for e, own in members.items():
                books[k][e] = [sum(c) // len(own) for c in zip(*own)]
    found = {}
    for i, x in kept:
        pairs = [best(x[k], books[k]) for k in range(parts)]
        found[i] = ("".join(f"{e:02x}" for _, e in pairs), sum(d for d, _ in pairs))
    return books, found


def vectors(n, seed=0, copies=0):
    rng = random.Random(seed)
    f32 = lambda x: float(np.float32(x))
    rows = [(k * 3, [f32(rng.gauss(0, 0.3)) for _ in range(8)]) for k in range(n)]
    same = [f32(rng.gauss(0, 0.3)) for _ in range(8)]
    return rows + [(10_000 + k, same) for k in range(copies)]


@pytest.mark.parametrize("n, copies, entries", [(700, 0, 16), (300, 400, 8), (5, 0, 256)])
def test_codes_equal_the_plain_version(spark, n, copies, entries):
    rows = vectors(n, copies=copies)
    rows += [(1, None), (4, [0.1] * 7 + [None]), (7, [float("nan")] * 8), (10, [float("inf")] + [0.0] * 7)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(i, x, 1, "old") for i, x in rows], SCHEMA).repartition(5)
    books = v.train(table, entries=entries)
    expected, codes = plain(rows, entries=entries)
    assert books.astype(int).tolist() == expected
    found = v.encode(table, books)
    assert set(found.columns) == {"vec_id", "label", "code", "error"}
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == codes


def test_a_decoded_vector_is_as_near_as_its_error_says(spark):
    rows = vectors(200)
    table = spark.createDataFrame([(i, x, 1, "") for i, x in rows], SCHEMA)
    books, original = v.train(table, entries=32), dict(rows)
    for r in v.encode(table, books).collect():
        units = np.floor(np.array(original[r.vec_id]) * 1024)
        assert ((v.decode(r.code, books) * 1024 - units) ** 2).sum() == r.error


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert v.train(empty) is None
    assert v.train(spark.createDataFrame([(1, None, 1, "")], SCHEMA)) is None
    rows = [(None, [3e38] * 8, None, ""), (None, [0.5] * 8, None, ""), (5, [0.5] * 8, 2, ""), (5, [0.5] * 8, 2, ""), (6, [1.0] * 4, 2, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = v.encode(table, v.train(table)).where(F.col("error") == 0).collect()
    assert len(found) == 4   # the vector of another length is not used
