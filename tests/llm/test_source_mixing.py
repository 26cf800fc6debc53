"""Targets and systematic sampling against plain versions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricelake.llm import source_mixing as m


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight; cap; share the excess among the rest until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    capped, left = {}, set(names)
    while left:
        rest = sum(sizes.values()) - sum(capped.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s for s in left if share[s] > most * sizes[s] + 1e-9}
        if not over:
            return capped | share
        capped |= {s: most * sizes[s] for s in over}
        left -= over
    return capped


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 500, None: 3}, {"a": 2, "b": 1, "c": 900, "d": 5},
                                   {"only": 7}, {None: 0}, {"a": 0, "b": 10}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {r.source: r.target for r in m.source_targets(table).collect()} == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets_and_is_repeatable(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice(["big", "big", "big", "b", "c", None]), " ".join(["w"] * rng.randint(0, 300)), "x") for k in range(3000)]
    rows += [(5000, "c", None, "x"), (5001, "c", "", "x"), (None, "b", "one two", "x"), (7, "b", "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    size = m.word_count(F.col("text"))
    first = m.mix(docs, size).select("doc_id", "source", "size", "target", "copies").collect()
    again = m.mix(docs.repartition(13), size).select("doc_id", "source", "size", "target", "copies").collect()
    assert len(first) == len(rows) and sorted(first, key=str) == sorted(again, key=str)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in first:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 300 for s in sizes)
    mixed = m.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in first)
    assert m.mixed_documents(docs.limit(0)).count() == 0


def test_mixed_documents_keep_columns_named_like_those_of_the_mix(spark):
    rows = [(k, "ab"[k % 2], "word " * (k % 7), 777, 9, "x") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, Size int, copies int, target string")
    mixed = m.mixed_documents(docs)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) <= set(rows)
