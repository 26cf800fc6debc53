"""Exact round trip of sharded records."""

from collections import Counter

import numpy as np
import pytest

from pricelake.llm import sharding as s


@pytest.mark.parametrize("rows, shards, bucket_bytes", [(1003, 8, 4000), (1003, 8, 10 ** 9), (5, 8, 100), (0, 8, 100), (64, 1, 500)])
def test_every_record_once_in_even_shards(spark, rows, shards, bucket_bytes):
    data = [(None if k % 50 == 3 else k // 2, None if k % 40 == 1 else "text " * (k % 30), k % 7) for k in range(rows)]
    docs = spark.createDataFrame(data, "doc_id long, text string, slot int")
    written = s.write_shards(docs, shards, bucket_bytes=bucket_bytes).select("doc_id", "text", "shard", "slot").collect()
    assert Counter((r.doc_id, r.text) for r in written) == Counter((i, t) for i, t, _ in data)
    counts = Counter(r.shard for r in written)
    assert all(0 <= k < shards for k in counts)
    assert max((counts[k] for k in range(shards)), default=0) - min(counts[k] for k in range(shards)) <= 1
    for k, n in counts.items():
        assert sorted(r.slot for r in written if r.shard == k) == list(range(n))


def test_order_is_random_and_repeatable(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(2000)], "doc_id long, text string")
    place = lambda df: {r.doc_id: (r.shard, r.slot) for r in s.write_shards(df, 4, bucket_bytes=9000).collect()}
    first, again = place(docs), place(docs.repartition(7))
    assert first == again
    order = np.array([shard * 500 + slot for _, (shard, slot) in sorted(first.items())])
    assert abs(np.corrcoef(order, np.arange(2000))[0, 1]) < 0.1


def test_permutation_is_complete():
    assert sorted(s.fisher_yates(1000, 3)) == list(range(1000))
