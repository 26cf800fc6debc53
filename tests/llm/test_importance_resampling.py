"""Checksums of spans and resampled documents against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pricelake.llm import importance_resampling as r
from pricelake.llm.span_crc import BLOCK, crc32_spans


def test_checksums_of_spans_of_all_lengths():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 300_000).astype(np.uint8)
    lengths = np.concatenate([np.arange(1, 4 * BLOCK), [5000, 299_000]])
    starts = np.array([rng.integers(0, len(data) - n + 1) for n in lengths])
    for some in (lengths <= BLOCK, lengths > 0):
        found = crc32_spans(data, starts[some], starts[some] + lengths[some])
        assert found.tolist() == [zlib.crc32(data[s:s + n].tobytes()) for s, n in zip(starts[some], lengths[some])]


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def plain_resample(docs, target, percent, buckets):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    corpus = Counter(bucket(f) for _, text in docs for f in plain_features(text)[1])
    wanted = Counter(bucket(f) for text in target for f in plain_features(text)[1])
    size, goal = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (size + buckets) / ((corpus[b] + 1) * (goal + buckets))))
    rows = []
    for i, text in docs:
        words, found = plain_features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(words)))
    long = sorted((-score, i) for i, _, _, score, words in rows if words >= 20)
    rank = {i: k + 1 for k, (_, i) in enumerate(long[:percent * len(long) // 100])}
    return {row[0]: (*row[1:4], rank.get(row[0])) for row in rows}


def test_resampling_equals_the_plain_version(spark):
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta-2", "ÄÖ", "naïve", "42", "x" * 90, "b_c", "Ünïcode", "\x00nul", "中文", "the", "the", "the"]
    texts = [rng.choice([" ", "\n", ", "]).join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "...", "one", "Word " * 60_000, "y" * 200_000, texts[0], texts[0]]
    docs = list(enumerate(texts))
    target = ["naïve 中文 42", None, "alpha beta 2 the"]
    table = spark.createDataFrame([(i, text, 1, "x") for i, text in docs], "doc_id long, text string, score int, rank string")
    found = r.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, buckets=500)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == plain_resample(docs, target, 30, 500)


def test_documents_like_the_target_are_drawn_first(spark):
    rng = random.Random(3)
    speak = lambda words: " ".join(rng.choices(words, k=40))
    near, far = "metal price copper zinc nickel".split(), "soup bread cheese onion".split()
    docs = spark.createDataFrame([(k, speak(near if k % 10 == 0 else far)) for k in range(1000)], "doc_id long, text string")
    found = r.resample(docs, spark.createDataFrame([(speak(near),)], "text string")).where("rank is not null").collect()
    assert sorted(row.rank for row in found) == list(range(1, 51)) and all(row.doc_id % 10 == 0 for row in found)


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "a b"), (3, "a b"), (3, "a b")]])
def test_empty_tables_null_and_repeated_ids(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = r.resample(docs, docs.limit(0).select("text"), percent=100, min_words=2).collect()
    assert len(found) == len(rows) and sorted(row.rank for row in found if row.rank) == list(range(1, len(rows)))
