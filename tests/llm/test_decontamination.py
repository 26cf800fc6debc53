"""Edited copies of items, against a plain edit distance."""

import random

import pytest

from pricelake.llm import decontamination as d


def plain_nearest(pattern, words):
    """Smallest word edit distance of the pattern to any run of words."""
    row = [0] * (len(words) + 1)
    for i, p in enumerate(pattern, 1):
        before, row = row, [i]
        for j, w in enumerate(words, 1):
            row.append(min(before[j - 1] + (p != w), before[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("seed", range(40))
def test_bit_parallel_distance(seed):
    rng = random.Random(seed)
    pattern = rng.choices("abcde", k=rng.randint(1, 90))
    words = rng.choices("abcdef", k=rng.randint(0, 120))
    masks = {}
    for i, p in enumerate(pattern):
        masks[p] = masks.get(p, 0) | 1 << i
    assert d.nearest(masks, len(pattern), words)[0] == plain_nearest(pattern, words)


def test_finds_every_copy_within_the_budget():
    rng = random.Random(1)
    names = [f"w{k}" for k in range(3000)]
    items = [(k, " ".join(rng.sample(names, rng.randint(5, 60))).encode()) for k in range(30)]
    matcher = d.Matcher(items)
    for key, text in items:
        words = text.decode().split()
        budget = len(words) // 5
        for edits in (0, budget, 2 * budget + 2):
            copy = list(words)
            for place in sorted(rng.sample(range(len(copy)), min(edits, len(copy))), reverse=True):
                kind = rng.randrange(3)
                copy[place:place + (kind != 1)] = [] if kind == 0 else ["new"]
            around = rng.sample(names, 50)
            doc = around[:25] + copy + around[25:]
            found = {k: distance for k, distance, *_ in matcher.find(" ".join(doc).encode())}
            want = plain_nearest(words, doc)
            assert found.get(key) == (want if want <= budget else None)


def test_case_punctuation_and_odd_texts(spark):
    item = "The quick brown fox jumps over the lazy dog near the river"
    rows = [(1, f"Before. THE quick, brown fox — jumps over the lazy dog\nnear the river! After"), (2, "The quick brown fox sleeps"),
            (3, None), (4, ""), (None, item), (5, item[:-6] + " sea"), (1, "nothing here"), (6, "x" * 200_000)]
    docs = spark.createDataFrame([(i, t, "y") for i, t in rows], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(10, item), (11, None), (12, "of the"), (13, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in d.find_leaks(docs, items).collect()}
    assert found == {(1, 10, 0), (None, 10, 0), (5, 10, 1)}
    assert sorted((r.doc_id or 0) for r in d.drop_leaks(docs, items).collect()) == [1, 2, 3, 4, 6]
    assert d.find_leaks(docs, items.limit(0)).count() == 0 and d.find_leaks(docs.limit(0), items).count() == 0


def test_many_items_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_BYTES", 100)
    texts = [" ".join(f"{w}{k}" for w in "alpha beta gamma delta epsilon zeta".split()) for k in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = docs.toDF("item_id", "text")
    assert {(r.doc_id, r.item_id) for r in d.find_leaks(docs, items).collect()} == {(k, k) for k in range(12)}
