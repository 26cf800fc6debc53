"""Fingerprints, BK-trees and groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pricelake.llm import simhash_dedup as s
from pricelake.llm.bktree import Forest
from pricelake.llm.components import connected_components


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "One TWO three", "a b c d", "É b c d e", "x " * 700, "p q r s t u v w x y z " * 40])
def test_fingerprint_matches_its_definition(text):
    assert s.fingerprint(text.encode()) & (2 ** 64 - 1) == plain_fingerprint(text)


def clustered(rng, centres, each):
    out = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        out |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(each)}
    return sorted(out)


def brute_groups(prints, radius=4):
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= radius:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {frozenset(q for q in prints if root(q) == r) for r in {root(p) for p in prints}}


def test_tree_search_finds_exactly_the_near_ones():
    rng = random.Random(3)
    prints = np.array(clustered(rng, 6, 30), np.uint64)
    groups = np.arange(len(prints)) % 3
    forest = Forest(prints, groups)
    q, node = forest.search(prints, groups, 4)
    want = {(i, j) for i in range(len(prints)) for j in range(len(prints))
            if groups[i] == groups[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= 4}
    assert set(zip(q.tolist(), node.tolist())) == want


@pytest.mark.parametrize("count", [100, 10 ** 7, 10 ** 10])
def test_near_fingerprints_agree_on_some_mask(count):
    rng = random.Random(count)
    masks = [m & (2 ** 64 - 1) for m in s.agreeing_masks(count)]
    for _ in range(200):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(flips & m == 0 for m in masks)


@pytest.mark.parametrize("block", [4096, 16])
def test_links_join_the_same_groups_as_all_pairs(spark, block):
    prints = clustered(random.Random(7), 5, 60)
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    found = connected_components(s.near_links(table, len(signed), block=block)).collect()
    root = {r.node: r.root for r in found}
    groups = {frozenset(p for p, q in zip(prints, signed) if root.get(q, q) == r) for r in {root.get(q, q) for q in signed}}
    assert groups == brute_groups(prints)


def test_components_of_long_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 40)] + [(7, 7), (500, 499)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(101, 161)}, **{k: 1 for k in range(2, 40)}, 500: 499}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_and_survivors(spark):
    base = [f"word{k}" for k in range(300)]
    near = base[:150] + ["changed"] + base[151:]
    other = [f"other{k}" for k in range(300)]
    rows = [(5, " ".join(base)), (3, " ".join(near)), (9, " ".join(base).upper()), (7, " ".join(other)), (8, None), (6, ""), (4, " \n"),
            (None, " ".join(other)), (7, " ".join(other))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = {(r.doc_id, r.component_id) for r in s.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 4), (6, 4), (4, 4), (None, 7)}
    kept = s.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 4, 7]
    assert s.near_duplicates(docs.limit(0)).count() == 0


def test_an_id_on_different_texts_keeps_one_row_of_each_group(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(300)) for name in ("one", "two", "three"))
    rows = [(3, one), (7, one), (7, two), (9, two), (7, three), (7, three), (8, three)]
    kept = s.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(3, one), (7, two), (7, three)])
