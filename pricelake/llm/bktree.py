"""BK-trees over 64-bit fingerprints, as flat arrays that numpy searches in batches.

A node's children are keyed by their Hamming distance to it.  By the triangle
inequality a search of radius r around q needs only the children whose key
lies within r of the node's own distance to q.
"""

from __future__ import annotations

import numpy as np

KEYS = 65  # distances between 64-bit fingerprints: 0 to 64


class Forest:
    """One BK-tree per group of fingerprints, all built and searched together."""

    def __init__(self, prints: np.ndarray, groups: np.ndarray):
        """``prints``: distinct fingerprints within each group; ``groups``: the group of each, from 0."""
        self.prints = prints
        self.roots = np.unique(groups, return_index=True)[1]
        at = self.roots[groups]                       # the node under which each fingerprint still looks for its place
        waiting = np.setdiff1d(np.arange(len(prints)), self.roots, assume_unique=True)
        keys, children = [], []
        while waiting.size:
            distance = np.bitwise_count(prints[waiting] ^ prints[at[waiting]])
            edge, first, of = np.unique(at[waiting] * KEYS + distance, return_index=True, return_inverse=True)
            placed = waiting[first]                   # the first to arrive at an edge becomes the child there
            keys.append(edge)
            children.append(placed)
            at[waiting] = placed[of]
            waiting = np.delete(waiting, first)
        keys = np.concatenate(keys) if keys else np.empty(0, np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.children = np.concatenate(children)[order] if children else np.empty(0, np.int64)

    def search(self, queries: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) within ``radius``, each query against the tree of its group."""
        query, node = np.arange(len(queries)), self.roots[groups]
        found = []
        while query.size:
            distance = np.bitwise_count(queries[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            first = np.searchsorted(self.keys, node * KEYS + np.maximum(distance - radius, 0))
            last = np.searchsorted(self.keys, node * KEYS + np.minimum(distance + radius, KEYS - 1), side="right")
            count = last - first
            query = np.repeat(query, count)
            steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            node = self.children[np.repeat(first, count) + steps]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (query, node)


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Links (x, smallest reachable) that join the same of ``n`` items as the links (a, b) do."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = parent[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return [(x, root(x)) for x in parent]
