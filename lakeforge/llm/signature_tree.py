"""Similar sets in one task, found by walking a tree of signatures against itself.

Leaves hold a few sets, and every node a bitmap of all tokens below it and the
range of set sizes. A pair of nodes is skipped if no two of their sets can reach
the wanted similarity: because the sizes are too far apart, or because the
bitmaps have too few tokens in common. It is also skipped once all sets below it
are known to be connected, so a group of near copies costs little more than one
comparison for each set. What remains is compared exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FANOUT = 8


class Node(NamedTuple):
    first: int
    last: int
    least: int
    most: int
    bits: np.ndarray
    children: list


class Links:
    """Which sets are connected so far."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y


def reaches(overlap, total, percent: int):
    """Whether ``overlap`` common tokens make two sets of ``total`` tokens similar enough."""
    return 100 * overlap >= percent * (total - overlap)


def _build(tokens: np.ndarray, at: np.ndarray, sizes: np.ndarray, width: int) -> Node:
    level = []
    for a in range(0, len(sizes), FANOUT):
        b = min(a + FANOUT, len(sizes))
        flags = np.zeros(width, dtype=bool)
        flags[tokens[at[a]:at[b]]] = True
        level.append(Node(a, b, int(sizes[a:b].min()), int(sizes[a:b].max()), np.packbits(flags), []))
    while len(level) > 1:
        level = [Node(g[0].first, g[-1].last, min(n.least for n in g), max(n.most for n in g),
                      np.bitwise_or.reduce([n.bits for n in g]), g)
                 for g in (level[k:k + FANOUT] for k in range(0, len(level), FANOUT))]
    return level[0]


def similar_sets(sets: list[np.ndarray], percent: int, labels: list | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    Sets are arrays of distinct integers. Two are similar if their intersection
    is at least ``percent`` hundredths of their union. Sets with equal
    ``labels`` count as connected from the start. There are fewer pairs than sets.
    """
    if len(sets) < 2:
        return []
    whole = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, count = np.unique(whole, return_inverse=True, return_counts=True)
    shared = count[number] > 1
    dense = (np.cumsum(count > 1) - 1)[number[shared]]
    owner, width = owner[shared], int((count > 1).sum())
    lead = np.full(len(sets), width)
    np.minimum.at(lead, owner, dense)
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((sizes, lead))
    place = np.empty(len(sets), dtype=np.int64)
    place[order] = np.arange(len(sets))
    by_place = np.argsort(place[owner], kind="stable")
    tokens, sizes = dense[by_place], sizes[order]
    at = np.searchsorted(place[owner][by_place], np.arange(len(sets) + 1))

    links, found, mark = Links(len(sets)), [], np.zeros(width, dtype=bool)
    first_of: dict = {}
    for k, i in enumerate(order if labels is not None else []):
        links.join(first_of.setdefault(labels[i], k), k)
    done: set[int] = set()

    def connected(node: Node) -> bool:
        if id(node) not in done:
            root = links.find(node.first)
            if node.children:
                if not all(connected(c) and links.find(c.first) == root for c in node.children):
                    return False
            elif any(links.find(k) != root for k in range(node.first + 1, node.last)):
                return False
            done.add(id(node))
        return True

    stack = [(root := _build(tokens, at, sizes, width), root)]
    while stack:
        a, b = stack.pop()
        if connected(a) and connected(b) and links.find(a.first) == links.find(b.first):
            continue
        if 100 * a.most < percent * b.least or 100 * b.most < percent * a.least:
            continue
        if a is not b and not reaches(min(int(np.bitwise_count(a.bits & b.bits).sum()), a.most, b.most),
                                      a.least + b.least, percent):
            continue
        if a.children or b.children:
            if a is b:
                pairs = [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
            else:
                pairs = [(x, y) for x in a.children or [a] for y in b.children or [b]]
            stack += sorted(pairs, key=lambda p: p[0] is p[1])
            continue
        others = tokens[at[b.first]:at[b.last]]
        starts = at[b.first:b.last + 1] - at[b.first]
        for x in range(a.first, a.last):
            mine = tokens[at[x]:at[x + 1]]
            mark[mine] = True
            common = np.diff(np.concatenate(([0], np.cumsum(mark[others])))[starts])
            mark[mine] = False
            for k in np.flatnonzero(reaches(common, sizes[x] + sizes[b.first:b.last], percent)):
                if links.join(x, b.first + int(k)):
                    found.append((int(order[x]), int(order[b.first + k])))
    return found
