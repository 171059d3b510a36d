"""Cover trees over unit vectors, and all pairs of two trees within a distance."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Distances nearer to each other than this are told apart by the exact cosine alone.
MARGIN = 1e-6


@dataclass
class Node:
    """The vectors ``low`` to ``high`` of a tree, all within ``radius`` of the first."""

    low: int
    high: int
    radius: float
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """Nested groups of vectors whose radii at least halve from level to level.

    ``order`` sorts the given unit vectors so that each node is a range; a
    node's centre is its first vector and also the centre of its first child.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.arange(len(vectors))
        self.root = self._grow(0, len(vectors), 2.0)
        self.vectors = vectors[self.order]

    def _distances(self, centre: int, others: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, 2 - 2 * (self.vectors[others] @ self.vectors[centre])))

    def _grow(self, low: int, high: int, reach: float) -> Node:
        members = self.order[low:high]
        radius = float(self._distances(members[0], members).max()) if high - low > 1 else 0.0
        node = Node(low, high, radius)
        if radius <= MARGIN:
            return node
        while reach / 2 >= radius:
            reach /= 2
        left, groups = members, []
        while len(left):
            near = self._distances(left[0], left) <= reach / 2
            near[0] = True
            groups.append(left[near])
            left = left[~near]
        self.order[low:high] = np.concatenate(groups)
        for group in groups:
            node.children.append(self._grow(low, low + len(group), reach / 2))
            low += len(group)
        return node


@dataclass
class Links:
    """How many vectors each one is linked with, and pairs that connect the same vectors."""

    counts: np.ndarray
    pairs: list[np.ndarray]

    def add(self, a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> None:
        np.add.at(self.counts, a, weights[b])
        np.add.at(self.counts, b, weights[a])
        self.pairs.append(np.stack((a, b)))

    def add_all(self, a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> None:
        """Link each of ``a`` with each of ``b``, which are equal or have nothing in common."""
        if a[0] == b[0]:
            self.counts[a] += weights[a].sum() - weights[a]
        else:
            self.counts[a] += weights[b].sum()
            self.counts[b] += weights[a].sum()
            self.pairs.append(np.stack((b, np.full(len(b), a[0]))))
        self.pairs.append(np.stack((a, np.full(len(a), b[0]))))


def near_pairs(first: CoverTree, second: CoverTree | None, cosine: float, weights: np.ndarray) -> Links:
    """Link the vectors of two trees, or of one, whose cosine reaches ``cosine``.

    Both trees are descended together. Two nodes whose centres are further
    apart than the distance sought and both radii have no pair to offer; two
    nodes that lie within the distance entirely are linked as a whole.
    Vectors are numbered as given, those of the second tree after those of
    the first; ``weights`` says how many copies each one stands for.
    """
    within = float(np.sqrt(2 - 2 * cosine))
    links = Links(np.zeros(len(weights), np.int64), [])
    alone = second is None
    second = first if alone else second
    shift = 0 if alone else len(first.order)
    waiting = [(first.root, second.root)]
    while waiting:
        a, b = waiting.pop()
        same = alone and a is b
        own, others = a.children or [a], b.children or [b]
        if same and not a.children:
            if a.high - a.low > 1:
                members = first.order[a.low : a.high]
                links.add_all(members, members, weights)
            continue
        lows, other_lows = np.array([n.low for n in own]), np.array([n.low for n in others])
        cosines = first.vectors[lows] @ second.vectors[other_lows].T
        apart = np.sqrt(np.maximum(0.0, 2 - 2 * cosines))
        reach = np.array([n.radius for n in own])[:, None] + np.array([n.radius for n in others])
        size = np.array([n.high - n.low for n in own])[:, None] * np.array([n.high - n.low for n in others])
        near = apart - reach <= within + MARGIN
        if same:
            near = np.triu(near)
        single = near & (size == 1) & (cosines >= cosine)
        if same:
            np.fill_diagonal(single, False)
        i, j = np.nonzero(single)
        if len(i):
            links.add(first.order[lows[i]], second.order[other_lows[j]] + shift, weights)
        for i, j in zip(*np.nonzero(near & (size > 1))):
            x, y = own[i], others[j]
            if x is not y and apart[i, j] + reach[i, j] <= within - MARGIN:
                links.add_all(first.order[x.low : x.high], second.order[y.low : y.high] + shift, weights)
            elif x is y or x.children or y.children:
                waiting.append((x, y))
            else:
                p, q = np.nonzero(first.vectors[x.low : x.high] @ second.vectors[y.low : y.high].T >= cosine)
                if len(p):
                    links.add(first.order[x.low + p], second.order[y.low + q] + shift, weights)
    return links
