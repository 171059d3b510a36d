"""Cutting-stock plans by column generation.

Given how many items of each size there are, find patterns that fill bins of
a fixed capacity and how often to use each, so that few bins are needed. The
work depends on the number of sizes, never on the number of items.
"""

from __future__ import annotations

import numpy as np

#: Column generation ends when a bound proves the plan this near to the best one.
GAP = 1e-3
#: Patterns that may enter the plan from one run of the knapsack program.
TRIED = 40


def _best_values(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to ``capacity``, the most that items can be worth there and the last item taken (-1: none).

    Each item can be taken any number of times.
    """
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        fits = fitting[room]
        totals = best[room - sizes[:fits]] + values[:fits]
        at = totals.argmax()
        if totals[at] > best[room - 1]:
            best[room], taken[room] = totals[at], at
        else:
            best[room] = best[room - 1]
    return best, taken


def _pattern(first: int, taken: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable pattern that holds the item ``first``."""
    pattern, room = np.zeros(len(sizes)), capacity - int(sizes[first])
    pattern[first] = 1
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= int(sizes[taken[room]])
    return pattern


def _relaxed(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and fractional uses that pack all items into the fewest bins.

    The simplex method holds one pattern for each size. A knapsack program
    prices new patterns. As the plan's own prices swing widely, they are first
    drawn towards the steadiest prices so far, those that prove the highest
    lower bound for the number of bins; at the start, an item's share of a bin.
    """
    patterns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    uses = inverse @ counts
    steady, bound = sizes / capacity, float(sizes @ counts) / capacity
    while True:
        prices = inverse.sum(axis=0)
        improved = False
        for pull in (0.9, 0.6, 0.0):
            drawn = pull * steady + (1 - pull) * prices
            best, taken = _best_values(drawn, sizes, capacity)
            worth = drawn + best[capacity - sizes]
            if drawn @ counts / worth.max() > bound:
                steady, bound = drawn / worth.max(), float(drawn @ counts / worth.max())
            if uses.sum() <= bound * (1 + GAP):
                return patterns, uses
            for first in np.argsort(-worth)[:TRIED]:
                entering = _pattern(int(first), taken, sizes, capacity)
                if inverse.sum(axis=0) @ entering <= 1 + 1e-7:
                    continue
                improved = True
                change = inverse @ entering
                shrinking = np.flatnonzero(change > 1e-9)
                ratios = uses[shrinking] / change[shrinking]
                leaving = shrinking[ratios.argmin()]
                step = max(float(ratios.min()), 0.0)
                uses -= step * change
                uses[leaving] = step
                inverse[leaving] /= change[leaving]
                change[leaving] = 0
                inverse -= np.outer(change, inverse[leaving])
                patterns[:, leaving] = entering
            if improved:
                break
        if not improved:
            return patterns, uses


def _fullest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """A pattern of items that are left: the largest one and what fills the bin best beside it."""
    pattern = np.zeros(len(sizes), np.int64)
    largest = int(np.flatnonzero(left)[-1])
    pattern[largest] = 1
    room = capacity - int(sizes[largest])
    reached = np.full(room + 1, -1)
    reached[0] = len(sizes)
    for item in np.flatnonzero(left)[::-1]:
        size = int(sizes[item])
        for _ in range(min(int(left[item] - pattern[item]), room // size)):
            fresh = (reached[: room + 1 - size] >= 0) & (reached[size:] < 0)
            if not fresh.any():
                break
            reached[size:][fresh] = item
        if reached[room] >= 0:
            break
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        pattern[reached[at]] += 1
        at -= int(sizes[reached[at]])
    return pattern


def plan(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns as ``({size: items}, bins)`` that pack exactly ``counts[size]`` items of each size.

    The linear program's uses are rounded down; the items left over, at most
    a few for each pattern, are packed one bin at a time.
    """
    sizes = np.array(sorted(size for size, n in counts.items() if n), np.int64)
    if not len(sizes):
        return []
    left = np.array([counts[int(size)] for size in sizes], np.int64)
    patterns, uses = _relaxed(sizes, left.astype(float), capacity)
    found = []
    for column, bins in zip(patterns.T.round().astype(np.int64), np.floor(uses + 1e-6).astype(np.int64)):
        bins = min([int(bins), *(left[column > 0] // column[column > 0]).tolist()])
        if bins > 0:
            found.append((column, bins))
            left -= bins * column
    while left.any():
        column = _fullest(sizes, left, capacity)
        bins = int((left[column > 0] // column[column > 0]).min())
        found.append((column, bins))
        left -= bins * column
    return [({int(sizes[i]): int(column[i]) for i in np.flatnonzero(column)}, bins) for column, bins in found]
