"""Packing patterns for a histogram of item sizes: the cutting-stock problem.

Everything here works on size classes and their counts, never on items: the
input has at most `capacity` numbers, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many items of each size fill one bin of greatest total price
    (an unbounded knapsack, solved by dynamic programming over the capacity)."""
    worth = np.full(capacity, -np.inf)  # of an item of size 1, 2, ...
    worth[sizes - 1] = prices
    at = np.zeros(capacity, dtype=np.int64)
    at[sizes - 1] = np.arange(len(sizes))
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        gains = value[room - 1 :: -1] + worth[:room]
        best = gains.argmax()
        if gains[best] > value[room - 1]:
            value[room], last[room] = gains[best], best + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        size = last[room]
        if size:
            pattern[at[size - 1]] += 1
        room -= max(size, 1)
    return pattern


def fractional_patterns(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, gap: float = 0.001, rounds: int = 5000
) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, by column
    generation on the linear program; ends within `gap` of the optimum."""
    fill = capacity // sizes
    patterns = np.diag(fill).astype(np.int64)
    inverse = np.diag(1.0 / fill)
    uses = counts / fill
    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        new = best_pattern(sizes, prices, capacity)
        if prices @ new <= 1 + gap:  # no solution needs fewer than uses.sum() / (1 + gap) bins
            break
        column = inverse @ new
        ratios = np.full(len(sizes), np.inf)
        np.divide(uses, column, out=ratios, where=column > 1e-9)
        out = int(ratios.argmin())
        step = ratios[out]
        uses = np.maximum(uses - step * column, 0)
        uses[out] = step
        row = inverse[out] / column[out]
        inverse -= np.outer(column, row)
        inverse[out] = row
        patterns[:, out] = new
    return patterns, uses


def fill_rest(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Pack what whole uses of the patterns leave over, largest first, each
    bin filled with the largest sizes that still fit."""
    left, bins = counts.copy(), []
    order = np.argsort(-sizes)
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for i in order:
            n = min(left[i], room // sizes[i])
            pattern[i] += n
            room -= n * sizes[i]
        left -= pattern
        bins.append(pattern)
    return bins


def packing_plan(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(pattern, uses) pairs that hold exactly `counts` items of each size."""
    patterns, uses = fractional_patterns(sizes, counts, capacity)
    plan, left = [], counts.copy()
    for pattern, used in zip(patterns.T, np.floor(uses + 1e-6).astype(np.int64), strict=True):
        used = min(int(used), *(left[pattern > 0] // pattern[pattern > 0]))
        if used > 0:
            plan.append((pattern, used))
            left -= pattern * used
    return plan + [(pattern, 1) for pattern in fill_rest(sizes, left, capacity)]
