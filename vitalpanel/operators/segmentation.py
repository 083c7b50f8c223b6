"""Division of a count series into regimes of constant rate, by exact search with pruning."""

from __future__ import annotations

import math

import numpy as np

#: Total costs that differ by less count as equal.
TIE = 1e-9


def regime_starts(counts: np.ndarray, exposure: np.ndarray) -> list[int]:
    """Where each regime begins in the division with the least total cost.

    A regime's cost is the Poisson deviance of its counts from one rate per exposure, and every change costs 2 ln(N) more.
    Ties take fewer changes, then the earlier first change. Cutting a regime never raises its cost, so a start that is
    already beaten by more than the price of a change never comes back and is dropped.
    """
    size = len(counts)
    counts, exposure = np.asarray(counts, float), np.asarray(exposure, float)
    detail = np.where(counts > 0, counts * np.log(np.maximum(counts, 1) / exposure), 0.0)
    logs, events, people = (np.concatenate([[0.0], np.cumsum(column)]) for column in (detail, counts, exposure))

    def cost(start: int, end: int) -> float:
        total = events[end] - events[start]
        return 2 * (logs[end] - logs[start] - total * math.log(total / (people[end] - people[start]))) if total > 0 else 0.0

    price = 2 * math.log(size)
    # Of the best division of the months before each end: its cost, changes, first change and last regime's start.
    best = [(-price, -1, 0, 0)]
    open_starts = [0]
    for end in range(1, size + 1):
        ways = []
        for start in open_starts:
            before, changes, first, _ = best[start]
            ways.append((before + cost(start, end) + price, changes + 1, first if changes > 0 else start, start))
        least = min(way[0] for way in ways)
        best.append(min((way for way in ways if way[0] <= least + TIE), key=lambda way: way[1:]))
        open_starts = [way[3] for way in ways if way[0] - price <= least + TIE] + [end]
    starts, end = [], size
    while end > 0:
        end = best[end][3]
        starts.append(end)
    return starts[::-1]
