"""Suffix arrays by linear grouping: suffixes are grouped by their Lyndon prefix, then ordered."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (whole numbers) in lexicographic order.

    Groups begin as suffixes of one first symbol and are taken from the largest
    down. Each member points to the nearest earlier suffix of a smaller group; what
    is pointed to is that suffix's text followed by the group's, and moves to a new,
    larger group right after its own. At the end a group holds the suffixes that
    begin with the same Lyndon word. One pass from the least suffix up then orders
    the members of every group along the same pointers; nothing is renamed or sorted
    again.
    """
    n = len(symbols) + 1
    text = np.zeros(n, np.int64)  # the end is the least symbol
    text[:-1] = np.unique(symbols, return_inverse=True)[1] + 1
    by_symbol = np.argsort(text, kind="stable")
    ordered = text[by_symbol]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    start = first[text].tolist()
    size = np.zeros(n, np.int64)
    size[first] = np.diff(np.append(first, n))
    size = size.tolist()
    place = np.empty(n, np.int64)
    place[by_symbol] = np.arange(n)
    order, place, smaller = by_symbol.tolist(), place.tolist(), [-1] * n

    last = n - 1
    while last > 0:
        group = start[order[last]]
        pointed: dict[int, int] = {}
        for i in sorted(order[group : last + 1]) if last > group else (order[last],):
            p = i - 1
            while p >= 0 and start[p] >= group:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        # Those with more copies of the group's text behind them are larger.
        by_count: dict[int, list[int]] = {}
        for p, count in pointed.items():
            by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            moved = by_count[count]
            for p in moved:
                own = start[p]
                size[own] -= 1
                end, at = own + size[own], place[p]
                other = order[end]
                order[at], order[end], place[other], place[p] = other, p, at, end
            new = [start[p] + size[start[p]] for p in moved]
            for p, to in zip(moved, new):
                start[p] = to
                size[to] += 1
        last = group - 1

    free, result, placed = list(range(n)), [n - 1] * n, [False] * n
    for k in range(n):
        i = result[k] - 1
        while i >= 0 and not placed[i]:
            group = start[i]
            result[free[group]] = i
            free[group] += 1
            placed[i] = True
            i = smaller[i]
    return np.array(result[1:], np.int64)
