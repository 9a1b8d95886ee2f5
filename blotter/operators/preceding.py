"""Pairs of incidents of which one preceded the other close by, found in one task through a grid of small cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Pairs whose distances are computed at once.
PAIRS = 2_000_000
#: Metres by which cells are wider than the radius, so that rounding puts no neighbour two cells away.
SLACK = 0.001


def preceding_pairs(earlier: np.ndarray, later: np.ndarray, radius_m: float, window_days: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in `later`, in `earlier`) of all pairs with the earlier point 1 to `window_days` days before, within `radius_m`.

    Both have the columns kind (a whole number), x, y and day; only points of one kind
    are paired.  The earlier points are sorted by kind, cell and day, so that those
    of the window in each of the nine cells about a later point lie together.
    """
    if not len(earlier) or not len(later):
        return

    def placed(points: np.ndarray) -> np.ndarray:
        return np.floor(points / [1, radius_m + SLACK, radius_m + SLACK, 1]).astype(np.int64)

    a, b = placed(earlier), placed(later)
    # Room for the cells about the outermost points and for the days before the first.
    low = np.minimum(a.min(axis=0), b.min(axis=0)) - [0, 1, 1, window_days]
    a, b = a - low, b - low
    _, columns, rows, days = np.maximum(a.max(axis=0), b.max(axis=0)) + 2

    def key(kind, column, row, day):
        return ((kind * columns + column) * rows + row) * days + day

    keys = key(*a.T)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    for column in (-1, 0, 1):
        for row in (-1, 0, 1):
            today = key(b[:, 0], b[:, 1] + column, b[:, 2] + row, b[:, 3])
            first = np.searchsorted(keys, today - window_days)
            n = np.searchsorted(keys, today) - first
            asking = np.flatnonzero(n)
            ends = np.cumsum(n[asking])
            start = 0
            while start < len(asking):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS, side="right")))
                part = asking[start:stop]
                i = np.repeat(part, n[part])
                j = order[np.arange(len(i)) + np.repeat(first[part] - (ends[start:stop] - n[part] - done), n[part])]
                close = (earlier[j, 1] - later[i, 1]) ** 2 + (earlier[j, 2] - later[i, 2]) ** 2 <= radius_m**2
                yield i[close], j[close]
                start = stop
