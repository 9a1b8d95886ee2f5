"""The space-time scan against a plain search, a planted cluster and random incidents; all incidents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from blotter.operators import clusters

FIRST = dt.date(2014, 1, 1)


def plain_scan(incidents):
    """Every cylinder from its definition, highest first, without those that share a cell with one taken."""
    total = len(incidents)
    cells, weeks = Counter(c for c, _ in incidents), Counter(w for _, w in incidents)
    both = Counter(incidents)
    rows = []
    for col, row in cells:
        for radius in (0, 1800, 3600):
            near = {c for c in cells if math.hypot((c[0] - col) * 500 * 3**0.5, (c[1] - row) * 1500) <= radius}
            for start in range(min(weeks) - 3, max(weeks) + 1):
                for length in range(1, 5):
                    span = range(start, start + length)
                    n = sum(both[c, w] for c in near for w in span)
                    expected = sum(cells[c] for c in near) * sum(weeks[w] for w in span) / total
                    if n > expected:
                        rest = (total - n) * math.log((total - n) / (total - expected)) if n < total else 0
                        rows.append((-round(n * math.log(n / expected) + rest, 9), radius, length, start, col, row, n, near))
    taken, kept = set(), set()
    for score, radius, length, start, col, row, n, near in sorted(rows, key=lambda r: r[:6]):
        if score < 0 and not near & taken:
            taken |= near
            kept.add((col, row, radius, start, length, n, -score))
    return kept


def scattered(seed, n, weeks=60, size=6):
    rng = np.random.default_rng(seed)
    cells = [(2 * int(a) + int(b) % 2, int(b)) for a, b in zip(rng.integers(0, size, n), rng.integers(0, size, n))]
    return list(zip(cells, (2300 + rng.integers(0, weeks, n)).tolist()))


def test_chances_equal_those_of_shuffled_incidents():
    incidents = scattered(7, 200, weeks=20, size=4)
    cells, cell = np.unique([c for c, _ in incidents], axis=0, return_inverse=True)
    weeks, week = np.unique([w for _, w in incidents], return_inverse=True)
    reach, rng = clusters.reached(cells, 1800), np.random.default_rng(1)
    highest = []
    for draw in range(2):
        scores = []
        for _ in range(600):
            counts = np.zeros((len(cells), len(weeks)), dtype=np.int64)
            np.add.at(counts, (cell.ravel(), rng.permutation(week)), 1)
            if draw:
                counts = clusters.shuffled_counts(counts.sum(axis=1), counts.sum(axis=0), rng)
            scores.append(clusters.scan_scores(counts, weeks, reach)[0].max())
        highest.append(np.percentile(scores, [25, 50, 75, 95]))
    assert np.allclose(*highest, rtol=0.07)
