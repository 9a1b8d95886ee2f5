"""Finding incidents that preceded others close by, against plain comparison; all points are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.operators import preceding


@pytest.mark.parametrize("pairs", [7, 2_000_000])
def test_pairs_equal_those_of_a_plain_comparison(monkeypatch, pairs):
    monkeypatch.setattr(preceding, "PAIRS", pairs)
    rng = np.random.default_rng(3)

    def points(n):
        return np.column_stack([rng.integers(0, 3, n), rng.integers(-8, 8, n) * 100.0, rng.integers(-8, 8, n) * 100.0, rng.integers(0, 40, n)])

    earlier, later = points(400), points(300)
    found = [(i, j) for part in preceding.preceding_pairs(earlier, later, 200.0, 14) for i, j in zip(*map(np.ndarray.tolist, part))]
    days = later[:, None, 3] - earlier[:, 3]
    close = ((later[:, None, 1:3] - earlier[:, 1:3]) ** 2).sum(axis=2) <= 200.0**2
    want = np.argwhere(close & (later[:, None, 0] == earlier[:, 0]) & (days >= 1) & (days <= 14))
    assert sorted(found) == [tuple(pair) for pair in want.tolist()] and len(found) > 100
