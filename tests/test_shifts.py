"""Level shifts against a search over all ways to cut, and planted shifts; all counts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np

from blotter.operators import shifts


def plain_periods(n, city):
    weeks, options = len(n), []
    for size in range(weeks):
        for cuts in itertools.combinations(range(1, weeks), size):
            edges = [0, *cuts, weeks]
            parts = [(sum(n[a:b]), sum(city[a:b])) for a, b in zip(edges, edges[1:])]
            value = sum(2 * k * math.log(k / c) for k, c in parts if k) - 3 * math.log(weeks) * size
            options.append((-round(value, 7), size, cuts))
    return [0, *min(options)[2]]


def test_cuts_equal_a_search_over_all():
    rng = np.random.default_rng(9)
    for _ in range(60):
        city = rng.integers(1, 60, 10)
        n = rng.binomial(city, np.repeat(rng.random(2), 5))
        assert shifts.best_periods(n, city) == plain_periods(n.tolist(), city.tolist())
    assert shifts.best_periods(np.array([0]), np.array([4])) == [0]
    assert shifts.best_periods(np.full(300, 2), np.full(300, 7)) == [0]


def test_planted_shift_is_found(spark):
    rng, first, rows = np.random.default_rng(10), dt.date(2014, 1, 6), []
    for week in range(80):
        ds = first + dt.timedelta(days=7 * week + int(rng.integers(0, 7)))
        season = 1 + week % 40 / 20
        for district, rate in (("A", 10 if week < 50 else 30), ("B", 20), (None, 20)):
            rows += [(district, None, f"{ds.month}/{ds.day}/{ds.year}")] * rng.poisson(rate * season)
    incidents = spark.createDataFrame(rows + [("A", "rare", "1/7/2014")] * 3, "district string, description string, crimedate string")
    found = shifts.level_shifts(incidents).collect()
    mine = sorted((r.first_week, r.last_week) for r in found if r.district == "A" and r.description is None)
    assert len(mine) == 2 and abs((mine[1][0] - first).days // 7 - 50) <= 1 and mine[1][1] == first + dt.timedelta(days=7 * 79)
    assert [(r.n, r.n_city, r.share) for r in found if r.description == "rare"] == [(3, 3, 1.0)]
    assert sum(r.n for r in found) == len(rows) + 3
