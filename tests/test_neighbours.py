"""Nearest incidents, density maps and matched game days against plain computations; planted values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import neighbours


def test_nearest_incidents_across_tiles(spark):
    # Made-up places on a lattice, so that many are equally far, and a dense corner; tiles hold about ten incidents.
    at = [(i % 20, i // 20) for i in range(400)] + [(i % 10 / 50, i // 10 / 50) for i in range(100)]
    rows = [(f"{i * 7 % 500:03}", 39.3 + y / 1000, -76.6 + x / 1000, "ab"[i % 2]) for i, (x, y) in enumerate(at)]
    points = spark.createDataFrame(rows, "id string, lat double, lon double, name string")
    found = {(r.lat, r.lon): Counter(n.label for n in r.near) for r in neighbours.nearest_incidents(points, "name", 6, in_tile=10).collect()}
    x, y = (np.array(v) for v in zip(*points.select(*neighbours.plane_metres(F.col("lat"), F.col("lon"))).collect()))
    ids = np.array([r[0] for r in rows])
    for i, row in enumerate(rows):
        near = np.lexsort((ids, (x - x[i]) ** 2 + (y - y[i]) ** 2))[:7]
        assert found[row[1:3]] == Counter(rows[j][3] for j in near)


def plain_effects(incidents, games):
    days = defaultdict(Counter)
    for district, ds in incidents:
        days[district][ds] += 1
    every = {ds for _, ds in incidents}
    span = {min(every) + dt.timedelta(days=i) for i in range((max(every) - min(every)).days + 1)}
    pairs = {g: [m for w in range(-4, 5) if w and (m := g + dt.timedelta(days=7 * w)) in span - games] for g in games & span}
    pairs = {g: m for g, m in pairs.items() if m}
    n = len(pairs)
    return {
        d: (n, sum(c[g] for g in pairs) / n, sum(sum(c[x] for x in m) / len(m) for m in pairs.values()) / n) if n else (0, None, None)
        for d, c in days.items()
    }
