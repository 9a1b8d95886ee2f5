"""Feed reports checked by brute force in pandas."""

from __future__ import annotations

import math

import numpy as np

from blotter.functions.parsing import parse_crime_day
from blotter.operators.quality import delay_hours
from blotter.plans import feed
from blotter.sources.tables import read_table


def test_delay_quantiles_lie_within_the_rank_error(spark, sf001):
    got = {r.district: r for r in feed.approx_delay_quantiles(spark, sf001).collect()}
    rows = read_table(spark, sf001, "incident_feed")
    delays = rows.select("district", delay_hours("received_at", parse_crime_day("crimedate")).alias("d")).where("d IS NOT NULL").toPandas()
    groups: dict = {}
    for district, d in delays.itertuples(index=False):
        groups.setdefault(None if district is None or district != district else district, []).append(d)
    assert set(got) == set(groups)
    for key, values in groups.items():
        r = got[key]
        values = np.sort(np.asarray(values))
        n = len(values)
        assert r.n == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(np.isclose(values, v, rtol=0, atol=1e-9))[0] + 1
            assert len(ranks) > 0
            assert min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_delay_profile_sums_to_rows_with_a_day(spark, sf001):
    total = feed.arrival_delay_profile(spark, sf001).agg({"n": "sum"}).first()[0]
    rows = read_table(spark, sf001, "incident_feed").where(parse_crime_day("crimedate").isNotNull()).count()
    assert total == rows
