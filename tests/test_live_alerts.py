"""Live near-repeat alerts against a plain search, however the stream is cut; all records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from blotter.schemas import FEED_COLUMNS
from blotter.sources.workspace import new_work_path
from blotter.streaming import alerts

DAY = dt.date(2015, 3, 1)


def record(day, metres_north, arrival_days, kind="THEFT", code="1"):
    """A feed record at a place north of the centre, reported some days after DAY."""
    when = DAY + dt.timedelta(days=day)
    values = dict.fromkeys(FEED_COLUMNS) | {
        "crimedate": f"{when.month}/{when.day}/{when.year}", "crimecode": code, "description": kind,
        "latlon": f"({39.2935 + metres_north / 111195.08:.9f}, -76.5864)",
    }
    return (*values.values(), dt.datetime.combine(DAY, dt.time(1)) + dt.timedelta(days=arrival_days))


def plain_alerts(rows):
    first = {}
    for *content, arrived in rows:
        first[tuple(content)] = min(arrived, first.get(tuple(content), arrived))
    incidents = []
    for content, arrived in first.items():
        month, day, year = map(int, content[0].split("/"))
        ds = dt.date(year, month, day)
        if content[4] and 0 <= (arrived.date() - ds).days <= 14:
            incidents.append((content, arrived, ds, float(content[10][1:].split(",")[0]) * 111195.08))
    found = set()
    for content, arrived, ds, north in incidents:
        causes = [a for c, a, d, n in incidents if c[4] == content[4] and 1 <= (ds - d).days <= 14 and abs(n - north) <= 200]
        if causes:
            found.add((*content, max(arrived, min(causes))))
    return found


def streamed(spark, rows, cuts):
    root = new_work_path(spark, "alerts")
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", received_at timestamp_ntz"
    rows = sorted(rows, key=lambda r: r[-1])
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[a:b], schema).coalesce(1).write.parquet(f"{root}/landing/{i}")
        alerts.run_near_repeat_alerts(
            spark, f"{root}/landing", spark.createDataFrame([], schema).schema, f"{root}/checkpoint", f"{root}/out", state_partitions=2
        )
    found = [tuple(r) for r in alerts.near_repeat_alerts_result(spark, f"{root}/out").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_alerts_do_not_depend_on_stops(spark):
    rng = random.Random(4)
    rows = [record(d := rng.randrange(60), rng.randrange(0, 6000, 90), d + rng.choice([0, 1, 3, 9, 14, 20]), rng.choice(["THEFT", "ARSON"]), str(i)) for i in range(250)]
    rows += [(*r[:-1], r[-1] + dt.timedelta(days=2)) for r in rows[:60]]
    want = plain_alerts(rows)
    assert len(want) > 50
    assert streamed(spark, rows, []) == want
    assert streamed(spark, rows, [40, 41, 150, 280]) == want


def test_late_early_and_repeated_reports(spark):
    rows = [
        record(0, 0, 5),  # reported after the incident that it precedes
        record(3, 150, 3),
        record(3, 150, 4),  # the same text again
        record(5, 5000, 3),  # reported before its day, then again after it
        record(5, 5000, 6),
        record(8, 5000, 9),
        record(20, 0, 35),  # reported too late to count
        record(22, 0, 23),
        record(40, 0, 40, kind=None),
        record(41, 0, 41, kind=None),
    ]
    found = streamed(spark, rows, [2, 5])
    assert found == plain_alerts(rows) == {(*rows[1][:-1], rows[0][-1])}


def test_categories_share_the_state_of_their_square(spark):
    """A record at the edge of two squares goes to both, in its own fortnight and the next; a category needs no group of its own."""
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", received_at timestamp_ntz"
    rows = [record(0, 1000, 1, kind=f"KIND {i}", code=str(i)) for i in range(40)]
    watched = alerts._watched(spark.createDataFrame(rows, schema), 200.0, 14, 14, 10_000.0)
    assert watched.count() == 4 * watched.where("record IS NOT NULL").count() == 160
    assert watched.select(*alerts.KEYS).distinct().count() == 4
