"""Cleaning ETLs, content-derived ids and the incremental daily load."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from blotter.functions.parsing import content_digest
from blotter.operators import marks
from blotter.operators.clean import clean_feed, with_content_ids
from blotter.plans import feed as feed_jobs
from blotter.plans import loads, storage
from blotter.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, FEED_COLUMNS
from blotter.sources.tables import read_table
from blotter.sources.workspace import new_work_path
from tests.oracle import normalise

UUID_SHAPE = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def _expected_id(values, occurrence):
    text = json.dumps(list(values), ensure_ascii=False, separators=(",", ":")) + "#" + str(occurrence)
    h = hashlib.md5(text.encode("utf-8")).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_ids_follow_content_and_arrival_order(spark, sf0001):
    """Brute force: number equal rows by arrival in Python and rebuild every id."""
    feed = read_table(spark, sf0001, "incident_feed")
    got = with_content_ids(feed).collect()
    assert len(got) == feed.count()
    assert len({r.id for r in got}) == len(got)
    assert all(UUID_SHAPE.match(r.id) for r in got)
    groups = collections.defaultdict(list)
    for r in got:
        groups[tuple(r[c] for c in FEED_COLUMNS)].append(r)
    for content, rows in groups.items():
        rows.sort(key=lambda r: r.received_at)
        by_arrival = collections.defaultdict(set)
        want_by_arrival = collections.defaultdict(set)
        for k, r in enumerate(rows, start=1):
            by_arrival[r.received_at].add(r.id)
            want_by_arrival[r.received_at].add(_expected_id(content, k))
        assert by_arrival == want_by_arrival


def test_ids_do_not_depend_on_order_or_partitioning(spark, sf0001):
    feed = read_table(spark, sf0001, "incident_feed")
    first = {tuple(r) for r in with_content_ids(feed).collect()}
    shuffled = feed.repartition(7, F.rand(3)).orderBy(F.rand(5))
    second = {tuple(r) for r in with_content_ids(shuffled).collect()}
    assert first == second


def test_clean_rows_follow_parsers(spark, sf001):
    feed = read_table(spark, sf001, "incident_feed")
    clean = clean_feed(feed)
    assert clean.columns == CLEAN_COLUMNS
    assert clean.count() == feed.count()
    assert clean.select("id").distinct().count() == feed.count()


def test_keyed_etl_stops_without_table(spark, sf0001):
    path = new_work_path(spark, "etl-none")
    with pytest.raises(ValueError):
        storage.etl_to_keyed_table(spark, read_table(spark, sf0001, "incident_feed"), path, "no_such_keyed_table")
    assert not os.path.exists(path.replace("file:", ""))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_etl_keeps_text_exactly(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    feed = read_table(spark, base, "incident_feed")
    got = storage.etl_incidents_to_catalog(spark, base)
    assert normalise(got.collect()) == normalise(clean_feed(feed).collect())


def test_daily_load_equals_whole_feed_etl(spark, sf0001):
    got = loads.daily_incremental_load(spark, sf0001, days_per_run=300)
    want = storage.etl_incidents_to_keyed_table(spark, sf0001)
    assert normalise(got.collect()) == normalise(want.collect())


def test_key_derived_ids_job_shape(spark, sf0001):
    df = feed_jobs.key_derived_incident_ids(spark, sf0001)
    assert df.columns == [*FEED_COLUMNS, "received_at", "id"]


def test_ids_of_a_content_that_arrives_on_many_days(spark):
    """Numbering goes on from day to day, after earlier batches, with records without a time first."""
    row = tuple(f"v{i}" for i in range(12))
    start = dt.datetime(2015, 1, 1)
    times = [None, *(start + dt.timedelta(hours=7 * i) for i in range(60))]
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", received_at timestamp_ntz"
    feed = spark.createDataFrame([(*row, t) for t in reversed(times)], schema)
    earlier = feed.limit(1).select(content_digest(FEED_COLUMNS).alias("digest"), F.lit(5).cast("long").alias("n"))
    for prior, seen in ((None, 0), (earlier, 5)):
        got = {r.received_at: r.id for r in with_content_ids(feed, prior_occurrences=prior).collect()}
        assert got == {t: _expected_id(row, seen + k) for k, t in enumerate(times, start=1)}


def test_numbering_shuffles_whole_records_once(spark):
    """Those that repeat; the others stay where they are."""
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", received_at timestamp_ntz"
    rows = [(*map(str, range(i, i + 12)), dt.datetime(2015, 1, 1)) for i in range(20)]
    for copies, expected in ((1, 0), (2, 1)):
        ids = with_content_ids(spark.createDataFrame(rows * copies, schema))
        ids.collect()
        plan = spark._jvm.PythonSQLUtils.explainString(ids._jdf.queryExecution(), "formatted")
        shuffles = set(re.findall(r"Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0]))
        whole = [n for n in shuffles if re.search(rf"\({n}\) Exchange\nInput \[\d+\]: .*neighborhood#", plan)]
        assert len(whole) == expected


def test_numbering_reads_the_feed_once_more_after_the_marks(spark):
    """Records that repeat are numbered from a copy of their own, also those with nulls or without a time."""
    path = new_work_path(spark, "repeating-feed")
    at = [None, dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 3)]
    often, single = [("a", *[None] * 10, ""), (None,) * 12], [(str(i), *"bcdefghijkl") for i in range(5)]
    rows = [(*content, time) for content in often for time in at] + [(*content, at[1]) for content in single]
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", received_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(path)
    ids = with_content_ids(spark.read.parquet(path))
    plan = spark._jvm.PythonSQLUtils.explainString(ids._jdf.queryExecution(), "formatted")
    assert len(re.findall(r"Location: .*repeating-feed", plan)) == 1
    expected = {(time, _expected_id(content, k)) for content in often for k, time in enumerate(at, start=1)}
    assert {(r.received_at, r.id) for r in ids.collect()} == expected | {(at[1], _expected_id(content, 1)) for content in single}
    assert with_content_ids(spark.read.parquet(path).where("false")).collect() == []


def test_ids_for_a_hot_copy_group_are_split_into_blocks(spark, monkeypatch):
    """A record delivered many times: every copy gets its own occurrence number and id."""
    from blotter.operators import clean

    monkeypatch.setattr(clean, "EXPANSION_BLOCK", 7)
    row = tuple(f"v{i}" for i in range(12))
    import datetime as dt

    rows = [(*row, dt.datetime(2015, 1, 1, 0, 0)) for _ in range(50)]
    rows += [(*row, dt.datetime(2015, 1, 2, 0, 0)) for _ in range(3)]
    rows += [(*row[:11], None, dt.datetime(2015, 1, 1, 0, 0))]
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", received_at timestamp_ntz"
    feed = spark.createDataFrame(rows, schema)
    got = with_content_ids(feed).collect()
    assert len(got) == 54 and len({r.id for r in got}) == 54
    later = {r.id for r in got if r.received_at.day == 2}
    assert later == {_expected_id(row, k) for k in (51, 52, 53)}


def test_rejected_rows_are_found_without_moving_records(spark):
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", received_at timestamp_ntz"
    base = new_work_path(spark, "few-records")
    rows = [(f"1/{i}/{year}", *map(str, range(11)), dt.datetime(2015, 1, 1)) for i in range(1, 11) for year in (2009, 2014)]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, "incident_feed.parquet"))
    rejected = storage.feed_rejected_rows(spark, base)
    assert {(r.crimeyear, r.reject_reason) for r in rejected.collect()} == {(2009, "year_out_of_range")} and rejected.count() == 10
    plan = spark._jvm.PythonSQLUtils.explainString(rejected._jdf.queryExecution(), "formatted").split("== Initial Plan ==")[0]
    assert not re.search(r"\) Exchange\nInput \[\d+\]: .*neighborhood#", plan)


def _repeating_feed(spark):
    """40 records a day for three days, made up for the test; some contents come again, on one day or on others."""
    rows = [(f"3/{i % 28 + 1}/{2012 + i % 3}", *(f"v{i}-{c}" for c in range(11)), dt.datetime(2015, 1, 1 + day, i % 24)) for day in range(3) for i in range(20 * day, 20 * day + 30)]
    rows += [(*rows[0][:12], dt.datetime(2015, 1, 1 + day, 23)) for day in range(3) for _ in range(10)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", received_at timestamp_ntz")


def _empty_table(spark):
    return storage.keyed_table_from_store(spark, spark.createDataFrame([], CLEAN_SCHEMA))


@pytest.mark.parametrize("in_task, repeated_in_task", [(0, 1000), (0, 0)])
def test_numbering_goes_on_from_run_to_run_for_large_batches(spark, monkeypatch, in_task, repeated_in_task):
    monkeypatch.setattr(loads, "MARKS_IN_TASK", in_task)
    monkeypatch.setattr(marks, "MARKS_IN_TASK", repeated_in_task)
    feed = _repeating_feed(spark)
    loader = loads.ArrivalDayLoader(spark, feed, _empty_table(spark), new_work_path(spark, "daily-sizes"))
    assert len(loader.run()) == 3
    assert normalise(loader.keyed_rows().collect()) == normalise(clean_feed(feed).collect())


def test_a_days_load_looks_through_the_feed_twice(spark):
    """Once to count its records by day, and once to copy out those of the day, as they are few."""
    looks = spark.sparkContext.accumulator(0)

    def counted(_):
        looks.add(1)
        return True

    start = dt.datetime(2015, 1, 1)
    rows = [(f"1/{i % 9 + 1}/2014", *[str(i % 9), None] * 5, "", start + dt.timedelta(days=i // 3)) for i in range(36)]
    rows.append(("1/1/2014", *["no time"] * 11, None))
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", received_at timestamp_ntz")
    seen = feed.where(F.udf(counted, "boolean").asNondeterministic()("crimedate"))
    loader = loads.ArrivalDayLoader(spark, seen, _empty_table(spark), new_work_path(spark, "daily-looks"))
    loader.run_once(until=dt.date(2015, 1, 11), max_days=None)
    before = looks.value
    assert loader.run_once() == (dt.date(2015, 1, 12), dt.date(2015, 1, 12))
    assert looks.value - before == 2 * len(rows)
    assert normalise(loader.keyed_rows().collect()) == normalise(clean_feed(feed.where("received_at IS NOT NULL")).collect())
