"""Table-driven edge cases for the parsers, the game join, ordered limits and keyed loads.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.parsing import (
    crime_hour_of_day,
    incident_year,
    label_game_location,
    parse_crime_day,
    parse_latitude,
    parse_longitude,
)
from blotter.functions.sql import register_parsers
from blotter.schemas import CLEAN_COLUMNS

COORDINATES = [
    ("(39.29, -76.61)", 39.29, -76.61),
    ("39.29,-76.61", 39.29, -76.61),
    ("(( 39.29 , -76.61 ))", 39.29, -76.61),
    ("(1, 2, 3)", 1.0, 2.0),
    ("(999, 999)", 999.0, 999.0),
    ("(0.0, 0.0)", 0.0, 0.0),
    ("(39.29)", 39.29, None),
    ("(a, b)", None, None),
    ("(N/A, N/A)", None, None),
    ("()", None, None),
    ("(+1.5e2, -.5)", 150.0, -0.5),
    ("(NaN, 1d)", None, None),
    ("(39.29\n, 1)", None, 1.0),
    (None, -1.0, -1.0),
    ("", -1.0, -1.0),
    ("   ", -1.0, -1.0),
    ("\t", -1.0, -1.0),
    ("\r\n", -1.0, -1.0),
]

DATES = [
    ("4/1/2011", 2011, dt.date(2011, 4, 1)),
    ("04/01/2011", 2011, dt.date(2011, 4, 1)),
    ("2/29/2012", 2012, dt.date(2012, 2, 29)),
    ("2/30/2011", 2011, None),
    ("13/45/2014", 2014, None),
    ("4/1/11", 11, None),
    ("4/1/2011 10:00", None, None),
    ("2011-04-01", None, None),
    (" 4/1/2011", 2011, None),
    ("4/1/ 2011", 2011, None),
    ("4/1/2011\n", None, None),
    (None, -1, None),
    ("", -1, None),
    (" \t", -1, None),
]


def test_coordinates(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in COORDINATES], "latlon string")
    got = {r.latlon: (r.lat, r.lon) for r in df.select("latlon", parse_latitude("latlon").alias("lat"), parse_longitude("latlon").alias("lon")).collect()}
    for text, lat, lon in COORDINATES:
        assert got[text] == (lat, lon), text


def test_blank_coordinates_can_be_null(spark):
    df = spark.createDataFrame([(None,), (" ",)], "latlon string")
    assert [r[0] for r in df.select(parse_latitude("latlon", missing=None)).collect()] == [None, None]


def test_strict_coordinates_fail(spark):
    df = spark.createDataFrame([("(a, b)",)], "latlon string")
    with pytest.raises(Exception):
        df.select(parse_latitude("latlon", strict=True)).collect()


def test_dates_and_years(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATES], "crimedate string")
    rows = df.select("crimedate", incident_year("crimedate").alias("y"), parse_crime_day("crimedate").alias("d")).collect()
    got = {r.crimedate: (r.y, r.d) for r in rows}
    for text, year, day in DATES:
        assert got[text] == (year, day), text


def test_sql_functions_match_columns_and_keep_year(spark):
    register_parsers(spark)
    df = spark.createDataFrame([(t, d) for (t, _, _), (d, _, _) in zip(COORDINATES, DATES)], "latlon string, crimedate string")
    df.createOrReplaceTempView("edge_rows")
    via_sql = spark.sql(
        "SELECT latlon, crimedate, latitude(latlon) AS a, longitude(latlon) AS b, incident_year(crimedate) AS c, "
        "year(DATE'2013-05-06') AS builtin FROM edge_rows"
    ).collect()
    via_cols = df.select(
        "latlon", "crimedate", parse_latitude("latlon").alias("a"), parse_longitude("latlon").alias("b"), incident_year("crimedate").alias("c")
    ).collect()
    assert sorted((tuple(r)[:5] for r in via_sql), key=repr) == sorted(map(tuple, via_cols), key=repr)
    assert all(r.builtin == 2013 for r in via_sql)


def test_clock_hours(spark):
    cases = [("00:00:00", 0), ("23:59:59", 23), ("24:00:00", None), ("0930", 9), ("930", None), (" 09:30:00", None), (None, None)]
    df = spark.createDataFrame(cases, "t string, h int")
    assert all(r.got == r.h for r in df.select("h", crime_hour_of_day("t").alias("got")).collect())


def test_home_away_labels(spark):
    cases = [("at Boston", "AWAY"), ("athletics", "AWAY"), ("At Boston", "HOME"), ("vs Boston ", "HOME"), (" at Boston", "HOME"), (None, None)]
    df = spark.createDataFrame(cases, "o string, want string")
    assert all(r.got == r.want for r in df.select("want", label_game_location("o").alias("got")).collect())


def _incidents(spark, dates):
    rows = [(f"i{k}", 2015, d) for k, d in enumerate(dates)]
    base = spark.createDataFrame(rows, "id string, crimeyear int, crimedate string")
    for c in CLEAN_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("double" if c in ("lat", "lon") else "string"))
    return base.select(*CLEAN_COLUMNS)


def _keyed_rows(spark, rows):
    base = spark.createDataFrame(rows, "id string, crimeyear int, description string, loaded_at timestamp_ntz")
    for c in CLEAN_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("double" if c in ("lat", "lon") else "string"))
    return base


def test_day_key_round_trip_changes_nothing(spark):
    from blotter.functions.parsing import day_from_key, iso_day_key

    df = spark.createDataFrame([(dt.date(2012, 2, 29),), (dt.date(2016, 12, 31),)], "ds date")
    out = df.select("ds", iso_day_key(F.col("ds").cast("timestamp_ntz")).alias("k"))
    rows = out.select("ds", "k", day_from_key("k").alias("back")).collect()
    assert all(r.back == r.ds for r in rows) and rows[0].k == "2012-02-29 00:00:00"


def test_store_sample_stays_within_bounds(spark, data_root):
    import os

    from blotter.plans.incidents import sampled_incident_slice
    from blotter.sources.tables import read_table

    base = os.path.join(data_root, "sf0.1")
    store = read_table(spark, base, "incident_store")
    sample = sampled_incident_slice(spark, base)
    fraction = 0.01
    n, k = store.count(), sample.count()
    assert abs(k - n * fraction) <= 4 * (n * fraction * (1 - fraction)) ** 0.5
    per_year = {r.crimeyear: r["count"] for r in store.groupBy("crimeyear").count().collect()}
    kept = {r.crimeyear: r["count"] for r in sample.groupBy("crimeyear").count().collect()}
    for year, rows in per_year.items():
        assert abs(kept.get(year, 0) - rows * fraction) <= 4 * (rows * fraction * (1 - fraction)) ** 0.5
    assert sample.select("id", "crimeyear").distinct().count() == k
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, sampled_incident_slice(spark, base).collect()))
