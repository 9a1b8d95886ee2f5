"""Parsers against plain-Python versions of their rules, on generated text.

The strings are made up for the test from the characters that matter to the rules.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.functions.parsing import incident_year, parse_crime_day, parse_latitude, parse_longitude

BLANK = re.compile(r"[ \t\r\n]*")
DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
DAY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def blank(text):
    return text is None or BLANK.fullmatch(text) is not None


def number(field, pattern, kind):
    if field is None:
        return None
    core = field.strip(" \t")
    return kind(core) if pattern.fullmatch(core) else None


def coordinate(text, position):
    if blank(text):
        return -1.0
    fields = text.replace("(", "").replace(")", "").split(",")
    return number(fields[position] if len(fields) > position else None, DECIMAL, float)


def year(text):
    if blank(text):
        return -1
    fields = text.split("/")
    value = number(fields[2] if len(fields) > 2 else None, INTEGER, int)
    return value if value is None or -(2**31) <= value < 2**31 else None


def day(text):
    m = DAY.fullmatch(text or "")
    if not m:
        return None
    try:
        value = dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
    return value if value.year >= 1 else None


COORD_TEXT = st.one_of(st.none(), st.text(alphabet="0123456789.,()-+eE \tab\r", max_size=14))
DATE_TEXT = st.one_of(
    st.none(),
    st.text(alphabet="0123456789/ :-\t", max_size=12),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 14), st.integers(0, 33), st.integers(1, 2999)),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(COORD_TEXT, min_size=150, max_size=150))
def test_coordinates_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_latitude("t").alias("a"), parse_longitude("t").alias("b")).collect()
    for r in rows:
        assert (r.a, r.b) == (coordinate(r.t, 0), coordinate(r.t, 1)), repr(r.t)


@settings(max_examples=4, deadline=None)
@given(st.lists(DATE_TEXT, min_size=150, max_size=150))
def test_years_and_days_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", incident_year("t").alias("y"), parse_crime_day("t").alias("d")).collect()
    for r in rows:
        assert r.y == year(r.t), repr(r.t)
        assert r.d == day(r.t), repr(r.t)
