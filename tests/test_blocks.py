"""Street blocks against a plain search over all known blocks; misspelt addresses are made up for the tests."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from statistics import median

import pytest

from blotter.operators import blocks


def block_of(address):
    plain = " ".join(re.split(r"[ \t\n\x0b\f\r]+", (address or "").upper())).strip()
    return " & ".join(sorted(plain.split(" & "))) if plain else None


def one_letter_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def similar(a, b):
    a, b = a.split(" "), b.split(" ")
    odd = [(x, y) for x, y in zip(a, b) if x != y]
    return len(a) == len(b) and len(odd) == 1 and all(len(w) >= 5 and not re.search("[0-9]", w) for w in odd[0]) and one_letter_apart(*odd[0])


def expected(rows):
    def known(r):
        ok = r.lat is not None and r.lon is not None and math.isfinite(r.lat) and math.isfinite(r.lon)
        return ok and abs(r.lat) <= 90 and abs(r.lon) <= 180 and (r.lat, r.lon) not in ((-1, -1), (0, 0))

    places = defaultdict(list)
    for r in rows:
        if known(r) and block_of(r.address):
            places[block_of(r.address)].append((r.lat, r.lon))
    out = []
    for r in rows:
        if not known(r):
            block = block_of(r.address)
            if block not in places:
                near = [b for b in places if similar(block or "", b)]
                block = min(near, key=lambda b: (-len(places[b]), b.encode())) if near else None
            lat, lon = ([round(median(v), 9) for v in zip(*places[block])]) if block else (None, None)
            out.append((r.id, r.crimeyear, block, lat, lon))
    return sorted(out, key=str)


@pytest.fixture
def odd_store(spark):
    rows = [("1300 N ALDER ST", 39.1, -76.1), (" 1300  n alder st", 39.3, -76.3), ("1300 N ALDER ST", 39.2, -76.2), ("1300 N ALDER ST", 39.2, -76.5)]
    rows += [("OAKEN AVE & ELM ST", 39.4, -76.4), ("1300 N ALDEN ST", 39.5, -76.5), ("1300 N ALDEN ST", 39.5, -76.5), ("ÉTOILE WAY", 39.6, -76.6)]
    lost = ["elm st & oaken ave", "1300 N ALDET ST", "1300 N ALDE ST", "1300 N ALDDER ST", "1301 N ALDER ST", "1300 S ALDER ST", "ETOILE WAY", "ALDER", "", " \t", None]
    rows += [(a, lat, lon) for a, (lat, lon) in zip(lost * 2, [(None, None), (0.0, 0.0), (-1.0, -1.0), (float("nan"), -76.0), (95.0, 1.0)] * 5)]
    full = [(f"i{n // 2}", 2015, *r) for n, r in enumerate(rows)]
    return spark.createDataFrame(full, "id string, crimeyear int, address string, lat double, lon double")


def test_medians_of_many_equal_and_close_values(spark):
    values = [("a", v / 3) for v in range(101)] + [("b", 1.0)] * 7 + [("b", 1.0000001)] * 7 + [("c", -2.5), ("c", 4.0)] + [("d", 3.0)]
    found = blocks.exact_medians(spark.createDataFrame(values, "k string, v double"), ["k"], "v").collect()
    assert {r.k: r.v for r in found} == {k: median(v for name, v in values if name == k) for k in "abcd"}
