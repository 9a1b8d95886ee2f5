"""SimHash near-duplicates against a comparison of every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from blotter.llm import simhash
from blotter.sources.tables import read_table


def linked(prints: dict, distance: int = 2) -> dict:
    """Component of each document by comparing all fingerprints with each other."""
    values = sorted(set(prints.values()))
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                parent[root(a)] = root(b)
    smallest = {}
    for doc, v in prints.items():
        smallest[root(v)] = min(doc, smallest.get(root(v), doc))
    return {doc: smallest[root(v)] for doc, v in prints.items()}


def test_groups_match_all_pairs(spark, sf001):
    rows = simhash.near_duplicate_documents(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    prints = {i: simhash.simhash(t) for i, t in texts.items()}
    assert {r.doc_id: r.component_id for r in rows} == linked(prints)
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{v & (2**64 - 1):016x}" for i, v in prints.items()}


def test_bits_are_a_strict_majority_of_shingle_hashes():
    import xxhash

    text = "A b\tC  d\x0bé b c"
    words = ["a", "b", "c", "d", "é", "b", "c"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 5)
    assert simhash.simhash(text) & (2**64 - 1) == expected
    assert simhash.simhash("One two") & (2**64 - 1) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash(None) == simhash.simhash("") == simhash.simhash(" \n") == 0


@pytest.mark.parametrize("distance", [1, 2])
def test_crowded_postings_lose_no_link(spark, distance):
    random.seed(5)
    base = random.getrandbits(64)
    values = {base ^ (1 << random.randrange(16)) ^ (1 << random.randrange(64)) for _ in range(600)}
    values |= {random.getrandbits(64) for _ in range(200)} | {0, 1, 3, 7, 2**64 - 1}
    prints = {i: v - 2**64 if v >= 2**63 else v for i, v in enumerate(sorted(values))}
    df = spark.createDataFrame([(i, i, v) for i, v in prints.items()], "row_id long, doc_id long, fingerprint long")
    rows = simhash.near_duplicate_groups(df, distance).collect()
    assert {r.doc_id: r.component_id for r in rows} == linked(prints, distance)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_odd_rows(spark, documents, write_tables):
    rows = [(7, None), (3, ""), (3, ""), (None, "a b c d"), (9, "A b c D"), (5, "x " * 50_000)]
    found = simhash.near_duplicate_documents(spark, write_tables(documents=documents(rows)))
    groups = sorted(((r.doc_id, r.component_id) for r in found.collect()), key=str)
    assert groups == sorted([(7, 3), (3, 3), (3, 3), (None, 9), (9, 9), (5, 5)], key=str)
    empty = simhash.near_duplicate_documents(spark, write_tables(documents=documents([])))
    assert empty.count() == 0


def test_one_row_of_each_group_is_kept(spark):
    df = spark.createDataFrame([(0, 4, 8), (1, 4, 8), (2, None, 8), (3, None, 5000)], "row_id long, doc_id long, fingerprint long")
    kept = simhash.near_duplicate_groups(df).where(F.col("kept")).select("row_id").collect()
    assert sorted(r.row_id for r in kept) == [0, 3]
