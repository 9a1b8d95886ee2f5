"""Inner-product search against a comparison with every vector."""

from __future__ import annotations

import math
import random

import pytest

from blotter.llm import vector_search
from blotter.sources.tables import read_table


def brute(rows, every, k):
    vectors = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for q, a in vectors:
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(found)


def test_nearest_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, sf001, "embeddings").collect()]
    found = vector_search.nearest_embeddings(spark, sf001)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute(rows, 50, 5)


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_every_kind_of_bucket(spark, write_tables, monkeypatch, spread):
    """Lengths over several orders of magnitude, many equal vectors, odd rows and tiny buckets."""
    monkeypatch.setattr(vector_search, "BUCKET", 16)
    monkeypatch.setattr(vector_search, "QUERIES", 8)
    random.seed(3)
    rows = []
    for i in range(300):
        scale = math.exp(random.gauss(0, spread))
        rows.append((i, [0.5, 0.25, -1.0] if i % 3 == 0 else [random.gauss(0, 1) * scale for _ in range(3)]))
    rows += [(300, None), (350, [1.0, None, 2.0]), (400, [float("nan"), 0.0, 0.0]), (450, [float("inf"), 0.0, 0.0]), (500, [0.0, 0.0, 0.0]), (None, [9.0, 9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_embeddings(spark, write_tables(embeddings=table), every=10, k=4)
    assert sorted(map(tuple, found.collect())) == brute(rows, 10, 4)


def test_few_or_no_vectors(spark, write_tables):
    def search(rows):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        return sorted(map(tuple, vector_search.nearest_embeddings(spark, write_tables(embeddings=table)).collect()))

    assert search([]) == search([(0, [1.0])]) == []
    assert search([(0, [1.0]), (7, [-2.0])]) == [(0, 1, 7, -131072)]
    huge = 2.0**60
    assert search([(0, [huge]), (1, [huge]), (2, [-huge])]) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))]
