"""Importance resampling against a plain computation over all runs of words; small texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from blotter.llm.importance import benchmark_like_documents, feature_buckets, ranked
from blotter.sources.tables import read_table


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def expected(docs, targets):
    found = [(i, *buckets(t)) for i, t in docs]
    s, t = (sum(cs, Counter()) for cs in ([c for *_, c in found], [buckets(x)[1] for x in targets]))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = {}
    for i, n, c in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * k for b, k in c.items())
        rows[i] = (n, c.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    order = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    place = {i: r + 1 for r, i in enumerate(order[: 5 * len(order) // 100])}
    return {(i, *r[1:], place.get(i)) for i, r in rows.items()}


def test_draw_equals_a_plain_computation(spark, sf001):
    docs = [tuple(r) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    targets = [r.text for r in read_table(spark, sf001, "benchmark").collect()]
    assert {tuple(r) for r in benchmark_like_documents(spark, sf001).collect()} == expected(docs, targets)


def test_odd_texts(spark, documents, write_tables):
    texts = [None, "", "%%%", "One", "two words", "Straße 12 " * 30, "a b c " * 400_000, *["same text again and again " * 9] * 60]
    docs = list(enumerate(texts))
    folder = write_tables(documents=documents(docs), benchmark=spark.createDataFrame([("a", "same text"), ("b", None)], "item_id string, text string"))
    assert {tuple(r) for r in benchmark_like_documents(spark, folder).collect()} == expected(docs, ["same text", None])
    empty = write_tables(
        documents=documents(docs).where(F.lit(False)), benchmark=spark.createDataFrame([], "item_id string, text string")
    )
    assert benchmark_like_documents(spark, empty).count() == 0


def test_runs_across_blocks_of_a_long_text_are_counted():
    text = " ".join(f"w{i % 977}x{i % 13}" for i in range(300_000))
    assert feature_buckets(text) == buckets(text)


def test_ranks_over_many_ranges(spark):
    values = [random.Random(3).randrange(500) for _ in range(5000)]
    rows = spark.createDataFrame(list(enumerate(values)), "id long, score long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = ranked(rows, F.desc("score"), F.asc("id")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    order = sorted(enumerate(values), key=lambda x: (-x[1], x[0]))
    assert {(r.id, r["rank"]) for r in found} == {(i, n + 1) for n, (i, _) in enumerate(order)}
