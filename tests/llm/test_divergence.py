"""Source divergence against a plain computation over every term; small texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import divergence
from blotter.sources.tables import read_table


def expected(docs):
    counts, held, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        langs[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in held[lang].items() if n >= 10]
        totals = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        totals[None] = {t: sum(totals[s][t] for s in sources) for t in kept}
        sizes = {s: sum(c.values()) + 2 * len(kept) for s, c in totals.items()}
        share = {s: {t: 1 + 10**9 * (n + 2) // sizes[s] for t, n in c.items()} for s, c in totals.items()}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            pairs = [(o, sum(f(share[s][t], share[o][t]) for t in kept)) for o in sources - {s}]
            terms = [(t, f(share[s][t], share[None][t])) for t in kept if totals[s][t] and share[s][t] > share[None][t]]
            for part, values, top in (("pair", pairs, None), ("term", terms, 10)):
                order = sorted(values, key=lambda x: (-x[1], x[0].encode()))[:top]
                out |= {(lang, s, part, item, value, n + 1) for n, (item, value) in enumerate(order)}
    return out


def columns(df):
    return [tuple(r) for r in df.select("text", "lang", "source").collect()]


def test_equals_a_plain_computation(spark, sf001, monkeypatch):
    docs = read_table(spark, sf001, "documents")
    want = expected(columns(docs))
    found = [tuple(r) for r in divergence.document_source_divergence(spark, sf001).collect()]
    assert len(found) == len(want) and set(found) == want
    # Many small segments and partial counts give the same result.
    monkeypatch.setattr(divergence, "SEGMENT_COUNTS", 500)
    monkeypatch.setattr(divergence, "HELD_TERMS", 300)
    assert {tuple(r) for r in divergence.document_source_divergence(spark, sf001).collect()} == want


def test_odd_documents(spark, documents, write_tables):
    rows = [(i, f"Alpha beta {'naïve ' * (i % 3)} x1y", f"s{i % 3}") for i in range(30)]
    rows += [(30, None, "quiet"), (31, "", None), (31, "", None), (32, "rare words", "s0"), (None, "alpha", "s1")]
    docs = documents(rows).withColumn("lang", F.when(F.col("doc_id") < 31, "en").when(F.col("doc_id") == 32, "xx"))
    docs = docs.withColumn("term", F.lit("clash")).withColumn("segment", F.lit(0))
    folder = write_tables(documents=docs)
    found = [tuple(r) for r in divergence.document_source_divergence(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(columns(docs))
    assert divergence.document_source_divergence(spark, write_tables(documents=docs.where(F.lit(False)))).count() == 0


def test_equal_runs_are_one_node_and_walks_meet_every_term():
    rng = np.random.default_rng(1)
    for terms in (1, 2, 5, 64, 100):
        counts = rng.integers(0, 3, (4, terms))
        counts[2] = counts[1]
        trees = divergence.SegmentTrees(counts)
        assert trees.roots[1] == trees.roots[2]
        for a in range(4):
            for b in range(4):
                left, right, at = trees.compare(a, b, places=True)
                assert (trees.leaves[left][at] == counts[a]).all() and (trees.leaves[right][at] == counts[b]).all()
                left, right, times = trees.compare(a, b)
                pairs = Counter({(x, y): n for x, y, n in zip(trees.leaves[left], trees.leaves[right], times) if x >= 0})
                assert pairs == Counter(zip(counts[a], counts[b]))
