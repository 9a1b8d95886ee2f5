"""Benchmark overlap against a search for every window in every document."""

from __future__ import annotations

import hashlib
import pickle
import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm import decontamination
from blotter.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(documents, benchmark):
    windows = {}
    for item, text in benchmark:
        w = words(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    sizes, found = {len(w) for w in windows}, []
    for doc, text in documents:
        w, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                owners = windows.get(tuple(w[i : i + size]))
                if owners:
                    hit |= set(range(i, i + size))
                    items |= owners
        names = ",".join(sorted(str(i) for i in items if i is not None))
        n = len([i for i in items if i is not None])
        found.append((doc, len(w), len(hit), n, hashlib.sha256(names.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(found, key=str)


def test_documents_of_the_corpus(spark, sf001):
    documents = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").collect()]
    benchmark = [(r.item_id, r.text) for r in read_table(spark, sf001, "benchmark").collect()]
    found = [tuple(r)[:6] for r in decontamination.benchmark_contamination(spark, sf001).collect()]
    assert sorted(found, key=str) == brute(documents, benchmark)
    assert any(row[5] for row in found)


def test_odd_texts_and_a_benchmark_in_parts(spark, documents, write_tables, monkeypatch):
    random.seed(2)
    monkeypatch.setattr(decontamination, "BENCHMARK_PART", 300)
    benchmark = [(i, " ".join(random.choice("abc") for _ in range(random.randrange(25)))) for i in range(30)]
    benchmark += [(None, "a lone PHRASE"), (40, None), (41, "..."), (41, "Ünï-42"), (42, "word"), (42, "word")]
    rows = [(i, " ".join(random.choice("aBc,") for _ in range(random.randrange(400)))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "?!"), (None, "x a lone phrase"), (53, "word " * 30_000), (53, "say ünï 42"), (54, "Word")]
    folder = write_tables(documents=documents(rows), benchmark=spark.createDataFrame(benchmark, "item_id long, text string"))
    found = [tuple(r)[:6] for r in decontamination.benchmark_contamination(spark, folder).collect()]
    assert sorted(found, key=str) == brute(rows, benchmark)


def test_affected_documents_are_removed(spark, documents):
    passage = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents([(1, passage + " end"), (2, "clean text"), (3, passage + " other" * 1000), (4, None)])
    left = decontamination.decontaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4]
    row = decontamination.with_benchmark_overlap(docs, benchmark).where("doc_id = 1").first().overlap
    assert (row.longest, [tuple(s) for s in row.spans], row["items"]) == (20, [(0, 20)], ["1"])
    nothing = decontamination.decontaminated(docs, benchmark.limit(0))
    assert nothing.count() == 4


def test_index_grows_with_the_length_of_a_text():
    text = " ".join(f"w{i}" for i in range(3000))
    index = decontamination.BenchmarkIndex([(("1",), text), (("2",), text)], 13)
    assert len(pickle.dumps(index)) < 10 * len(text)
    [(n_words, spans, _, longest)] = index.search(["x " + text])
    assert (n_words, spans, longest) == (3001, [(1, 3001)], 3000)


@given(ids=st.lists(st.integers(0, 3), min_size=1, max_size=60), depth=st.integers(1, 20))
def test_suffix_array_order(ids, depth):
    order = decontamination.suffix_array(np.array(ids), depth).tolist()
    assert sorted(order) == list(range(len(ids)))
    starts = [ids[p : p + depth] for p in order]
    assert starts == sorted(starts)
