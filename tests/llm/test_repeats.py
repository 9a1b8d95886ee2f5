"""Removal of repeated passages against a look-up of every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from blotter.llm import repeats
from blotter.sources.tables import read_table


def brute(rows, window=50):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    least = {}
    for i, words in split:
        for p in range(len(words) - window + 1) if i is not None else ():
            key = hash(tuple(words[p : p + window]))
            least[key] = min(i, least.get(key, i))
    found = []
    for i, words in split:
        gone = set()
        for p in range(len(words) - window + 1) if i is not None else ():
            if least[hash(tuple(words[p : p + window]))] < i:
                gone.update(range(p, p + window))
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        found.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(found, key=str)


def test_documents_of_the_corpus(spark, sf001):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").collect()]
    found = sorted((tuple(r) for r in repeats.documents_without_repeats(spark, sf001).collect()), key=str)
    assert found == brute(rows)
    assert any(0 < r[2] < r[1] for r in found)


@pytest.mark.parametrize("seed", [1, 2])
def test_copies_runs_periods_and_odd_rows(spark, documents, write_tables, seed):
    random.seed(seed)
    word = lambda: random.choice("abcdefgh") * random.randrange(1, 4)
    passages = [[word() for _ in range(random.randrange(40, 90))] for _ in range(8)]
    passages += [["x"] * 120, ["x", "y"] * 60, ["p", "q", "r"] * 40, ["x"] * 49]
    rows = []
    for i in range(150):
        words = []
        for _ in range(random.randrange(1, 5)):
            part = random.choice(passages)
            cut = random.randrange(len(part) // 2)
            words += part[cut:] if random.random() < 0.5 else part
            words += [word() for _ in range(random.randrange(6))]
        rows.append((random.randrange(100), " ".join(words)))
    rows += rows[:5] + [(500, None), (501, ""), (None, rows[0][1]), (502, "\x1f\xa0 " * 70), (503, "\x1f\xa0 " * 60), (504, "x " * 20_000)]
    found = repeats.documents_without_repeats(spark, write_tables(documents=documents(rows))).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute(rows)


def test_kept_words_are_returned(spark, documents):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = repeats.without_repeats(documents([(1, passage), (2, "before " + passage + " after"), (3, "new")]).select("doc_id", "text"))
    assert {r.doc_id: (r.n_removed, r.kept) for r in rows.collect()} == {1: (0, None), 2: (60, "before after"), 3: (0, None)}
    assert repeats.without_repeats(documents([]).select("doc_id", "text")).count() == 0
