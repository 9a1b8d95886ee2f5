"""Language mixtures against exhaustive search and held-out labels; the sentences are made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from blotter.llm.language_id import LanguageModel, choose_languages, document_languages, fit_shares, with_languages
from blotter.sources.tables import read_table

ENGLISH = "the river runs through the old town and the children play near the bridge while their mothers talk about the weather"
GERMAN = "der alte Fluss fließt durch die Stadt und die Kinder spielen an der Brücke während ihre Mütter über das Wetter sprechen"
GREEK = "το ποτάμι περνά από την παλιά πόλη και τα παιδιά παίζουν κοντά στη γέφυρα"


def test_shares_have_the_greatest_likelihood():
    rng = np.random.default_rng(5)
    for _ in range(20):
        odds = rng.random((40, 2)) ** 4 + 1e-6
        shares, value = fit_shares(odds, np.array([0.5, 0.5]), steps=2000)
        best = max(np.log(odds @ [s, 1 - s]).sum() for s in np.linspace(0, 1, 501))
        assert value >= best - 0.05 and abs(shares.sum() - 1) < 1e-9


def test_chosen_languages_match_an_exhaustive_search():
    rng = np.random.default_rng(6)
    for size in (1, 2, 3) * 4:
        truth = rng.permutation(4)[:size]
        logs = rng.normal(-12, 1, (300, 4))
        logs[np.arange(300), truth[np.arange(300) % size]] += 10
        chosen, shares = choose_languages(logs)
        assert sorted(chosen) == sorted(truth)
        assert np.abs(shares - 1 / size).max() < 0.05


def test_mixed_and_odd_texts(spark):
    labelled = spark.createDataFrame(
        [(ENGLISH, "en"), (GERMAN, "de"), (GREEK, "el"), (None, "en"), ("no label", None), ("", "en")], "text string, lang string"
    )
    texts = [ENGLISH.upper(), f"{GERMAN}. {ENGLISH}", GREEK, None, "", "12 34 %%%", "\n" * 1_500_000 + GERMAN, ENGLISH]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, share string")
    found = with_languages(docs, LanguageModel(labelled))
    assert found.columns == ["doc_id", "text", "share", "languages"]
    rows = {r.doc_id: [(x.language, x.share) for x in r.languages] for r in found.collect()}
    assert [rows[i][0][0] for i in (0, 2, 6, 7)] == ["en", "el", "de", "en"]
    assert {a for a, _ in rows[1]} == {"en", "de"} and all(0.35 < s < 0.65 for _, s in rows[1])
    assert rows[3] == rows[4] == rows[5] == []


def test_held_out_languages_are_found(spark, sf001):
    truth = {r.doc_id: r.lang for r in read_table(spark, sf001, "documents").where("lang IS NOT NULL").collect()}
    rows = document_languages(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 100 and sum(held) / len(held) > 0.95


def test_no_labels_and_no_documents(spark, documents, write_tables):
    unlabelled = documents([(1, ENGLISH), (None, None), (1, ENGLISH)])
    rows = document_languages(spark, write_tables(documents=unlabelled)).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)] * 3
    assert document_languages(spark, write_tables(documents=unlabelled.where(F.lit(False)))).count() == 0
