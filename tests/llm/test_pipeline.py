"""Every pipeline stage on documents with odd rows and clashing column names; all texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["overlap", "overlap_0", "secrets", "redacted", "toxicity", "fingerprint", "document", "features", "row_id", "repository"]
EXAMPLE = "the benchmark asks how many green bottles are left standing on the old wall after noon today"


@pytest.fixture
def tables(spark, documents, write_tables):
    words = [f"plain{i} words{i * 7} about{i * 3} gardens{i * 5} and rivers{i}" for i in range(12)]
    rows = [(i, f"{w} {w[::-1]}", f"s{i}") for i, w in enumerate(words)]
    rows += [(20, rows[0][1], "s1"), (21, None, None), (22, "", "s1"), (23, EXAMPLE, "s2"), (24, "my password=onlymine98765 stays mine here", "s3")]
    docs = documents(rows)
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit("own "), F.col("doc_id")))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([("b1", EXAMPLE), (None, None)], "item_id string, text string")
    return write_tables(documents=docs, labels=labels, benchmark=benchmark), docs


def test_stages_keep_clean_documents_and_their_columns(spark, tables):
    folder, docs = tables
    given = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = {r.doc_id: r for r in kept.collect()}
        lost = {"near duplicates": {20, 22}, "benchmark text": {23}}.get(name, set())
        assert set(rows) == set(given) - lost
        changed = {i for i, r in rows.items() if r != given[i]}
        assert changed == ({24} if name == "secrets" else set())
    assert rows[24].text == "my [secret] stays mine here" and rows[24].redacted == "own 24"


def test_run_packs_what_is_left(spark, tables, write_tables):
    folder, docs = tables
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert packed == {*range(12), 21, 24}
    empty = write_tables(**{t: spark.read.parquet(f"{folder}/{t}.parquet").where(F.lit(False)) for t in ("documents", "labels", "benchmark")})
    assert corpus_pipeline.run(spark, empty).count() == 0
