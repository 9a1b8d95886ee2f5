"""Small tables for the corpus operators; all texts in them are made up for the tests."""

from __future__ import annotations

import os

import pytest

from blotter.sources.workspace import new_work_path


@pytest.fixture
def write_tables(spark):
    """Writes DataFrames as the tables of a fresh folder and returns its path."""

    def write(**tables):
        folder = new_work_path(spark, "made-tables")
        for name, df in tables.items():
            df.write.parquet(os.path.join(folder, f"{name}.parquet"))
        return folder

    return write


@pytest.fixture
def documents(spark):
    """A documents table from (doc_id, text) or (doc_id, text, source) rows, with a column that clashes with work names."""

    def make(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else None, len(r[1]) if r[1] else None, "x") for r in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, fingerprint string"
        )

    return make
