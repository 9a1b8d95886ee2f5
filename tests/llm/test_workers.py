"""Python workers get the package from the application, not from their own path."""

from __future__ import annotations

import os
import subprocess
import sys

import blotter

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from blotter.llm.decontamination import with_benchmark_overlap
from blotter.llm.token_counts import with_token_counts
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[3]).getOrCreate()
docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
counted = with_token_counts(with_benchmark_overlap(docs, spark.createDataFrame([("a", "two three")], "item_id string, text string")), sys.argv[2])
row = counted.first()
print("found", row.n_tokens, row.overlap.n_hit)
"""


def test_corpus_operators_run_where_only_the_driver_has_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(blotter.__file__))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run(
        [sys.executable, "-c", JOB, root, tokenizer, str(tmp_path / "work")], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=300
    )
    assert "found 3 2" in run.stdout, run.stderr[-2000:]
