"""Token counts of whole texts without shuffling a single word."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import Encoder, byte_symbols, worker_cache
from blotter.llm.store import prepare_workers
from blotter.sources.tables import read_table


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the frequent pre-tokens: the vocabulary's own entries that begin with a space.

    A BPE vocabulary holds what was frequent in its training text, so the
    table needs no pass over the corpus and never outgrows the vocabulary.
    """
    encoder, symbols, table = Encoder(definition), byte_symbols(), {}
    for entry in encoder.library.get_vocab():
        part = bytes(symbols.get(c, 0) for c in entry).decode("utf-8", "replace")
        if part[:1] == " " and part[1:].isalpha():
            table[part[1:]] = len(encoder.ids(part))
    return table


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """`docs` with n_tokens, as the tokenizers library counts each whole text with `tokenizer_file`.

    No begin or end tokens are added and nothing is cut.  Null and empty texts
    have 0 tokens.  Lengths of frequent pre-tokens come from a broadcast
    table, those of all others from a cache that each Python worker fills.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast((definition, frequent_lengths(definition)))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        cache = worker_cache(shared.value[0], len, shared.value[1])
        return pd.Series([sum(cache.values_of(t)) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", count(F.col(text)))


def document_token_counts(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than `limit` tokens.

    `tokenizer_dir` holds byte_bpe_50k.json; by default it is the folder that
    the environment variable TOKENIZER_DIR names.
    """
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    counted = with_token_counts(documents, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
