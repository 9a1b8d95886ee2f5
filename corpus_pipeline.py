"""From raw documents to packed training sequences.

Each stage takes what the one before kept; all but the last return documents
in the columns they came with, of any name, with null and repeated values as
they were.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontamination import decontaminated
from blotter.llm.packing import packed_digest
from blotter.llm.secrets import redacted
from blotter.llm.simhash import fingerprint, near_duplicate_groups
from blotter.llm.store import saved, prepare_workers
from blotter.llm.toxicity import ToxicityModel, labelled_documents
from blotter.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity is below one half; texts that are null or empty are scored as texts without words."""
    model = ToxicityModel(labelled_documents(docs, read_table(spark, tables, "labels")))
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    return model.score(whole).where("toxicity < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group linked by fingerprints at most two bits apart: that with the smallest doc_id."""
    prepare_workers(spark)
    numbered = saved(
        docs.select(
            F.struct(*docs.columns).alias("document"),
            F.monotonically_increasing_id().alias("row_id"),
            fingerprint("text").alias("fingerprint"),
        ),
        "numbered-documents",
    )
    groups = near_duplicate_groups(numbered.select("row_id", "document.doc_id", "fingerprint"))
    return numbered.join(groups.where("kept").select("row_id"), "row_id", "left_semi").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return decontaminated(docs, read_table(spark, tables, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets that few owners share replaced by a mark."""
    return redacted(docs, F.col("source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pieces of sequences of 2048 tokens that hold all documents."""
    return packed_digest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; each result is written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
