"""Choosing documents that resemble a target text collection, by importance resampling of hashed word n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.store import prepare_workers, saved
from blotter.llm.words import LOWER_ALNUM, utf8, word_runs
from blotter.sources.tables import read_table

BUCKETS = 10_000


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, Counter]:
    """The number of words, and how often each bucket occurs among the text's runs of one to three words.

    Words are lower-case letters, digits and non-ASCII characters.  The bucket of a
    run is the checksum of its words, joined by spaces; a longer run's checksum
    goes on from that of the run without its last word.
    """
    n_words, counts, tail = 0, Counter(), []
    for words in word_runs(utf8(text).translate(LOWER_ALNUM)):
        n_words += len(words)
        words = tail + words
        spaced = [b" " + w for w in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = map(crc32, spaced[2:], two)
        # Runs that end in the words carried over were counted before.
        for sums in (one[len(tail) :], two[max(len(tail) - 1, 0) :], three):
            counts.update(map(buckets.__rmod__, sums))
        tail = words[-2:]
    return n_words, counts


def bucket_totals(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> list[int]:
    """How often each bucket occurs in all texts; every task sends at most one number for each."""
    prepare_workers(texts.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for content in batch[text]:
                total.update(feature_buckets(content, buckets)[1])
        yield pd.DataFrame({"bucket": list(total.keys()), "n": list(total.values())}, dtype="int64")

    counted = texts.select(text).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = {row.bucket: row.n for row in counted.collect()}
    return [totals.get(b, 0) for b in range(buckets)]


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, rounded down."""
    n, s, t = len(source), float(sum(source)), float(sum(target))
    return [floor(1000 * log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(source, target)]


def with_weights(docs: DataFrame, gains: list[int], text: str = "text") -> DataFrame:
    """`docs` with a struct `resemblance` of n_words, n_features and weight, the sum of the gains of a text's features."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        gain, rows = shared.value, []
        for content in texts:
            n_words, counts = feature_buckets(content, len(gain))
            rows.append((n_words, sum(counts.values()), sum(gain[b] * n for b, n in counts.items())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return docs.withColumn("resemblance", weigh(F.col(text)))


def ranked(rows: DataFrame, *order) -> DataFrame:
    """`rows` with their `rank` from 1 in the given order, without bringing all rows to one task.

    Rows are dealt into ranges of the order, and each range starts after the rows of those before it.
    """
    placed = saved(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before, starts = 0, {}
    for size in placed.groupBy("_range").count().orderBy("_range").toLocalIterator():
        starts[size["_range"]] = before
        before += size["count"]
    if not starts:
        return placed.select(*rows.columns, F.lit(0).cast("long").alias("rank"))
    first = F.create_map(*(F.lit(x) for item in starts.items() for x in item))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return placed.select(*rows.columns, (first[F.col("_range")] + place).cast("long").alias("rank"))


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Draw `percent` of the documents with `least_words` or more words, those like the `target` texts more often.

    A document's score is its weight plus random noise of a Gumbel distribution
    that depends on `seed` and its id alone; the highest scores, ties to the smaller
    id, are a draw without replacement in proportion to the exponential of the weights.

    Returns one row per document: its id, n_words, n_features, weight, score and
    rank (from 1 in order of the draw, null if not drawn).  Null and empty
    texts have no features and weight 0; a null id draws its noise as an empty one would.
    """
    gains = bucket_gains(bucket_totals(docs, text), bucket_totals(target, text))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    weighed = with_weights(docs.select(F.col(doc_id), F.col(text)), gains, text).select(doc_id, "resemblance.*")
    scored = saved(weighed.withColumn("score", F.col("weight") + noise), "scored")

    eligible = F.col("n_words") >= least_words
    # A score that slightly more than the drawn documents reach; only those above it are put in order.
    size, near = scored.where(eligible).agg(F.count("*"), F.percentile_approx("score", max(0.0, 0.99 - percent / 100), 1000)).first()
    drawn = size * percent // 100
    candidate = eligible & (F.col("score") >= F.lit(near))
    if scored.where(candidate).count() < drawn:
        candidate = eligible
    order = ranked(scored.where(candidate), F.desc("score"), F.asc(doc_id))
    kept = F.when(F.col("rank") <= drawn, F.col("rank"))
    rest = scored.where(~F.coalesce(candidate, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return order.withColumn("rank", kept).unionByName(rest)


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A twentieth of the documents, drawn by likeness to the benchmark texts; every document's weight, score and rank."""
    documents, benchmark = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    return resampled(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
