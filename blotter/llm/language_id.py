"""Languages of texts, as mixtures: what share of a text's words each language accounts for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.store import prepare_workers
from blotter.llm.words import LOWER_LETTERS, utf8
from blotter.sources.tables import read_table

LETTER = regex.compile(r"\p{L}")
#: Hash buckets for runs of four bytes, and for the three bytes before one.
BUCKETS_BITS = 17
#: Languages that a model tells apart at most; bounds its size, and is more than the web is written in.
LANGUAGES = 256
#: Bytes of a text whose likelihoods are computed at a time.
BLOCK = 1 << 19
#: A word counts against a language by at most this much (log likelihood below its best language), so junk can't decide.
WORST = 20.0
#: What a further language must add to the log likelihood, per log of the number of words.
PENALTY = 2.0


def letters(text: str) -> np.ndarray:
    """UTF-8 bytes of the text's words in lower case, each followed by a space, after three spaces."""
    return np.frombuffer(b"   " + b" ".join(utf8(text.lower()).translate(LOWER_LETTERS).split()) + b" ", dtype=np.uint8)


def grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte from the fourth on: the buckets of the run of four it ends, and of the three before it."""
    d = data.astype(np.uint32)
    before = d[:-3] | d[1:-2] << 8 | d[2:-1] << 16
    return tuple((codes * np.uint32(2654435761)) >> (32 - BUCKETS_BITS) for codes in (before | d[3:] << 24, before))


class LanguageModel:
    """Byte n-gram likelihoods per language, learned from labelled texts."""

    def __init__(self, labelled: DataFrame, languages: int = LANGUAGES):
        """Count the n-grams of all `labelled` (text, lang) rows; rows without text or lang are left out.

        If there are more than `languages` languages, those with most bytes are learned.
        """
        prepare_workers(labelled.sparkSession)
        buckets = 1 << BUCKETS_BITS

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for lang, texts in batch.groupby("lang")["text"]:
                    totals = np.zeros((2, buckets), dtype=np.int64)
                    for text in texts:
                        data = letters(text)
                        for start in range(0, len(data) - 3, BLOCK):
                            for total, codes in zip(totals, grams(data[start : start + BLOCK + 3])):
                                np.add.at(total, codes, 1)
                    kind, bucket = totals.nonzero()
                    yield pd.DataFrame({"lang": lang, "kind": kind, "bucket": bucket, "n": totals[kind, bucket]})

        counts = (
            labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
            .mapInPandas(count, "lang string, kind int, bucket int, n long")
            .groupBy("lang", "kind", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.sum("n").alias("size"), F.collect_list(F.struct("kind", "bucket", "n")).alias("counts"))
            .orderBy(F.desc("size"), "lang").limit(languages)
        )
        self.languages, tables = [], []
        for row in counts.toLocalIterator():
            table = np.zeros((2, buckets))
            kind, bucket, n = np.array(row.counts, dtype=np.int64).T
            table[kind, bucket] = n
            # One seen-everywhere run shared among the 256 possible next bytes smooths what a language never showed.
            tables.append(np.log(table + [[1 / 256], [1.0]]).astype(np.float32))
            self.languages.append(row.lang)
        self.tables = np.stack(tables, axis=2) if tables else np.zeros((2, buckets, 0), np.float32)

    def likelihoods(self, text: str) -> np.ndarray:
        """Log likelihood of each word of the text (rows) in each language (columns)."""
        data, words = letters(text), []
        for start in range(0, len(data) - 3, BLOCK):
            block = data[start : start + BLOCK + 3]
            runs, before = grams(block)
            logs = self.tables[0][runs] - self.tables[1][before]
            starts = np.flatnonzero(block[2:-1] == 32)
            words.append(np.add.reduceat(logs, starts if len(starts) and not starts[0] else np.r_[0, starts], axis=0))
        return np.concatenate(words)

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """The text's languages and their shares, largest first; none for texts without letters."""
        if not text or not self.languages or not LETTER.search(text):
            return []
        chosen, shares = choose_languages(self.likelihoods(text))
        return sorted(((self.languages[i], float(s)) for i, s in zip(chosen, shares)), key=lambda x: (-x[1], x[0]))


def fit_shares(odds: np.ndarray, shares: np.ndarray, steps: int = 50) -> tuple[np.ndarray, float]:
    """Shares that maximise the likelihood of words with these `odds` per language, and its logarithm.

    Expectation-maximisation: a language's next share is the mean probability that a word is in it.
    """
    for _ in range(steps):
        parts = odds * shares
        following = (parts / parts.sum(axis=1, keepdims=True)).mean(axis=0)
        done = np.abs(following - shares).max() < 1e-3
        shares = following
        if done:
            break
    return shares, float(np.log(odds @ shares).sum())


def choose_languages(logs: np.ndarray, penalty: float = PENALTY) -> tuple[list[int], np.ndarray]:
    """Columns of `logs` that a text is written in, and their shares.

    Starts from the best single language and adds others while each raises the
    log likelihood by more than `penalty` times the log of the number of words.
    The likelihood is concave in the shares, so its slope towards a language
    bounds what that can add, and most languages are ruled out without a fit.
    """
    logs = np.maximum(logs - logs.max(axis=1, keepdims=True), -WORST).astype(np.float64)
    odds, needed = np.exp(logs), penalty * np.log(len(logs) + 1)
    totals = logs.sum(axis=0)
    chosen = [int(totals.argmax())]
    shares, reached = np.ones(1), totals[chosen[0]]
    added = True
    while added:
        added = False
        slopes = (1 / (odds[:, chosen] @ shares)) @ odds - len(odds)
        slopes[chosen] = 0
        for i in np.argsort(-slopes, kind="stable"):
            if slopes[i] <= needed:
                break
            more, value = fit_shares(odds[:, [*chosen, i]], np.append(shares * 0.8, 0.2))
            if value - reached > needed:
                chosen, shares, reached, added = [*chosen, int(i)], more, value, True
                break
    return chosen, shares


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "languages") -> DataFrame:
    """`docs` with an array of (language, share), largest share first, in column `name`.

    Null texts, and those without a letter, get an empty array.  A column that
    has the name already is replaced; all others stay as they are.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<language string, share double>>")
    def mixtures(texts: pd.Series) -> pd.Series:
        found = shared.value
        return pd.Series([[{"language": a, "share": b} for a, b in found.mixture(t)] for t in texts], dtype=object)

    return docs.withColumn(name, mixtures(F.col(text)))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's language is kept from all learning: a quarter of them, by a checksum of the doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of every document and its share of the words; `und` with score 0 for texts without letters."""
    documents = read_table(spark, tables, "documents")
    model = LanguageModel(documents.where(~is_held_out(F.col("doc_id"))).select("text", "lang"))
    main = F.get("languages", 0)
    return with_languages(documents.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.coalesce(main["language"], F.lit("und")).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"),
    )
