"""Finding and removing documents that hold benchmark text, with suffix arrays of the documents."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.deploy import ship_to_executors
from blotter.llm.store import saved
from blotter.llm.words import LOWER_ALNUM, byte_blocks, utf8
from blotter.sources.tables import read_table

#: Characters of documents in one suffix array.
SHARD = 8_000_000
#: Bytes of words, word numbers and item names in one broadcast index; as Python objects they take up to ten times as much.
BENCHMARK_PART = 32_000_000
OVERLAP = "n_words long, spans array<struct<start:long,stop:long>>, items array<string>, longest long"


def suffix_array(ids: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the suffixes of `ids`, ordered by at least their first `depth` ids (prefix doubling)."""
    rank = np.unique(ids, return_inverse=True)[1].astype(np.int64) + 1
    reach = 1
    while reach < depth and len(rank):
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:]
        distinct, rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)
        rank, reach = rank + 1, reach * 2
        if len(distinct) == len(rank):
            break
    return np.argsort(rank, kind="stable")


class BenchmarkIndex:
    """The words of some benchmark texts, as numbers, each text once; suffixes and windows are slices of them."""

    def __init__(self, texts: list[tuple[Sequence[str], str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.owners: dict[bytes, set[str]] = defaultdict(set)
        self.shortest, self.depth = window, 1
        for items, text in texts:
            words = utf8(text).translate(LOWER_ALNUM).split()
            if not words:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], dtype=">u4").tobytes()
            size = min(window, len(words))
            self.shortest, self.depth = min(self.shortest, size), max(self.depth, len(words))
            self.owners[ids].update(items)
        self.window = window

    def search(self, documents: list[str | None]) -> list[tuple]:
        """OVERLAP of each document, all searched through one suffix array."""
        counts, known = [], []
        find = self.vocabulary.get
        for text in documents:
            words = utf8(text).translate(LOWER_ALNUM).split()
            counts.append(len(words))
            known += [find(w, 0) for w in words]
            known.append(0)
        ids = np.array(known, dtype=np.int64)
        starts = np.concatenate([[0], np.cumsum(np.array(counts, dtype=np.int64) + 1)])
        # Only runs of benchmark words that are long enough for a window can hold a match.
        breaks = np.flatnonzero(ids == 0)
        runs = np.diff(breaks, prepend=-1) - 1
        held = np.flatnonzero(np.repeat(runs >= self.shortest, runs + 1))
        text = ids[held]
        order = suffix_array(text, self.depth)
        order = order[text[order] > 0].tolist()
        content = text.astype(">u4").tobytes()

        spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
        items: dict[int, set[str]] = defaultdict(set)
        longest: dict[int, int] = defaultdict(int)
        for ids, start, size, owners in self._windows() if order else ():
            prefix = ids[start : start + size]
            low = bisect_left(order, prefix, key=lambda p: content[4 * p : 4 * p + size])
            if low == len(order) or content[4 * order[low] : 4 * order[low] + size] != prefix:
                continue
            high = bisect_right(order, prefix, lo=low, key=lambda p: content[4 * p : 4 * p + size])
            places = held[order[low:high]]
            documents_hit = np.searchsorted(starts, places, side="right") - 1
            suffix = ids[start:]
            # The suffix's longest matches stand next to where it would be inserted itself.
            at = bisect_left(order, suffix, lo=low, hi=high, key=lambda p: content[4 * p : 4 * p + len(suffix)])
            for i in {max(low, at - 1), min(high - 1, at)}:
                document = int(documents_hit[i - low])
                longest[document] = max(longest[document], _common(content, 4 * order[i], suffix))
            for document, place in zip(documents_hit.tolist(), (places - starts[documents_hit]).tolist()):
                spans[document].append((place, place + size // 4))
                items[document] |= owners
        return [
            (n, _merged(spans.get(i, ())), sorted(items.get(i, ())), longest.get(i, 0))
            for i, n in enumerate(counts)
        ]

    def _windows(self) -> Iterator[tuple[bytes, int, int, set[str]]]:
        """Each text's word numbers with the start and size in bytes of each of its windows, and its items."""
        for ids, owners in self.owners.items():
            size = min(4 * self.window, len(ids))
            for start in range(0, len(ids) - size + 1, 4):
                yield ids, start, size, owners


def _common(content: bytes, start: int, suffix: bytes) -> int:
    """Words that `content` from `start` on shares with the start of `suffix`."""
    a = np.frombuffer(content[start : start + len(suffix)], ">u4")
    b = np.frombuffer(suffix, ">u4")[: len(a)]
    return int(np.argmin(np.append(a == b, False)))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def with_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text") -> DataFrame:
    """`docs` with `overlap`: n_words, n_hit, spans, items and longest.

    A-Z are lower-cased; words are runs of ASCII letters, digits and non-ASCII
    characters.  A benchmark item (item_id, text) has a window for each run of
    `window` words, or one if it is shorter; spans are the word ranges of the
    document that such windows cover, n_hit their words, items the sorted
    item_ids as strings, and longest the most words in a row that match the
    benchmark from some window on.  Texts that are null or without words have no
    windows and no hits; items without an item_id mark words but are not listed.

    Every task sorts the suffixes of its documents and looks up each benchmark
    suffix by binary search.  Items with the same text are merged first.  The
    benchmark is then broadcast in parts of about BENCHMARK_PART, one search of
    the documents for each, so it may grow.
    """
    ship_to_executors(docs.sparkSession)
    merged = benchmark.groupBy("text").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    benchmark = saved(merged, "benchmark-texts")
    # A text of n bytes has at most n / 2 words, of 4 bytes each as numbers.
    names = F.aggregate("items", F.lit(0), lambda done, item: done + F.octet_length(item) + 8)
    size = benchmark.agg(F.coalesce(F.sum(3 * F.coalesce(F.octet_length("text"), F.lit(0)) + names), F.lit(0))).first()[0]
    parts = size // BENCHMARK_PART + 1
    found = []
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) if parts > 1 else benchmark
        texts = [(r[0], r[1]) for r in rows.select("items", "text").collect()]
        docs = docs.withColumn(f"overlap_{part}", _search(docs.sparkSession, texts, window, text))
        found.append(f"overlap_{part}")
    spans = F.array_sort(F.concat(*(F.col(c)["spans"] for c in found)))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("words")),
        lambda done, s: F.struct(
            F.greatest(done["stop"], s["stop"]).alias("stop"),
            (done["words"] + F.greatest(F.lit(0).cast("long"), s["stop"] - F.greatest(done["stop"], s["start"]))).alias("words"),
        ),
    )["words"]
    overlap = F.struct(
        F.col(found[0])["n_words"].alias("n_words"),
        covered.alias("n_hit"),
        spans.alias("spans"),
        F.array_sort(F.array_distinct(F.concat(*(F.col(c)["items"] for c in found)))).alias("items"),
        F.greatest(F.lit(0), *(F.col(c)["longest"] for c in found)).alias("longest"),
    )
    return docs.withColumn("overlap", overlap).drop(*found)


def _search(spark: SparkSession, benchmark: list[tuple], window: int, text: str) -> Column:
    shared = spark.sparkContext.broadcast(BenchmarkIndex(benchmark, window))

    @F.pandas_udf(OVERLAP)
    def search(texts: pd.Series) -> pd.DataFrame:
        contents, rows = texts.tolist(), []
        for start, stop in byte_blocks(contents, SHARD):
            rows += shared.value.search(contents[start:stop])
        return pd.DataFrame(rows, columns=["n_words", "spans", "items", "longest"])

    return search(F.col(text))


#: Whether a document's overlap counts as contamination: hits in at least a twentieth of its words.
CONTAMINATED = "overlap.n_hit > 0 AND 20 * overlap.n_hit >= overlap.n_words"


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` (with text, and any other columns) without those of which at least a twentieth is benchmark text."""
    whole = docs.select("text", F.struct(*docs.columns).alias("document"))
    return with_benchmark_overlap(whole, benchmark).where(f"NOT ({CONTAMINATED})").select("document.*")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is benchmark text, of which items, and whether it is contaminated."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    found = with_benchmark_overlap(documents, read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        F.expr(CONTAMINATED).alias("contaminated"),
        "overlap.longest",
    )
