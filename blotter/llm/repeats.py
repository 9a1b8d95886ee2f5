"""Removing passages that repeat across documents, found by recompression."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.store import saved, prepare_workers
from blotter.llm.words import byte_blocks, utf8
from blotter.sources.tables import read_table

#: Characters of text that are recompressed at a time.
BLOCK = 2_000_000
#: Rounds of naming runs and pairs; every round makes symbols longer, but lets them depend on more words around them.
ROUNDS = 3
#: An odd base and its inverse modulo 2**64, for hashes of word ranges.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: Distinct words whose hashes a task remembers.
WORDS_HELD = 300_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled so that all its bits depend on each other (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_HELD:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


class RangeHashes:
    """Hashes of any range of a sequence of word hashes, equal for equal words."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words), BASE).cumprod()
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
        self.scale = np.concatenate([np.ones(1, np.uint64), np.full(len(words), INVERSE).cumprod()])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.scale[start])


def recompressed(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, low, high) of the symbols after ROUNDS rounds; `ends` marks the separators between documents.

    A round names every maximal run of one symbol, then splits the alphabet in
    two by a bit of the name and names every pair of a left and a right symbol.
    Names are hashes of what they stand for, so all tasks agree on them.  A
    symbol's name depends only on the words from low to high: wherever those
    stand, the same symbol arises.
    """
    names, low, high = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    for turn in range(ROUNDS):
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        after = np.append(first[1:], len(names))
        length = (after - first).astype(np.uint64)
        low, high = low[np.maximum(first - 1, 0)], high[np.minimum(after, len(names) - 1)]
        names, ends = np.where(length > 1, mixed(names[first] + length * BASE), names[first]), ends[first]

        right = (mixed(names + np.uint64(turn + 1)) >> np.uint64(63)).astype(bool)
        pair = np.append(~right[:-1] & right[1:] & ~ends[:-1] & ~ends[1:], False)
        before, behind = np.append(low[:1], low[:-1]), np.append(high[1:], high[-1:])
        low, high = np.where(right, before, low), np.where(right, high, behind)
        joined = np.where(pair, mixed(names * BASE + np.append(names[1:], names[-1:])), names)
        left = np.flatnonzero(~np.append(False, pair[:-1]))
        names, low, high, ends = joined[left], low[left], high[left], ends[left]
    return names[~ends], low[~ends], high[~ends]


def least_in_ranges(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Index of the first least value in each range start..stop; -1 for an empty range."""
    found = np.full(len(start), -1)
    size, best = stop - start, np.arange(len(values))
    level = 0
    while len(best) and (size >= 1 << level).any():
        at = np.flatnonzero((size >= 1 << level) & (size < 2 << level))
        a, b = best[start[at]], best[stop[at] - (1 << level)]
        found[at] = np.where(values[a] <= values[b], a, b)
        a, b = best[: -(1 << level)], best[1 << level :]
        best, level = np.where(values[a] <= values[b], a, b), level + 1
    return found


def passages(texts: list[str | None], window: int, hashes: WordHashes) -> list[tuple]:
    """For each text: n_words, SHA-256 of its words, and its windows in groups (symbol, context, start, count).

    Every window of `window` words is put under one symbol that depends on words
    of the window alone, that with the least hash of those words, so equal
    windows are under equal symbols.  Neighbouring windows under one symbol form a group, whose context
    is a hash of all its words.  A window without such a symbol, as in long runs
    of a word, is put under its own hash, together with equal neighbours.
    """
    found, streams, begins, numbers, at = [], [], [], [], 0
    for i, text in enumerate(texts):
        words = utf8(text).split()
        found.append([len(words), sha256(b" ".join(words)).hexdigest(), *(np.zeros(0, np.int64) for _ in range(4))])
        if len(words) >= window:
            streams.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
            begins.append(at + 1)
            numbers.append(i)
            at += len(words) + 1
    if not streams:
        return found
    begin, sizes = np.array(begins), np.array([len(s) for s in streams])
    words = np.zeros(at + 1, np.uint64)
    ends = np.zeros(at + 1, bool)
    ends[begin - 1] = ends[at] = True
    words[~ends] = np.concatenate(streams)
    _, low, high = recompressed(words, ends)
    ranges = RangeHashes(words)
    # A symbol may stand for a common word or two; with all words it depends on, it is rare unless text repeats.
    names = ranges.of(low, high)

    counts = sizes - window + 1
    document = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = begin[document] + place
    chosen = least_in_ranges(names, np.searchsorted(low, start), np.searchsorted(high, start + window, side="right"))
    symbols = np.where(chosen >= 0, names[chosen], 0).astype(np.uint64)
    alone = np.flatnonzero(chosen < 0)
    symbols[alone] = ranges.of(start[alone], start[alone] + window)

    same = (document[1:] == document[:-1]) & (chosen[1:] == chosen[:-1]) & (symbols[1:] == symbols[:-1])
    first = np.flatnonzero(np.append(True, ~same))
    count = np.diff(np.append(first, len(start)))
    whole = ranges.of(start[first], start[first] + count + window - 1)
    context = np.where(chosen[first] < 0, symbols[first], whole)
    cuts = np.searchsorted(document[first], np.arange(1, len(sizes)))
    columns = [np.split(c, cuts) for c in (symbols[first].view(np.int64), context.view(np.int64), place[first], count)]
    for i, *groups in zip(numbers, *columns):
        found[i][2:] = groups
    return found


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_words, n_removed, kept_sha256, and kept (null where nothing was removed).

    Words are runs without ASCII white space.  A word is removed if a run of
    `window` words over it also stands in a document with a smaller doc_id, as
    the texts were given.  Null, empty and shorter texts stay whole, as do rows
    without a doc_id, which also give no cause to remove anything.

    Groups of windows whose symbol and context another document shares are
    settled at once.  Where contexts under one symbol differ, the first document
    of each context is compared with those of the others window by window.
    """
    prepare_workers(docs.sparkSession)
    key = ["doc_id", "content"]
    keyed = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    schema = "n_words long, sha string, symbol array<long>, context array<long>, start array<long>, count array<long>"

    @F.pandas_udf(schema)
    def parse(texts: pd.Series) -> pd.DataFrame:
        contents, hashes, rows = texts.tolist(), WordHashes(), []
        for a, b in byte_blocks(contents, BLOCK):
            rows += passages(contents[a:b], window, hashes)
        return pd.DataFrame(rows, columns=["n_words", "sha", "symbol", "context", "start", "count"])

    parsed = saved(keyed.select(*key, parse("text").alias("parsed")).select(*key, "parsed.*"), "passages")
    groups = parsed.where("doc_id IS NOT NULL").select(
        *key, F.explode(F.arrays_zip("symbol", "context", "start", "count")).alias("group")
    ).select(*key, "group.*")
    symbols = groups.groupBy("symbol").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    shared = saved(groups.join(symbols.select("symbol"), "symbol"), "shared-passages")

    contexts = shared.groupBy("symbol", "context").agg(F.min("doc_id").alias("least"))
    contexts = saved(contexts, "contexts")
    kinds = contexts.groupBy("symbol").agg(F.count("*").alias("contexts"))
    settled = F.col("doc_id") > F.col("least")
    touched = (
        shared.join(contexts, ["symbol", "context"])
        .join(kinds, "symbol")
        .where(settled | (F.col("contexts") > 1))
        .groupBy(*key)
        .agg(
            F.collect_set(F.when(settled, F.struct("start", "count"))).alias("spans"),
            F.collect_set(F.when(~settled, F.struct("symbol", "start", "count"))).alias("open"),
        )
    )
    affected = saved(keyed.join(touched, key).dropDuplicates(key), "affected-documents")

    @F.pandas_udf("array<struct<symbol:long,hash:long,start:long>>")
    def windows(texts: pd.Series, opened: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([_window_hashes(t, o, window, hashes) for t, o in zip(texts, opened)])

    single = saved(
        affected.where(F.size("open") > 0).select(*key, F.explode(windows("text", "open")).alias("one")).select(*key, "one.*"), "windows"
    )
    earliest = single.groupBy("symbol", "hash").agg(F.min("doc_id").alias("least"))
    partly = (
        single.join(earliest, ["symbol", "hash"]).where("doc_id > least").groupBy(*key).agg(F.collect_set("start").alias("starts"))
    )

    @F.pandas_udf("n_removed long, kept string, kept_sha256 string")
    def cut(texts: pd.Series, spans: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [_cut(t, s, p, window) for t, s, p in zip(texts, spans, starts)]
        return pd.DataFrame(rows, columns=["n_removed", "kept", "kept_sha256"])

    none = F.array().cast("array<long>")
    removed = (
        affected.join(partly, key, "left")
        .where((F.size("spans") > 0) | F.col("starts").isNotNull())
        .select(*key, cut("text", "spans", F.coalesce("starts", none)).alias("cut"))
        .select(*key, "cut.*")
    )
    return parsed.select(*key, "n_words", "sha").join(removed, key, "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_sha256", "sha").alias("kept_sha256"), "kept"
    )


def _window_hashes(text: str, opened: list, window: int, hashes: WordHashes) -> list[tuple]:
    words = utf8(text).split()
    ranges = RangeHashes(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
    count = np.array([o["count"] for o in opened])
    first = np.repeat(np.array([o["start"] for o in opened]), count)
    start = first + np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
    symbols = np.repeat(np.array([o["symbol"] for o in opened]), count)
    found = ranges.of(start, start + window).view(np.int64)
    return list(zip(symbols.tolist(), found.tolist(), start.tolist()))


def _cut(text: str, spans: list, starts: list, window: int) -> tuple[int, str, str]:
    words = utf8(text).split()
    change = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        change[span["start"]] += 1
        change[span["start"] + span["count"] + window - 1] -= 1
    for start in starts:
        change[start] += 1
        change[start + window] -= 1
    covered = np.cumsum(change[:-1]) > 0
    kept = b" ".join(w for w, gone in zip(words, covered) if not gone)
    return int(covered.sum()), kept.decode("utf-8", "replace"), sha256(kept).hexdigest()


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once passages of 50 words or more that an earlier document holds are removed."""
    return without_repeats(read_table(spark, tables, "documents")).drop("kept")
