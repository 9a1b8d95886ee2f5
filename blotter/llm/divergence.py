"""How far the word use of each source differs from that of the other sources of its language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.store import prepare_workers, saved
from blotter.llm.words import LOWER_LETTERS, utf8, word_runs
from blotter.sources.tables import read_table

#: Shares are counted in billionths.
SHARE = 1_000_000_000
#: Distinct terms of single documents that a task counts together before it sends them on.
HELD_TERMS = 1_000_000
#: Counts (groups times terms) that are compared in one task.
SEGMENT_COUNTS = 1 << 19


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) from `docs` (text, lang, source): occurrences and documents of each term in each group.

    Every group also has a row with a null term.  Tasks add up what they see of
    a group before anything is shuffled, and rows then meet by language and term,
    so neither a large source nor a frequent term lands in one task.
    """
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, seen, held = defaultdict(Counter), defaultdict(Counter), 0

        def result() -> Iterator[pd.DataFrame]:
            for (lang, source), found in terms.items():
                names = [None, *(t.decode("utf-8", "replace") for t in found)]
                numbers = {"n": [0, *found.values()], "docs": [0, *map(seen[lang, source].__getitem__, found)]}
                yield pd.DataFrame({"lang": lang, "source": source, "term": pd.Series(names, dtype=object), **numbers})

        for batch in batches:
            for text, *group in zip(batch["text"], batch["lang"], batch["source"]):
                own, distinct = terms[*group], set()
                for words in word_runs(utf8(text).translate(LOWER_LETTERS)):
                    own.update(words)
                    distinct.update(words)
                seen[*group].update(distinct)
                held += len(distinct)
                if held > HELD_TERMS:
                    yield from result()
                    terms, seen, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from result()

    parts = docs.select("text", "lang", "source").mapInPandas(count, "lang string, source string, term string, n long, docs long")
    return parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


class SegmentTrees:
    """Segment trees over the counts of many groups, in which equal runs of counts are one node.

    `counts` has a row per group and a column per term.  Nodes are numbered per
    level; two runs have the same number exactly if all their counts are equal.
    """

    def __init__(self, counts: np.ndarray):
        self.terms = counts.shape[1]
        filled = np.full((len(counts), 1 << max(0, self.terms - 1).bit_length()), -1, dtype=np.int64)
        filled[:, : self.terms] = counts
        #: The distinct counts; -1 stands for places after the last term.
        self.leaves, nodes = np.unique(filled, return_inverse=True)
        nodes = nodes.reshape(filled.shape)
        self.levels = []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            distinct, following = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.levels.append((size, np.stack(np.divmod(distinct, size))))
            nodes = following.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def compare(self, a: int, b: int, places: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Walk two groups' trees at once: their distinct pairs of leaves, and how often each pair occurs.

        Node pairs that are equal are met once, however many places they stand
        at.  With `places`, the last array is which pair stands at each term instead.
        """
        left, right, times = self.roots[[a]], self.roots[[b]], np.ones(1, dtype=np.int64)
        at = np.zeros(1, dtype=np.int64)
        for size, children in reversed(self.levels):
            below = children[:, left] * size + children[:, right]
            distinct, which = np.unique(below, return_inverse=True)
            which = which.reshape(below.shape)
            if places:
                at = which[:, at].T.ravel()
            else:
                sums = np.zeros(len(distinct), dtype=np.int64)
                for side in which:
                    np.add.at(sums, side, times)
                times = sums
            left, right = np.divmod(distinct, size)
        return left, right, at[: self.terms] if places else times


def shares(counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Smoothed shares of terms with these counts, in billionths and at least 1; places without a term (-1) all get 1."""
    whole = total + 2 * vocabulary
    return np.array([1 if c < 0 else 1 + SHARE * (c + 2) // whole for c in counts.tolist()], dtype=np.int64)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The triangular divergence of each pair of shares, rounded down."""
    return (p - q) ** 2 // (p + q)


def compare_groups(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """Part sums for all pairs of sources, and each source's `top` terms, over the terms of one segment of a language."""
    groups = rows[rows["term"].isna()].sort_values("source")
    found = rows[rows["term"].notna()]
    sources, totals, vocabulary = groups["source"].tolist(), groups["total"].tolist(), int(groups["vocabulary"].iloc[0])
    # Text order is by code point here, which is also the order of the UTF-8 bytes.
    terms = sorted(set(found["term"]))
    counts = np.zeros((len(sources) + 1, len(terms)), dtype=np.int64)
    column = found["term"].map({t: i for i, t in enumerate(terms)}).to_numpy(dtype=np.int64)
    counts[found["source"].map({s: i for i, s in enumerate(sources)}).to_numpy(dtype=np.int64), column] = found["n"]
    counts[-1] = counts.sum(axis=0)
    out = []
    if terms:
        trees = SegmentTrees(counts)
        priced = [shares(trees.leaves, total, vocabulary) for total in [*totals, sum(totals)]]
    for i, source in enumerate(sources):
        for j in range(i):
            value = 0
            if terms:
                left, right, times = trees.compare(i, j)
                value = int((divergence(priced[i][left], priced[j][right]) * times).sum())
            out += [(source, "pair", sources[j], value), (sources[j], "pair", source, value)]
        if terms:
            left, right, at = trees.compare(i, len(sources), places=True)
            p, q = priced[i][left], priced[-1][right]
            values = np.where((trees.leaves[left] > 0) & (p > q), divergence(p, q), -1)[at]
            best = np.argsort(-values, kind="stable")[:top]
            out += [(source, "term", terms[t], int(values[t])) for t in best if values[t] >= 0]
    result = pd.DataFrame(out, columns=["source", "part", "item", "value"]).astype({"value": "int64"})
    result.insert(0, "lang", groups["lang"].iloc[0])
    return result


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the word use of every source with the other sources of its language and with the language as a whole.

    `docs` has text, lang and source, nulls in which count as ''.  A language keeps
    the terms in at least `least_docs` of its documents.  Returns (lang,
    source, part, item, value, rank): part 'pair' has each other source and the
    divergence of both over all kept terms; part 'term' the `top` terms that the
    source uses most above the language's share.  Ranks start at 1, with the
    highest value first and ties in text order.  A source whose texts hold no kept
    term is compared by its smoothed shares alone; where a language keeps no
    term, all pairs have value 0.

    Terms are dealt into segments by a hash, each with all groups' counts; its
    trees are compared in one task, and the segments' sums added up.  The pairs
    grow with the square of a language's sources, as the result does.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    term = Window.partitionBy("lang", "term")
    counted = count_terms(texts).withColumn("docs", F.sum("docs").over(term)).where((F.col("docs") >= least_docs) | F.col("term").isNull())
    counted = saved(counted.select("lang", "source", "term", "n"), "term-counts")

    groups = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = counted.groupBy("lang", "term").agg(F.count("*").alias("sources")).groupBy("lang").agg(
        F.count("term").alias("vocabulary"), F.max(F.when(F.col("term").isNull(), F.col("sources"))).alias("sources")
    )
    segments = F.ceil(F.col("vocabulary") * (F.col("sources") + 1) / SEGMENT_COUNTS)
    sizes = saved(sizes.select("lang", "vocabulary", F.greatest(segments, F.lit(1)).alias("segments")), "vocabularies")
    zero = F.lit(0).cast("long")
    each = F.explode(F.sequence(zero, F.col("segments") - 1)).alias("segment")
    marks = groups.join(sizes, "lang").select("lang", each, "source", F.lit(None).cast("string").alias("term"), zero.alias("n"), "total", "vocabulary")
    segment = F.pmod(F.xxhash64("term"), F.col("segments"))
    kept = counted.where("term IS NOT NULL").join(sizes, "lang").select("lang", segment.alias("segment"), "source", "term", "n", zero.alias("total"), zero.alias("vocabulary"))

    compared = marks.unionByName(kept).groupBy("lang", "segment").applyInPandas(
        lambda rows: compare_groups(rows, top), "lang string, source string, part string, item string, value long"
    )
    values = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Which sources of each language use words unlike the others, and the terms that set them apart."""
    return source_divergence(read_table(spark, tables, "documents")).select("lang", "source", "part", "item", "value", "rank")
