"""Near-duplicate documents by SimHash fingerprints and a byte-position index."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.store import saved, prepare_workers
from blotter.llm.words import LOWER, utf8
from blotter.sources.tables import read_table

SEED = 42
#: Postings above this many fingerprints are linked through shared one-bit neighbours instead of pairs.
LARGE_POSTING = 64


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The text's 64-bit SimHash as a signed integer.

    A-Z are lower-cased, words are runs without ASCII white space, and each
    run of `shingle_words` words (repeats included) is hashed with XXH64.  A
    shorter text is one shingle; a text without words has fingerprint 0.  A bit
    is set if it is set in more than half of the hashes.
    """
    words = utf8(text).translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """`simhash` of a text column, as a long."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


def similar_pairs(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) between different fingerprints at most `max_distance` (1 or 2) bits apart.

    `prints` has one row per distinct `fingerprint`.  The index lists
    fingerprints by the bytes they hold at given positions: fingerprints that
    differ in d bits share at least 8 - d positional bytes, hence 4 - d of the
    four byte pairs, and so at least one posting.  Pairs of a posting are kept
    if their tally of equal positional bytes reaches 8 - d, then verified by
    their bit distance.  The members of a posting above LARGE_POSTING entries
    are linked without forming its pairs: two fingerprints are close exactly
    if their sets of one-bit neighbours meet, and such a meeting point has at
    most 65 members.  Links may leave out pairs that others connect.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    pair = [F.expr(f"shiftrightunsigned(fingerprint, {16 * i}) & 65535L") for i in range(4)]
    keys = [
        F.concat_ws("-", F.lit(n), *(pair[i] for i in chosen))
        if max_distance == 1
        else F.lit(n) * F.lit(1 << 32) + pair[chosen[0]] * 65536 + pair[chosen[1]]
        for n, chosen in enumerate(combinations(range(4), 4 - max_distance))
    ]
    postings = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = postings.groupBy("key").count().where("count > 1")
    listed = saved(postings.join(sizes, "key"), "postings")

    usual = listed.where(F.col("count") <= LARGE_POSTING)
    a = usual.select("key", F.col("fingerprint").alias("a"))
    b = usual.select("key", F.col("fingerprint").alias("b"))
    differing = F.expr("a ^ b")
    tally = sum(F.when(F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0) for i in range(8))
    pairs = a.join(b, "key").where("a < b").where((tally >= 8 - max_distance) & (F.bit_count(differing) <= max_distance))

    large = listed.where(F.col("count") > LARGE_POSTING).select("fingerprint").distinct()
    if max_distance == 2:
        near = "concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))"
    else:
        near = "transform(sequence(0, 63), i -> struct(i, fingerprint | shiftleft(1L, i)))"
    meetings = (
        large.select("fingerprint", F.explode(F.expr(near)).alias("near"))
        .groupBy("near")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
        .where("a <> b")
    )
    return pairs.select("a", "b").union(meetings)


def near_duplicate_groups(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """`prints` (row_id, doc_id, fingerprint) with component_id and `kept`.

    component_id is the smallest doc_id reachable over links of at most
    `max_distance` bits (null if the group has no doc_id); `kept` marks one row of
    each group, that with the smallest doc_id, then row_id.  Equal
    fingerprints are merged before any comparison, so copies cost nothing.
    """
    distinct = saved(
        prints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first"),
        ),
        "fingerprints",
    )
    linked = connected_components(similar_pairs(distinct.select("fingerprint"), max_distance))
    rooted = saved(
        distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
            "root", F.coalesce("component", "fingerprint")
        ),
        "rooted",
    )
    groups = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min("first").alias("first"))
    named = rooted.select("fingerprint", "root").join(groups, "root").select("fingerprint", "component_id", "first")
    return prints.join(named, "fingerprint").select(
        *prints.columns, "component_id", (F.col("first.row_id") == F.col("row_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint (16 hexadecimal digits) and near-duplicate group.

    Null, empty and blank texts share fingerprint zero and are linked like any
    other; repeated rows stay and fall into one group.
    """
    prepare_workers(spark)
    documents = read_table(spark, tables, "documents")
    prints = saved(
        documents.select(
            F.monotonically_increasing_id().alias("row_id"), "doc_id", fingerprint("text").alias("fingerprint")
        ),
        "document-fingerprints",
    )
    return near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
