"""Exact largest inner products by norm-bucketed retrieval."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.deploy import ship_to_executors
from blotter.llm.store import saved
from blotter.sources.tables import read_table

#: Vectors in a bucket, and queries in a block.
BUCKET, QUERIES = 4096, 1024
#: Coordinates that coordinate pruning looks at.
FOCUS = 4
#: Local cosine thresholds from which coordinates prune more than lengths.
COORDINATES_FROM = 0.6
#: Room for rounding in cosines and lengths.
SLACK = 1e-9
BLOCKS = "longest double, ids binary, lengths binary, vectors binary"


def integer_vector(vector: Column | str, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for a null vector or one with a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` largest inner products of each query with all other vectors.

    Both tables have vec_id long and vector array<bigint>, without nulls.
    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id.  A vector with a query's vec_id is the query's own.  A
    shorter vector counts as filled up with zeros, scores beyond 64 bits as
    the nearest 64-bit value, and a repeated query row is answered once more.

    Vectors are sorted by length and cut into buckets.  Each query's k-th best
    product with the longest bucket is its first threshold.  For a bucket, the
    threshold over the product of lengths is the cosine a vector must reach:
    above one the bucket is skipped, a high one prunes by single coordinates,
    a low one by length, and the products of what is left are computed.
    """
    ship_to_executors(vectors.sparkSession)
    size, rows = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    size = max(size, queries.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0])

    def sized(df: DataFrame) -> DataFrame:
        padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
        return df.select("vec_id", padded.alias("vector"), length.alias("length"))

    def blocks(df: DataFrame, rows_in_block: int, parts: int) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), rows_in_block):
                    part = batch.iloc[at : at + rows_in_block]
                    yield pd.DataFrame(
                        {
                            "longest": [part["length"].max()],
                            "ids": [part["vec_id"].to_numpy("int64").tobytes()],
                            "lengths": [part["length"].to_numpy("float64").tobytes()],
                            "vectors": [np.array(part["vector"].tolist(), dtype="int64").tobytes()],
                        }
                    )

        ordered = sized(df).repartitionByRange(parts, F.desc("length"), "vec_id")
        return ordered.sortWithinPartitions(F.desc("length"), "vec_id").mapInPandas(run, BLOCKS)

    buckets = saved(blocks(vectors, BUCKET, max(1, rows // BUCKET)), "vector-buckets")
    longest = buckets.orderBy(F.desc("longest")).limit(1).collect()
    first = longest[0].asDict() if longest else None

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.to_dict("records"):
                found = _search(block, first, None, k, size) if first else []
                thresholds = np.full(len(block["ids"]) // 8, -np.inf)
                for query, _, scores in found:
                    if len(scores) == k:
                        thresholds[query] = scores[-1]
                yield pd.DataFrame([block | {"least": thresholds.min(), "thresholds": thresholds.tobytes()}])

    asked = saved(
        blocks(queries, QUERIES, max(1, rows // BUCKET // 16))
        .mapInPandas(begin, BLOCKS + ", least double, thresholds binary")
        .select(F.monotonically_increasing_id().alias("block"), *(F.col(c).alias(f"q_{c}") for c in ("longest", "ids", "lengths", "vectors", "least", "thresholds"))),
        "query-blocks",
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.to_dict("records"):
                block = {c[2:]: v for c, v in tile.items() if c.startswith("q_")}
                ids = np.frombuffer(block["ids"], "int64")
                for query, found, scores in _search(block, tile, np.frombuffer(block["thresholds"]), k, size):
                    yield pd.DataFrame(
                        {"block": tile["block"], "place": query, "query_id": ids[query], "vec_id": found, "score": scores}
                    )

    # Blocks meet only where the longest vectors of both could reach the block's lowest threshold.
    reach = F.col("q_longest") * F.col("longest") * (1 + SLACK)
    tiles = buckets.join(asked, reach >= F.col("q_least"))
    found = tiles.mapInPandas(search, "block long, place int, query_id long, vec_id long, score long")
    best = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(block: dict, bucket: dict, thresholds: np.ndarray | None, k: int, size: int) -> Iterator[tuple]:
    """(query's place, vec_ids, scores) with the best k of a bucket that reach each query's threshold."""
    queries = np.frombuffer(block["vectors"], "int64").reshape(-1, size)
    query_ids, query_lengths = np.frombuffer(block["ids"], "int64"), np.frombuffer(block["lengths"])
    vectors = np.frombuffer(bucket["vectors"], "int64").reshape(-1, size)
    ids, lengths = np.frombuffer(bucket["ids"], "int64"), np.frombuffer(bucket["lengths"])
    # Products of floats are exact while every partial sum is below 2**53.
    exact = float(lengths.max(initial=0)) * float(query_lengths.max(initial=0)) < 2**53
    numbers = vectors.astype(float if exact else object)
    directions = vectors / np.maximum(lengths, 1e-300)[:, None]
    for place, query in enumerate(queries):
        threshold = -np.inf if thresholds is None else thresholds[place]
        near = np.arange(len(ids))
        if threshold > 0:
            cosine = threshold / (query_lengths[place] * lengths.max()) - SLACK
            if cosine > 1:
                continue
            if cosine >= COORDINATES_FROM:
                near = near[_by_coordinates(directions, query / query_lengths[place], cosine)]
            else:
                near = near[lengths * query_lengths[place] * (1 + SLACK) >= threshold]
        near = near[ids[near] != query_ids[place]]
        scores = numbers[near] @ query.astype(numbers.dtype)
        if not exact:
            scores = np.array([min(max(s, -(2**63)), 2**63 - 1) for s in scores], dtype="int64")
        scores = scores.astype("int64")
        keep = scores >= threshold if threshold > -np.inf else slice(None)
        near, scores = near[keep], scores[keep]
        if len(scores) > k:
            keep = scores >= np.partition(scores, -k)[-k]
            near, scores = near[keep], scores[keep]
        best = np.lexsort((ids[near], -scores))[:k]
        if len(best):
            yield place, ids[near][best], scores[best]


def _by_coordinates(directions: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors can have that cosine with `query`, judged by its largest coordinates one at a time."""
    possible = np.ones(len(directions), dtype=bool)
    width = np.arccos(min(1.0, cosine))
    for i in np.argsort(-np.abs(query))[:FOCUS]:
        angle = np.arccos(np.clip(query[i], -1, 1))
        lowest, highest = np.cos(min(np.pi, angle + width)), np.cos(max(0.0, angle - width))
        possible &= (directions[:, i] >= lowest - 1e-6) & (directions[:, i] <= highest + 1e-6)
    return possible


def nearest_embeddings(spark: SparkSession, tables: str, every: int = 50, k: int = 5) -> DataFrame:
    """For each embedding whose vec_id is divisible by `every`, the `k` others with the largest integer inner product."""
    embeddings = read_table(spark, tables, "embeddings").select("vec_id", integer_vector("embedding").alias("vector"))
    vectors = embeddings.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
