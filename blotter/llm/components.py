"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.store import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of `edges` (a long, b long) that aren't the smallest of their component.

    Each pass hangs every node's larger neighbours on its smallest neighbour,
    then its smaller ones (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), until only stars are left; the number of passes grows
    with the logarithm of the graph.  Every pass is written to shared storage.
    """
    links = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    state = _digest(links)
    while state[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = saved(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _digest(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(hash(v, u))")).first())
