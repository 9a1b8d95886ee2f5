"""Street blocks: finding the place of an address from other incidents recorded there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shortest word that may be misspelt.
LEAST_LETTERS = 5
#: Coordinates are first counted in steps of this many degrees (about a metre), then sorted within one step only.
STEP = 1e-5


def street_block(address: Column) -> Column:
    """The address in upper case with single spaces, the streets of a crossing in text order; null when blank."""
    plain = F.regexp_replace(F.regexp_replace(F.upper(address), r"^\s+|\s+$", ""), r"\s+", " ")
    return F.when(plain != "", F.array_join(F.array_sort(F.split(plain, " & ")), " & "))


def exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of `value` per `keys`, the mean of the middle two for even numbers.

    Equal values are counted together, then whole steps of values, to find the
    step that holds the middle; only that step is put in order.  So a key with
    very many rows is neither held nor sorted in one task.
    """
    counted = values.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    step = F.floor(F.col(value) / STEP).alias("_step")
    before = Window.partitionBy(*keys).orderBy("_step")
    steps = counted.groupBy(*keys, step).agg(F.sum("_n").alias("_n")).select(
        *keys, "_step", (F.sum("_n").over(before) - F.col("_n")).alias("_before"), F.sum("_n").over(before).alias("_to"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_all"),
    )
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1

    def holds(rank: Column) -> Column:
        return (F.col("_before") < rank) & (rank <= F.col("_to"))

    middle = steps.where(holds(low) | holds(high)).drop("_to")
    within = Window.partitionBy(*keys, "_step").orderBy(value)
    placed = counted.withColumn("_step", step).join(middle, [*keys, "_step"]).withColumn("_to", F.col("_before") + F.sum("_n").over(within))
    placed = placed.withColumn("_before", F.col("_to") - F.col("_n"))
    return placed.groupBy(*keys).agg(
        ((F.max(F.when(holds(low), F.col(value))) + F.max(F.when(holds(high), F.col(value)))) / 2).alias(value)
    )


def known_blocks(placed: DataFrame) -> DataFrame:
    """(block, incidents, lat, lon) of the blocks in `placed` (block, lat, lon): number of incidents and median place."""
    sizes = placed.where("block IS NOT NULL").groupBy("block").agg(F.count("*").alias("incidents"))
    axes = F.explode(F.create_map(F.lit("lat"), F.col("lat"), F.lit("lon"), F.col("lon"))).alias("axis", "degrees")
    medians = exact_medians(placed.where("block IS NOT NULL").select("block", axes), ["block", "axis"], "degrees")
    place = medians.groupBy("block").agg(*(F.max(F.when(F.col("axis") == a, F.col("degrees"))).alias(a) for a in ("lat", "lon")))
    return sizes.join(place, "block")


def misspellings(blocks: DataFrame) -> DataFrame:
    """`blocks` with `word` and a `spelling` key, one row per way to drop at most one letter of one long word.

    Two words that differ by one letter added, dropped or replaced share a
    spelling, so an equi-join finds all similar blocks.
    """
    words = F.split("block", " ")
    each = blocks.select("*", F.posexplode(words).alias("place", "word"))
    each = each.where((F.length("word") >= LEAST_LETTERS) & ~F.col("word").rlike("[0-9]"))
    dropped = F.transform(
        F.sequence(F.lit(1), F.length("word")),
        lambda i: F.concat(F.substring(F.col("word"), F.lit(1), i - 1), F.substring(F.col("word"), i + 1, F.length("word"))),
    )
    around = F.transform(words, lambda w, i: F.when(i == F.col("place"), F.lit("")).otherwise(w)).alias("around")
    spelling = F.explode(F.array_distinct(F.concat(F.array("word"), dropped))).alias("spelling")
    return each.select(*blocks.columns, "word", around, "place", spelling)


def similar_blocks(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(block, similar) for each of the distinct `unknown` blocks that is one misspelt letter from a known one.

    Of several, the one with most incidents is taken, then the first in text order.
    """
    asked = misspellings(unknown.select("block")).withColumnsRenamed({"block": "_block", "word": "_word"})
    met = misspellings(known.select("block", "incidents")).join(asked, ["around", "place", "spelling"])
    close = met.where(F.levenshtein("word", "_word") == 1)
    best = close.groupBy("_block").agg(F.min(F.struct((-F.col("incidents")).alias("order"), F.col("block"))).alias("best"))
    return best.select(F.col("_block").alias("block"), F.col("best.block").alias("similar"))


def locate_by_block(lost: DataFrame, placed: DataFrame) -> DataFrame:
    """`lost` (with block) with the place of its block, learnt from `placed` (block, lat, lon).

    Adds found_block, lat and lon: those of the known block that equals the own
    one, else of a similar one; null without a match.
    """
    known = known_blocks(placed)
    asked = lost.where("block IS NOT NULL").select("block").distinct()
    exact = asked.join(known.select("block"), "block", "left_semi").withColumn("similar", F.col("block"))
    others = asked.join(known.select("block"), "block", "left_anti")
    matches = exact.unionByName(similar_blocks(others, known)).withColumnRenamed("similar", "found_block")
    places = matches.join(known.select(F.col("block").alias("found_block"), "lat", "lon"), "found_block")
    # Rows without an address, often a large share, stay out of the join.
    nowhere = [F.lit(None).cast(t).alias(c) for c, t in (("found_block", "string"), ("lat", "double"), ("lon", "double"))]
    return lost.where("block IS NOT NULL").join(places, "block", "left").select(*lost.columns, "found_block", "lat", "lon").unionByName(
        lost.where("block IS NULL").select(*lost.columns, *nowhere)
    )
