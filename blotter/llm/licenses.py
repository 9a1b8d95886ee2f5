"""Licence names and notices in documents, by diagonal voting of word pairs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences of widely used licence notices, with the label they add.  Words after a * set a licence apart and must be there.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit-notice",
    "Licensed under the Apache License, Version *2.0": "apache-2.0",
    "you may not use this file except in compliance with the License": "apache-notice",
    "the GNU *General Public License, version *2": "gpl-2.0",
    "the GNU *General Public License, version *3": "gpl-3.0",
    "you can redistribute it and/or modify it under the terms of the GNU *General Public License": "gpl-notice",
    "under the terms of the GNU *Lesser General Public License": "lgpl-notice",
    "under the terms of the GNU *Affero General Public License": "agpl-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd-notice",
    "may be used to *endorse or promote products derived from this software without specific prior written permission": "bsd-3-notice",
    "This Source Code Form is subject to the terms of the *Mozilla Public License": "mpl-notice",
    "This work is licensed under a *Creative Commons Attribution": "cc-notice",
}
#: Diagonals at most this far apart belong to one placement with words put in or left out.
NEIGHBOURS = 3
#: Share of a notice's word pairs that a placement must hold.
NOTICE_SHARE = 0.75


def template_pairs(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """Every pair of neighbouring words of the phrases and notices, with its place, and the places of pairs a notice needs."""
    rows = [("", 0, "", True, 1, [], "")]
    for is_phrase, templates in ((True, PHRASES), (False, notices)):
        for text, label in templates.items():
            marked = re.findall(r"\*?" + WORD, text.lower())
            words = [w.lstrip("*") for w in marked]
            needed = [i - 1 for i, w in enumerate(marked) if i and w[0] == "*"]
            rows += [(text, i, " ".join(pair), is_phrase, len(words) - 1, needed, label) for i, pair in enumerate(zip(words, words[1:]))]
    schema = "template string, template_place int, template_pair string, is_phrase boolean, pairs int, needed array<int>, label string"
    return spark.createDataFrame(rows, schema).withColumn("hash", F.xxhash64("template_pair"))


def pairs_in_order(hits: Column, pairs: Column) -> Column:
    """The most word pairs of a notice that stand in its order, each counted once, within about its length.

    `hits` are (place, template_place) of one placement.  Every pair that the
    notice may lack leaves room for NEIGHBOURS words put in.  `latest` has, per
    place in the notice, the latest starts of the chains of 1, 2, ... hits that
    end there or before; chains that have become too long are dropped.
    """
    room = pairs + NEIGHBOURS * F.floor(pairs * (1 - NOTICE_SHARE))
    none = F.array().cast("array<int>")
    # Of hits on one word, the last in the notice comes first, so that no chain takes two of them.
    ordered = F.array_sort(F.transform(hits, lambda h: F.struct(h["place"].alias("place"), (-h["template_place"]).alias("back"))))

    def add(done: Column, hit: Column) -> Column:
        before = F.coalesce(F.get(done["latest"], -hit["back"] - 1), none)
        chain = F.filter(F.concat(F.array(hit["place"]), before), lambda start: hit["place"] - start < room)
        latest = F.transform(
            done["latest"], lambda starts, i: F.when(i >= -hit["back"], F.zip_with(starts, chain, lambda a, b: F.greatest(a, b))).otherwise(starts)
        )
        return F.struct(F.greatest(done["most"], F.size(chain)).alias("most"), latest.alias("latest"))

    start = F.struct(F.lit(0).alias("most"), F.transform(F.sequence(F.lit(1), pairs), lambda _: none).alias("latest"))
    enough = F.size(F.array_distinct(hits["template_place"])) >= NOTICE_SHARE * pairs
    return F.when(enough, F.aggregate(ordered, start, add)["most"]).otherwise(0)


def find_licenses(docs: DataFrame, carry: list[str], text: str = "text", notices: dict[str, str] = NOTICES) -> DataFrame:
    """The `carry` columns of every row of `docs`, with n_words and what names or quotes a licence.

    Words are runs of letters, digits and non-ASCII characters in lower case.
    The hashes of all pairs of neighbouring words meet those of the templates;
    matches of one template on one diagonal (word place less template place)
    vote for it standing there.  A phrase needs all its pairs.  For notices,
    neighbouring diagonals are merged, and the placement is kept if
    NOTICE_SHARE of the pairs stand there in order, each counted once, within
    about the notice's length, among them all that end in a word marked with *.
    `notices` has the sentences to find, some hundred at most, with their labels.  Columns: n_phrases (places of phrases),
    first_word and last_word (their smallest and largest start, else null),
    phrase_labels, labels (with the notices'), and score: the best share of a
    template found, 0 for none.  Null and empty texts have no words.
    """
    kept = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    split = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"),
        *kept,
    )
    # The empty pair at the end meets the templates' empty pair, so that every document stays.
    pairs = F.concat(
        F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat_ws(" ", a, b)), F.array(F.lit(""))
    )
    carried = [f"carried_{i}" for i in range(len(carry))]
    rolling = split.select("row_id", F.size("words").alias("n_words"), *carried, F.posexplode(pairs).alias("place", "pair"))
    row = ["row_id", "n_words", *carried]
    # After this one exchange, each document's few matches are together for all steps.
    matches = (
        rolling.join(F.broadcast(template_pairs(docs.sparkSession, notices)), F.xxhash64("pair") == F.col("hash"))
        .where("pair = template_pair")
        .select(*row, "template", "is_phrase", "pairs", "needed", "label", "place", "template_place", (F.col("place") - F.col("template_place")).alias("diagonal"))
        .repartition("row_id")
    )
    along = Window.partitionBy("row_id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal", 1, -(10**9)).over(along) > F.when(F.col("is_phrase"), 0).otherwise(NEIGHBOURS)
    placements = (
        matches.withColumn("apart", apart.cast("int"))
        .withColumn("placement", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*row, "template", "is_phrase", "pairs", "needed", "label", "placement")
        .agg(
            F.min("diagonal").alias("start"),
            F.count("*").alias("votes"),
            F.collect_list(F.when(~F.col("is_phrase"), F.struct("place", "template_place"))).alias("hits"),
        )
        .withColumn("held", F.when(F.col("is_phrase"), F.col("votes")).otherwise(pairs_in_order(F.col("hits"), F.col("pairs"))))
        .where(F.size(F.array_except("needed", F.col("hits")["template_place"])) == 0)
        .withColumn("share", F.col("held") / F.col("pairs"))
    )
    named = F.col("label") != ""
    phrase = named & F.col("is_phrase") & (F.col("share") == 1)
    notice = named & ~F.col("is_phrase") & (F.col("share") >= NOTICE_SHARE)
    found = placements.groupBy(*row).agg(
        F.count(F.when(phrase, 1)).alias("n_phrases"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set(F.when(phrase | notice, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(phrase | notice, F.col("share"))), F.lit(0.0)).alias("score"),
    )
    return found.select(
        *(F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)),
        F.col("n_words").cast("long").alias("n_words"),
        "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score",
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: where it names the MIT, Apache or General Public License, and which notices it quotes."""
    found = find_licenses(read_table(spark, tables, "documents"), ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
