"""Toxicity of texts by boosted trees over dense features, learned from labelled documents."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.store import saved, prepare_workers
from blotter.sources.tables import read_table

#: Common English insults.
INSULTS = frozenset(
    "idiot moron stupid dumb loser scum trash garbage clown pathetic worthless disgusting imbecile fool bastard filth vermin".split()
)
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split())
WORD = re.compile(r"[^\W_]+")
#: Letters with digits or symbols between them, as in id1ot or i*d*i*o*t.
OBFUSCATED = re.compile(r"[^\W\d_](?:[0-9@$*!.+_-]+[^\W\d_]){1,}")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
MARKS = re.compile(r"[!?*#%&$]")
#: Labelled documents that a model is fitted on at most.
TRAINING_ROWS = 20_000
#: Entries of the learned lexicon, and words between a hit and a second-person word that count as near.
LEXICON, NEAR = 400, 5


def stems(word: str) -> set[str]:
    """The word and its first 5 and 7 letters, which compounds and endings share."""
    return {word, word[:5], word[:7]}


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Stems that mark toxic texts, with their log odds, from `labelled` (text, toxic); at most LEXICON entries."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                words = set(WORD.findall((text or "").lower()))
                (toxic if label else other).update({s for w in words for s in stems(w)})
        yield pd.DataFrame([(s, n, other[s]) for s, n in toxic.items()], columns=["stem", "toxic", "other"]).astype({"stem": object})
        rest = [(s, 0, n) for s, n in other.items() if s not in toxic]
        yield pd.DataFrame(rest, columns=["stem", "toxic", "other"]).astype({"stem": object})

    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    totals = labelled.mapInPandas(count, "stem string, toxic long, other long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    odds = F.log((F.col("toxic") + 0.5) / bad) - F.log((F.col("other") + 0.5) / good)
    ranked = totals.where(F.col("toxic") >= max(3, bad // 200)).withColumn("odds", odds).where(f"odds > {log(4)}")
    best = ranked.orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "stem").limit(LEXICON)
    return {r.stem: r.odds for r in best.collect()}


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Rates per word or character: lexicon and insult density, second-person proximity, capitals, marks, obfuscation."""
    text = text or ""
    words = WORD.findall(text.lower())
    n, characters = len(words) + 1, len(text) + 1
    weights = [max(map(lexicon.get, stems(w), (0.0, 0.0, 0.0))) for w in words]
    hits = [i for i, w in enumerate(weights) if w]
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in {*hits, *insults})
    return [
        len(hits) / n,
        sum(weights) / n,
        sum(sorted(weights, reverse=True)[:5]),
        sum(w > 3 for w in weights) / n,
        float(len({words[i] for i in hits})),
        len(insults) / n,
        near / n,
        len(CAPITALS.findall(text)) / characters,
        len(MARKS.findall(text)) / characters,
        len(OBFUSCATED.findall(text)) / n,
        log(n),
    ]


class ToxicityModel:
    """Scores texts with a lexicon, boosted trees over `features`, and an isotonic calibration of their output."""

    def __init__(self, labelled: DataFrame):
        """Fit on `labelled` (doc_id, text, toxic 0 or 1), all of whose rows are used.

        One half of the rows gives the lexicon, the other half the trees; a third
        of that half sets the calibration.  Where a part has only one of the two
        labels, every text gets the share of toxic rows as its score.
        """
        prepare_workers(labelled.sparkSession)
        part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(6))
        rows = saved(labelled.select("text", F.col("toxic").cast("int").alias("toxic"), part.alias("part")), "labelled")
        self.share = rows.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        self.lexicon = learn_lexicon(rows.where("part < 3"))
        fitted = saved(
            rows.where("part >= 3").select(self._features("text").alias("features"), F.col("toxic").cast("double").alias("label"), "part"), "features"
        )
        labels = {(r.held, r.label) for r in fitted.select((F.col("part") == 5).alias("held"), "label").distinct().collect()}
        self.trees = self.calibration = None
        if len(labels) == 4:
            vectors = fitted.withColumn("features", array_to_vector("features"))
            trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7)
            self.trees = trees.fit(vectors.where("part < 5"))
            margins = self.trees.transform(vectors.where("part = 5")).select("label", vector_to_array("probability")[1].alias("margin"))
            self.calibration = IsotonicRegression(featuresCol="margin").fit(margins)

    def _features(self, text: str) -> Column:
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def of_batch(texts: pd.Series) -> pd.Series:
            return pd.Series([features(t, lexicon) for t in texts])

        return of_batch(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """`docs` with toxicity, from 0 to 1; null and empty texts are scored as texts without words."""
        if self.trees is None:
            return docs.withColumn("toxicity", F.lit(float(self.share)))
        names = [f"carried_{i}" for i in range(len(docs.columns))]
        carried = docs.toDF(*names).withColumn("features", array_to_vector(self._features(names[docs.columns.index("text")])))
        scored = self.trees.transform(carried).select(*names, vector_to_array("probability")[1].alias("margin"))
        scored = self.calibration.setPredictionCol("toxicity").transform(scored)
        return scored.select(*(F.col(n).alias(c) for n, c in zip(names, docs.columns)), "toxicity")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from all learning: a fifth of them, by a checksum of the doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """At most `limit` rows (doc_id, text, toxic) with a label that isn't held out, picked by a hash of the doc_id."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~is_held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model fitted on those labels that aren't held out."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    model = ToxicityModel(labelled_documents(documents, read_table(spark, tables, "labels")))
    return model.score(documents).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
