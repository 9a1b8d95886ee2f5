"""Secrets in documents, weighed by how many owners publish the same value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.store import saved
from blotter.sources.tables import read_table

#: Kinds of candidates in listing order: what must be found for a text to be searched, pattern, group of the secret, least length of that group.
KINDS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14}", r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16}", r"[0-9a-f]{16,}", 0, 16),
    # Any other long value of mixed characters: reported unless it is a copied example.
    "opaque": (r"[A-Za-z0-9_-]{24}", r"[A-Za-z0-9_-]{24,}", 0, 24),
}
BASE_KINDS = ("assign", "access", "hex")
#: Owners from which on a value is taken for a copied example.
COPIED_FROM = 5
HIT = "struct<place:int,kind:string,gap:int,length:int,kept:boolean,digest:string>"
#: Characters of a text that are taken apart at once when secrets are cut out of it.
BLOCK = 4096


def candidates_in(text: Column) -> Column:
    """All matches in a text as an array of (place, kind, gap, length, kept, digest), those of a kind in the order of the text.

    Matches are leftmost and don't overlap within a kind.  The text split at the
    matches of a kind gives the gap before each; lengths count code points.  Only
    `kept` ones are candidates, but the others are needed to place these.
    """
    return F.concat(*(_matches_of_kind(text, place, kind) for place, kind in enumerate(KINDS)))


def _matches_of_kind(text: Column, place: int, kind: str) -> Column:
    needed, pattern, group, least = KINDS[kind]
    whole, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))

    def match(part: Column) -> Column:
        kept = F.length(part["value"]) >= least
        if kind == "opaque":
            kept &= part["value"].rlike("[0-9]") & part["value"].rlike("[A-Z]") & part["value"].rlike("[a-z]")
        return F.struct(
            F.lit(place).alias("place"), F.lit(kind).alias("kind"), F.length(part["gap"]).alias("gap"), F.length(part["hit"]).alias("length"),
            kept.alias("kept"), F.when(kept, F.sha2(part["value"], 256)).alias("digest"),
        )

    parts = F.arrays_zip(gaps.alias("gap"), whole.alias("hit"), values.alias("value"))
    return F.when(text.rlike(needed), F.transform(parts, match)).otherwise(F.array().cast(f"array<{HIT}>"))


def find_secrets(docs: DataFrame, repository: Column, carry: list[str], text: str = "text") -> DataFrame:
    """The `carry` columns of every row of `docs`, with `secrets`: an array of (start, place, kind, stop, repositories, owners, copied, cut).

    `repository` names where a document is from, as owner/name or just one
    name; an owner is what stands before the first slash.  The hashes of all
    candidate values are counted over distinct repositories and owners:
    `copied` marks values that COPIED_FROM owners or more share, which are
    examples rather than live credentials.  Assignments, access keys and hex
    strings are always listed; opaque values only if they aren't copied.  `cut` is
    where the last of the secrets before it that aren't copied ends.  Null and
    empty texts have no secrets, and a null repository is one of its own.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    scanned = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.coalesce(repository, F.lit("")).alias("repository"),
            candidates_in(content).alias("matches"),
            *kept,
        ),
        "secret-candidates",
    )
    some = F.size("matches") > 0
    in_text = Window.partitionBy("row_id", "match.place").orderBy("at")
    stop = F.sum(F.col("match.gap") + F.col("match.length")).over(in_text).cast("int")
    candidates = saved(
        scanned.where(some)
        .select("row_id", "repository", F.posexplode("matches").alias("at", "match"))
        .withColumn("stop", stop)
        .where("match.kept")
        .select("row_id", "repository", (F.col("stop") - F.col("match.length")).alias("start"), "match.place", "match.kind", "stop", "match.digest"),
        "secret-places",
    )
    usage = (
        candidates.groupBy("digest", "repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("digest", F.substring_index("repository", "/", 1).alias("owner"))
        .agg(F.count("*").alias("repositories"))
        .groupBy("digest")
        .agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )
    copied = F.col("owners") >= COPIED_FROM
    before = Window.partitionBy("row_id").orderBy("start", "place").rowsBetween(Window.unboundedPreceding, -1)
    cut = F.coalesce(F.max(F.when(~copied, F.col("stop"))).over(before), F.lit(0))
    secrets = (
        candidates.join(usage, "digest")
        .where(F.col("kind").isin(*BASE_KINDS) | ~copied)
        .select("row_id", F.struct("start", "place", "kind", "stop", "repositories", "owners", copied.alias("copied"), cut.alias("cut")).alias("secret"))
        .groupBy("row_id")
        .agg(F.array_sort(F.collect_list("secret")).alias("secrets"))
    )
    carried = [F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)]
    with_some = scanned.where(some).join(secrets, "row_id", "left")
    nothing = F.array().cast(secrets.schema["secrets"].dataType)
    return with_some.select(*carried, F.coalesce("secrets", nothing).alias("secrets")).union(
        scanned.where(~some).select(*carried, nothing.alias("secrets"))
    )


def redacted(docs: DataFrame, repository: Column, mark: str = "[secret]") -> DataFrame:
    """`docs` with `mark` in place of every secret that isn't a copied example; n_chars follows where it changed.

    All other columns stay as they are, whatever their names.
    """
    whole = docs.select("text", repository.alias("repository"), F.struct(*docs.columns).alias("document"))
    found = find_secrets(whole, F.col("repository"), ["text", "document"])
    live = F.filter("secrets", lambda s: ~s["copied"])
    blocks = F.regexp_extract_all(F.col("text"), F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def between(blocks: Column, start: Column, stop: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        around = F.array_join(F.slice(blocks, first + 1, F.floor(stop / BLOCK).cast("int") - first + 1), "")
        return F.substring(around, start - first * BLOCK + 1, stop - start)

    def without_secrets(blocks: Column) -> Column:
        apart = F.filter(live, lambda s: s["start"] >= s["cut"])
        pieces = F.transform(apart, lambda s: F.concat(between(blocks, s["cut"], s["start"]), F.lit(mark)))
        return F.concat(F.array_join(pieces, ""), between(blocks, F.array_max(F.transform(live, lambda s: s["stop"])), F.length("text")))

    # As the variable of a function the blocks are made once for a text, not once for a secret.
    cleaned = found.withColumn("redacted", F.when(F.size(live) > 0, F.transform(F.array(blocks), without_secrets)[0]))
    new = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    old = {c: F.col("document")[c] for c in docs.columns}
    return cleaned.select(*(F.coalesce(new[c], old[c]).alias(c) if c in new else old[c].alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many assignments, access keys and hex strings it holds, and where all its secrets are."""
    documents = read_table(spark, tables, "documents")
    found = find_secrets(documents, F.col("source"), ["doc_id"])

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in BASE_KINDS),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["copied"])).cast("long").alias("n_copied"),
    )
