"""Turning raw feed records into clean incident rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.parsing import content_digest, content_id, incident_year, parse_latitude, parse_longitude
from blotter.operators.marks import repeated_marks
from blotter.schemas import CLEAN_COLUMNS, FEED_COLUMNS
from blotter.sources.workspace import written_once


# Most copies of one record expanded by one task.
EXPANSION_BLOCK = 1 << 17
# Days that sort before all others: of earlier batches, and of records without a time.
BEFORE_ALL, UNDATED = "0001-01-01", "0001-01-02"


def with_content_ids(
    feed: DataFrame,
    order_col: str = "received_at",
    prior_occurrences: DataFrame | None = None,
    digests: DataFrame | None = None,
) -> DataFrame:
    """Give every feed record a repeatable id from its content and occurrence.

    The id depends only on the 12 feed columns and on the record's occurrence
    number among records equal in those columns (nulls equal), counted in
    `order_col` order.  Reloading the same records, in any order or
    partitioning, gives the same ids, and equal records get different ids.

    Contents are counted first, by an 8-byte mark.  A record whose mark is there
    once is the first of its content and stays where it is; only the others
    are shuffled and numbered, from a copy of their own, since the numbering reads
    them several times.  If very many contents repeat, all records are numbered.

    `prior_occurrences` (columns `digest`, `n`) lets a later batch carry on
    the numbering where earlier batches of the same feed stopped.  Counts of one
    digest add up, and those of contents that are not in `feed` do no harm.
    `digests` (column `digest`) are those of the records in `feed`, for callers that
    have them stored; otherwise they are worked out.

    Returns the 12 feed columns, `order_col` and `id`, one row per input row.
    """
    records = feed.select(*FEED_COLUMNS, order_col, content_digest(FEED_COLUMNS).alias("_digest"))
    if digests is None:
        digests = records.select(F.col("_digest").alias("digest"))
    marks = digests.select(F.xxhash64("digest").alias("_mark"))
    if prior_occurrences is not None:
        # A content that came before repeats, even if it is here once.
        marks = marks.unionByName(prior_occurrences.select(F.xxhash64("digest").alias("_mark")))
    repeated = repeated_marks(marks)
    if repeated is None:
        if prior_occurrences is not None:
            prior_occurrences = prior_occurrences.join(digests.distinct(), "digest", "left_semi")
        return _numbered(records, order_col, prior_occurrences)
    if prior_occurrences is not None:
        prior_occurrences = prior_occurrences.withColumn("_mark", F.xxhash64("digest")).join(repeated, "_mark", "left_semi").drop("_mark")
    marked = records.withColumn("_mark", F.xxhash64("_digest"))
    once = marked.join(repeated, "_mark", "left_anti")
    once = once.select(*FEED_COLUMNS, order_col, content_id(FEED_COLUMNS, F.lit(1).cast("long")).alias("id"))
    others = written_once(marked.join(repeated, "_mark", "left_semi").drop("_mark"), "repeated-records")
    return once.unionByName(_numbered(others, order_col, prior_occurrences))


def _numbered(records: DataFrame, order_col: str, prior_occurrences: DataFrame | None) -> DataFrame:
    """`with_content_ids` for records that mostly repeat, with their `_digest`.

    Whole records are shuffled once, by content and time, and numbered among
    their exact copies.  How many equal records came earlier is found from digests,
    and only for contents that repeat.  That counting runs per content and day
    and starts from the content's count on earlier days, so a content that keeps
    arriving is spread over as many tasks as days.
    """
    at = ["_digest", "_time"]
    records = records.withColumn("_time", F.coalesce(order_col, F.lit(UNDATED).cast(records.schema[order_col].dataType)))
    seen = records.select("_digest", F.lit(1).cast("long").alias("_n"))
    if prior_occurrences is not None:
        prior = prior_occurrences.select(F.col("digest").alias("_digest"), F.col("n").alias("_n"))
        # A content that came before repeats, even if it is here once.
        seen = seen.unionByName(prior.withColumn("_n", F.col("_n") + 1))
    repeated = seen.groupBy("_digest").agg(F.sum("_n").alias("_n")).where("_n > 1").select("_digest")
    times = records.select(*at).join(repeated, "_digest", "left_semi").groupBy(*at).agg(F.count(F.lit(1)).alias("_copies"))
    times = times.withColumn("_day", F.to_date("_time"))
    per_day = times.groupBy("_digest", "_day").agg(F.sum("_copies").alias("_n"))
    if prior_occurrences is not None:
        per_day = per_day.unionByName(prior.select("_digest", F.lit(BEFORE_ALL).cast("date").alias("_day"), "_n"))
    earlier_days = Window.partitionBy("_digest").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("_digest", "_day", F.sum("_n").over(earlier_days).alias("_carried"))
    earlier = Window.partitionBy("_digest", "_day").orderBy("_time").rowsBetween(Window.unboundedPreceding, -1)
    within_day = times.withColumn("_within_day", F.coalesce(F.sum("_copies").over(earlier), F.lit(0)))
    before = F.col("_within_day") + F.coalesce("_carried", F.lit(0))
    starts = within_day.join(carried, ["_digest", "_day"], "left").select(*at, before.alias("_before"), "_copies")

    # Very large copy groups (normally none) are collapsed, and cut into blocks of at
    # most EXPANSION_BLOCK occurrences that are spread over tasks before expanding.
    # So few records can have that many copies that they fit in every task.
    hot = F.broadcast(starts.where(F.col("_copies") > EXPANSION_BLOCK))
    last_block = ((F.col("_copies") - 1) / EXPANSION_BLOCK).cast("long")
    blocks = (
        records.join(hot.select(*at), at, "left_semi").distinct().join(hot, at)
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("_block"))
        .repartition(F.col("_block"), *at)
    )
    first, last = F.col("_block") * EXPANSION_BLOCK + 1, F.least(F.col("_copies"), (F.col("_block") + 1) * EXPANSION_BLOCK)
    expanded = blocks.withColumn("_copy", F.explode(F.sequence(first, last)))
    copy = F.row_number().over(Window.partitionBy(*at).orderBy(order_col)).cast("long")
    ordinary = records.join(hot.select(*at), at, "left_anti").withColumn("_copy", copy)
    ordinary = ordinary.join(starts.where("_before > 0").select(*at, "_before"), at, "left")
    columns = [*FEED_COLUMNS, order_col, (F.col("_copy") + F.coalesce("_before", F.lit(0))).alias("_occurrence")]
    return ordinary.select(*columns).unionByName(expanded.select(*columns)).select(
        *FEED_COLUMNS, order_col, content_id(FEED_COLUMNS, F.col("_occurrence")).alias("id")
    )


def clean_incident_columns(feed_with_ids: DataFrame, id_col: str | Column = "id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Emit the 15 clean incident columns in table order, then those in `keep`, one row per feed row.

    The year comes from the date text without validating the date, the
    coordinates are parsed from `latlon` (-1.0 when blank), `location` is
    renamed `address`, and every other text column passes through unchanged.
    """
    id_expr = F.col(id_col) if isinstance(id_col, str) else id_col
    exprs = {
        "id": id_expr.alias("id"),
        "crimeyear": incident_year("crimedate").alias("crimeyear"),
        "lat": parse_latitude("latlon").alias("lat"),
        "lon": parse_longitude("latlon").alias("lon"),
        "address": F.col("location").alias("address"),
    }
    return feed_with_ids.select(*[exprs.get(c, F.col(c)) for c in [*CLEAN_COLUMNS, *keep]])


def with_row_ids(feed: DataFrame) -> DataFrame:
    """Give every record a random id: no shuffle, but another id each time the records are read."""
    return feed.withColumn("id", F.expr("uuid()"))


def clean_feed(feed: DataFrame) -> DataFrame:
    """Clean every feed record, with ids derived from content and occurrence."""
    return clean_incident_columns(with_content_ids(feed))
