"""Reports on the raw feed: coordinate and date quality, arrival delays, repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import incident_year, is_blank, parse_crime_day, parse_latitude, parse_longitude
from blotter.schemas import FEED_COLUMNS

# Arrival delay buckets: (name, lowest whole days of delay), in increasing order; 'negative' precedes them.
DELAY_BUCKETS = [
    ("under_1d", 0),
    ("1d_7d", 1),
    ("7d_30d", 7),
    ("30d_90d", 30),
    ("90d_365d", 90),
    ("over_365d", 365),
]


def coordinate_status(blank: Column, lat: Column, lon: Column) -> Column:
    """State of a coordinate text from its blank flag and parsed values (null when unreadable)."""
    return (
        F.when(blank, "blank")
        .when(lat.isNull(), "unreadable")
        .when(lon.isNull(), "partial")
        .when((lat == 0) & (lon == 0), "zero")
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range")
        .otherwise("valid")
    )


def coordinate_quality_report(feed: DataFrame) -> DataFrame:
    """Feed rows per coordinate state: (status, n).

    The text is parsed once into columns, and the state is read off those
    columns, so each parse runs once per row.
    """
    parsed = feed.select(
        is_blank("latlon").alias("_blank"),
        parse_latitude("latlon", missing=None).alias("_lat"),
        parse_longitude("latlon", missing=None).alias("_lon"),
    )
    status = coordinate_status(F.col("_blank"), F.col("_lat"), F.col("_lon"))
    return parsed.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def date_status(blank: Column, crime_day: Column, year: Column) -> Column:
    """State of a date text: blank, valid (a real day), year_only or unreadable."""
    return (
        F.when(blank, "blank")
        .when(crime_day.isNotNull(), "valid")
        .when(year.isNotNull(), "year_only")
        .otherwise("unreadable")
    )


def date_quality_report(feed: DataFrame) -> DataFrame:
    """Feed rows per date state and year field: (status, crimeyear, n)."""
    parsed = feed.select(
        is_blank("crimedate").alias("_blank"),
        parse_crime_day("crimedate").alias("_day"),
        incident_year("crimedate").alias("crimeyear"),
    )
    status = date_status(F.col("_blank"), F.col("_day"), F.col("crimeyear"))
    return parsed.groupBy(status.alias("status"), "crimeyear").agg(F.count(F.lit(1)).alias("n"))


def whole_days_late(received_at: Column | str, crime_day: Column) -> Column:
    """Whole days from midnight of the incident day to arrival (negative when earlier)."""
    return F.datediff(F.to_date(received_at), crime_day)


def delay_hours(received_at: Column | str, crime_day: Column) -> Column:
    """Hours, with fractions, from midnight of the incident day to arrival."""
    start = crime_day.cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", start, F.col(received_at) if isinstance(received_at, str) else received_at)
    return micros.cast("double") / 3.6e9


def delay_bucket(days_late: Column) -> Column:
    """Name of the delay bucket for a whole number of days late."""
    expr = F.when(days_late < 0, "negative")
    for (name, _low), (_next, high) in zip(DELAY_BUCKETS, DELAY_BUCKETS[1:]):
        expr = expr.when(days_late < high, name)
    return expr.otherwise(DELAY_BUCKETS[-1][0])


def arrival_delay_profile(feed: DataFrame) -> DataFrame:
    """Feed rows with a valid day, per incident year and delay bucket: (year, bucket, n)."""
    day = parse_crime_day("crimedate")
    rows = feed.select(day.alias("crime_day"), "received_at").where(F.col("crime_day").isNotNull())
    return rows.groupBy(
        F.year("crime_day").alias("year"),
        delay_bucket(whole_days_late("received_at", F.col("crime_day"))).alias("bucket"),
    ).agg(F.count(F.lit(1)).alias("n"))


def approx_delay_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile delay in hours per district, from mergeable sketches.

    `percentile_approx` keeps a bounded sketch per group and merges partial
    sketches across tasks, so a district holding most rows costs no extra
    memory; the rank error is at most n / accuracy.
    """
    day = parse_crime_day("crimedate")
    rows = feed.select("district", delay_hours("received_at", day).alias("delay")).where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("district")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("district", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def repeated_feed_rows(feed: DataFrame) -> DataFrame:
    """Groups of feed records equal in all 12 text columns that occur at least twice.

    Exact copies are counted per arrival time first, so the distinct number of
    deliveries needs no distinct-aggregate expansion.
    """
    per_arrival = feed.groupBy(*FEED_COLUMNS, "received_at").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_arrival.groupBy(*FEED_COLUMNS)
        .agg(
            F.sum("_rows").cast("bigint").alias("n_rows"),
            F.count("received_at").alias("n_deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("n_rows") >= 2)
    )
