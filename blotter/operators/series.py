"""Time series of incident counts: per day, per hour, rolled up, and profiles.

All counts are plain grouped aggregations, so Spark computes partial counts
before the shuffle and a hot key (a busy day, district or category) costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.parsing import crime_hour, crime_hour_of_day, parse_crime_day
from blotter.operators.geo import with_single_row


def daily_counts(df: DataFrame, date_col: str = "crimedate", keys: Sequence[str] = ()) -> DataFrame:
    """Rows per valid day (and keys): (*keys, ds, y).  Rows whose day is not a real date are left out."""
    day = parse_crime_day(date_col)
    return (
        df.select(*keys, day.alias("ds"))
        .where(F.col("ds").isNotNull())
        .groupBy(*keys, "ds")
        .agg(F.count(F.lit(1)).alias("y"))
    )


def day_spine(days: DataFrame, day_col: str = "ds") -> DataFrame:
    """Every calendar day from the earliest to the latest day in `days`, as (ds).

    Its size is the length of the date range, independent of the data volume.
    """
    bounds = days.agg(F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias("ds"))


def fill_zero_days(counts: DataFrame) -> DataFrame:
    """Add an explicit y = 0 for every day between the first and last day of a (ds, y) series."""
    spine = day_spine(counts)
    return spine.join(counts, "ds", "left").select("ds", F.coalesce("y", F.lit(0)).cast("bigint").alias("y"))


def hourly_counts(df: DataFrame, date_col: str = "crimedate", time_col: str = "crimetime", keys: Sequence[str] = ()) -> DataFrame:
    """Rows per hour of each day: (*keys, ds_hour, y).  Rows without a valid day and time are left out."""
    return (
        df.select(*keys, crime_hour(date_col, time_col).alias("ds_hour"))
        .where(F.col("ds_hour").isNotNull())
        .groupBy(*keys, "ds_hour")
        .agg(F.count(F.lit(1)).alias("y"))
    )


def calendar_rollups(df: DataFrame, date_col: str = "crimedate", key: str = "description") -> DataFrame:
    """Counts per day, ISO week (from Monday) and month for each value of `key`.

    Day counts are computed once from the rows; weeks and months are summed
    from those day counts, so the incident rows are scanned and shuffled once.
    """
    days = daily_counts(df, date_col, keys=[key])
    by_day = days.select(F.lit("day").alias("grain"), F.col("ds").alias("period_start"), key, F.col("y").alias("n"))
    coarser = days.select(
        key,
        "y",
        F.explode(
            F.array(
                F.struct(F.lit("week").alias("grain"), F.date_trunc("week", "ds").cast("date").alias("period_start")),
                F.struct(F.lit("month").alias("grain"), F.trunc("ds", "month").alias("period_start")),
            )
        ).alias("p"),
    )
    rolled = coarser.groupBy("p.grain", "p.period_start", key).agg(F.sum("y").cast("bigint").alias("n"))
    return by_day.unionByName(rolled.select("grain", "period_start", key, "n"))


def weekday_hour_profile(df: DataFrame, date_col: str = "crimedate", time_col: str = "crimetime") -> DataFrame:
    """Counts by ISO weekday (1 = Monday) and hour of day, over rows with a valid day and time."""
    day = parse_crime_day(date_col)
    hour = crime_hour_of_day(time_col)
    return (
        df.select((F.weekday(day) + 1).alias("weekday"), hour.alias("hour"))
        .where(F.col("weekday").isNotNull() & F.col("hour").isNotNull())
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def weekly_surges(df: DataFrame, keys: Sequence[str], date_col: str = "crimedate", weeks: int = 52, surge_from: float = 3.0) -> DataFrame:
    """Each series' weekly counts against the mean of the `weeks` weeks before, with abrupt rises marked.

    Weeks run from Monday and count only if the data's span covers all of their
    days.  The score, twice the difference of the square roots, is near a
    standard normal value for Poisson counts.  A series is one row per week, so
    the window over it stays short however many incidents it has.
    """
    days = daily_counts(df, date_col, keys)
    weekly = days.groupBy(*keys, F.trunc("ds", "week").alias("week_start")).agg(
        F.sum("y").alias("n"), F.min("ds").alias("_first"), F.max("ds").alias("_last")
    )
    span = weekly.agg(
        F.trunc(F.date_add(F.min("_first"), 6), "week").alias("_from"), F.trunc(F.date_sub(F.max("_last"), 6), "week").alias("_to")
    )
    used = with_single_row(weekly.drop("_first", "_last"), span).where("week_start BETWEEN _from AND _to")
    before = Window.partitionBy(*keys).orderBy("_week").rangeBetween(-weeks, -1)
    counted = used.withColumn("_week", (F.date_diff("week_start", "_from") / 7).cast("int")).withColumn(
        "expected", F.coalesce(F.sum("n").over(before), F.lit(0)) / F.lit(weeks)
    )
    score = 2 * (F.sqrt("n") - F.sqrt("expected"))
    return counted.where(F.col("_week") >= weeks).select(
        *keys, "week_start", "n", "expected", score.alias("score"), (score >= surge_from).alias("surge")
    )


def counts_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct combination of `keys` (nulls are a value of their own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
