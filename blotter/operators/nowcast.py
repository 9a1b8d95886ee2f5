"""How many incidents recent days will have once late reports are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.geo import with_single_row

#: Reports later than this many days don't count.
LATEST_REPORT = 90


def late_report_nowcast(reports: DataFrame) -> DataFrame:
    """Expected counts of the last 90 days as of each month's end, from `reports` (crime_day, received_day).

    Returns as_of, ds, n_reported (by then), n_expected and n_final (null while
    reports may still come).  A day's count grows as those of all earlier days did
    from its age on.  Reports are first counted per day and delay, a table of the
    calendar's size: its row for day ds and delay d says what was known d days
    later, so month's ends are found by adding the two.
    """
    delay = F.date_diff("received_day", "crime_day")
    counts = reports.where(delay.between(0, LATEST_REPORT)).groupBy(F.col("crime_day").alias("ds"), delay.alias("age")).agg(F.count("*").alias("n"))
    bounds = reports.agg(F.min("received_day").alias("first"), F.max("received_day").alias("last")).where("first IS NOT NULL")
    days = F.explode(F.sequence(F.date_sub("first", LATEST_REPORT), F.col("last"))).alias("ds")
    grid = bounds.select(days).select("ds", F.explode(F.sequence(F.lit(0), F.lit(LATEST_REPORT))).alias("age"))
    filled = grid.join(counts, ["ds", "age"], "left").withColumn("n", F.coalesce("n", F.lit(0)))

    day = Window.partitionBy("ds").orderBy("age")
    earlier = Window.partitionBy("age").orderBy("ds")
    known = (
        filled.withColumn("n_reported", F.sum("n").over(day))
        .withColumn("final", F.sum("n").over(Window.partitionBy("ds")))
        # Reports of this and all earlier days that came within `age` days, and within one day less.
        .withColumn("within", F.sum("n_reported").over(earlier))
        .withColumn("within_less", F.sum(F.col("n_reported") - F.col("n")).over(earlier))
        .withColumn("as_of", F.date_add("ds", F.col("age")))
    )
    month_ends = with_single_row(known, bounds).where((F.col("as_of") == F.last_day("as_of")) & F.col("as_of").between(F.col("first"), F.col("last")))
    growth = F.when(F.col("within_less") > 0, F.col("within") / F.col("within_less")).otherwise(1.0)
    later = Window.partitionBy("as_of").orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, -1)
    to_come = F.exp(F.coalesce(F.sum(F.log(growth)).over(later), F.lit(0.0)))
    return month_ends.withColumn("n_expected", F.col("n_reported") * to_come).where(F.col("age") < LATEST_REPORT).select(
        "as_of", "ds", "n_reported", "n_expected",
        F.when(F.date_add("ds", LATEST_REPORT) <= F.col("last"), F.col("final")).alias("n_final"),
    )
