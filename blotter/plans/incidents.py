"""Jobs over the keyed incident table: slices, counts and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.parsing import day_from_key, iso_day_key
from blotter.operators import series
from blotter.operators.select import filter_category, filter_years, incident_slice as slice_incidents, sample_fraction
from blotter.plans.feed import CRIME_DAY_SQL
from blotter.sources.tables import read_table

# Reference SQL (DuckDB) over a table named incident_store.
_STORE_DAY_SQL = CRIME_DAY_SQL
DAILY_INCIDENT_COUNTS_SQL = f"""
SELECT ds, count(*) AS y FROM (SELECT {_STORE_DAY_SQL} AS ds FROM incident_store) WHERE ds IS NOT NULL GROUP BY ds
"""
DAILY_COUNTS_BY_DAY_KEY_SQL = f"SELECT strftime(ds, '%Y-%m-%d 00:00:00') AS day_key, ds, y FROM ({DAILY_INCIDENT_COUNTS_SQL})"
DAILY_COUNTS_BY_DISTRICT_CATEGORY_SQL = f"""
SELECT district, description, ds, count(*) AS y
FROM (SELECT district, description, {_STORE_DAY_SQL} AS ds FROM incident_store) WHERE ds IS NOT NULL GROUP BY ALL
"""
DAILY_COUNTS_WITH_ZERO_DAYS_SQL = f"""
WITH c AS ({DAILY_INCIDENT_COUNTS_SQL}),
s AS (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM c)
SELECT s.ds, coalesce(c.y, 0) AS y FROM s LEFT JOIN c USING (ds)
"""
INCIDENT_COUNTS_BY_YEAR_CATEGORY_SQL = "SELECT crimeyear, description, count(*) AS n FROM incident_store GROUP BY ALL"
INCIDENTS_IN_YEARS_SQL = "SELECT * FROM incident_store WHERE crimeyear IN (2012, 2014)"
INCIDENTS_OF_CATEGORY_SQL = "SELECT * FROM incident_store WHERE description = 'HOMICIDE'"
INCIDENT_SLICE_SQL = "SELECT * FROM incident_store WHERE crimeyear IN (2015, 2016) AND description = 'AUTO THEFT'"
AUTO_THEFT_DAILY_SQL = f"""
SELECT ds, count(*) AS y FROM (SELECT {_STORE_DAY_SQL} AS ds FROM incident_store
  WHERE crimeyear IN (2015, 2016) AND description = 'AUTO THEFT') WHERE ds IS NOT NULL GROUP BY ds
"""
_CLOCK_HOUR_SQL = (
    "CASE WHEN regexp_full_match(crimetime, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "OR regexp_full_match(crimetime, '([01][0-9]|2[0-3])[0-5][0-9]') THEN substr(crimetime, 1, 2)::INTEGER END"
)
HOURLY_INCIDENT_COUNTS_SQL = f"""
SELECT ds_hour, count(*) AS y FROM (
  SELECT CAST({_STORE_DAY_SQL} AS TIMESTAMP) + to_hours({_CLOCK_HOUR_SQL}) AS ds_hour FROM incident_store)
WHERE ds_hour IS NOT NULL GROUP BY ds_hour
"""
WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT isodow(d)::INTEGER AS weekday, h AS hour, count(*) AS n FROM (
  SELECT {_STORE_DAY_SQL} AS d, {_CLOCK_HOUR_SQL} AS h FROM incident_store)
WHERE d IS NOT NULL AND h IS NOT NULL GROUP BY ALL
"""
INCIDENT_ROLLUPS_SQL = f"""
WITH r AS (SELECT {_STORE_DAY_SQL} AS d, description FROM incident_store)
SELECT 'day' AS grain, d AS period_start, description, count(*) AS n FROM r WHERE d IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'week', date_trunc('week', d)::DATE, description, count(*) FROM r WHERE d IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'month', date_trunc('month', d)::DATE, description, count(*) FROM r WHERE d IS NOT NULL GROUP BY ALL
"""
WEEKLY_SURGE_SQL = f"""
WITH d AS (SELECT district, description, {_STORE_DAY_SQL} AS ds FROM incident_store),
b AS (SELECT date_trunc('week', min(ds) + 6)::DATE AS first, date_trunc('week', max(ds) - 6)::DATE AS last FROM d),
w AS (SELECT district, description, date_trunc('week', ds)::DATE AS week_start, count(*) AS n
      FROM d, b WHERE ds >= first AND ds < last + 7 GROUP BY ALL),
e AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY district, description ORDER BY week_start
                                      RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING), 0) / 52.0 AS expected FROM w)
SELECT district, description, week_start, n, expected::DOUBLE AS expected,
       2 * (sqrt(n) - sqrt(expected)) AS score, 2 * (sqrt(n) - sqrt(expected)) >= 3 AS surge
FROM e, b WHERE week_start >= first + 364
"""


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "incident_store")


def incidents_in_years(spark: SparkSession, base_dir: str, years: tuple[int, ...] = (2012, 2014)) -> DataFrame:
    """Keyed incidents of the chosen years (an empty choice keeps all)."""
    return filter_years(_store(spark, base_dir), years)


def incidents_of_category(spark: SparkSession, base_dir: str, category: str = "HOMICIDE") -> DataFrame:
    """Keyed incidents of one offence category, exact text; 'ALL' keeps every row."""
    return filter_category(_store(spark, base_dir), category)


def incident_slice(
    spark: SparkSession,
    base_dir: str,
    years: tuple[int, ...] = (2015, 2016),
    limit: int | None = None,
    category: str = "AUTO THEFT",
) -> DataFrame:
    """The incidents behind the map, series and game comparison: years, ordered limit, category."""
    return slice_incidents(_store(spark, base_dir), years, limit, category)


def sampled_incident_slice(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable random sample of the keyed incidents, each row kept with probability `fraction`."""
    return sample_fraction(_store(spark, base_dir), fraction, seed)


def incident_counts_by_year_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed incidents per year and offence category."""
    return series.counts_by(_store(spark, base_dir), ["crimeyear", "description"])


def daily_incident_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per calendar day (days without incidents absent)."""
    return series.daily_counts(_store(spark, base_dir))


def daily_counts_by_day_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per day under the text key that a day has outside Spark, with the day read back from that key."""
    keyed = daily_incident_counts(spark, base_dir).select(iso_day_key("ds").alias("day_key"), "y")
    return keyed.select("day_key", day_from_key("day_key").alias("ds"), "y")


def daily_counts_by_district_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per day for every district and offence category."""
    return series.daily_counts(_store(spark, base_dir), keys=["district", "description"])


def daily_counts_with_zero_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per day with an explicit zero for every day in the span that had none."""
    return series.fill_zero_days(series.daily_counts(_store(spark, base_dir)))


def hourly_incident_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per hour of each day, from the date and time text."""
    return series.hourly_counts(_store(spark, base_dir))


def incident_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per day, week and month for each offence category."""
    return series.calendar_rollups(_store(spark, base_dir))


def weekday_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents by ISO weekday and hour of day."""
    return series.weekday_hour_profile(_store(spark, base_dir))


def weekly_surge_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly incidents per district and category against the year before, with abrupt rises marked."""
    return series.weekly_surges(_store(spark, base_dir), ["district", "description"])


def auto_theft_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Auto thefts per day in 2015 and 2016: the slice's rows counted per valid day."""
    sliced = slice_incidents(_store(spark, base_dir), years=(2015, 2016), limit=None, category="AUTO THEFT")
    return series.daily_counts(sliced).orderBy("ds")
