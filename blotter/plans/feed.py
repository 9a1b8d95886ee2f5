"""Jobs over the raw incident feed: parsing, cleaning, ids and quality reports.

Each job takes a SparkSession and the folder holding the tables, and returns
a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import incident_year as year_field
from blotter.functions.parsing import parse_crime_day, parse_latitude, parse_longitude
from blotter.functions.sql import register_parsers
from blotter.operators import nowcast, quality
from blotter.operators.clean import clean_incident_columns as clean_columns
from blotter.operators.clean import with_content_ids, with_row_ids
from blotter.schemas import FEED_COLUMNS
from blotter.sources.tables import read_table
from blotter.sources.text import feed_header_check as header_check
from blotter.sources.text import ingest_feed_lines

# Reference SQL (DuckDB) for the parsers, over a table named incident_feed.
BLANK_SQL = "({c} IS NULL OR regexp_full_match({c}, '[ \\t\\r\\n]*'))"
TRIMMED_SQL = "regexp_replace({x}, '^[ \\t]+|[ \\t]+$', '', 'g')"
DECIMAL_SQL = "CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({f} AS DOUBLE) END"
COORDINATE_SQL = (
    "CASE WHEN " + BLANK_SQL.format(c="latlon") + " THEN -1.0 ELSE "
    + DECIMAL_SQL.format(f=TRIMMED_SQL.format(x="split_part(replace(replace(latlon, '(', ''), ')', ''), ',', {n})"))
    + " END"
)
LATITUDE_SQL = COORDINATE_SQL.replace("{n}", "1")
LONGITUDE_SQL = COORDINATE_SQL.replace("{n}", "2")
YEAR_FIELD_SQL = TRIMMED_SQL.format(x="split_part(crimedate, '/', 3)")
INCIDENT_YEAR_SQL = (
    "CASE WHEN " + BLANK_SQL.format(c="crimedate") + " THEN -1 "
    "WHEN regexp_full_match(" + YEAR_FIELD_SQL + ", '[+-]?[0-9]+') THEN TRY_CAST(" + YEAR_FIELD_SQL + " AS INTEGER) END"
)
CRIME_DAY_SQL = (
    "CASE WHEN regexp_full_match(crimedate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN TRY_CAST(try_strptime(crimedate, '%m/%d/%Y') AS DATE) END"
)

PARSE_COORDINATES_SQL = f"SELECT latlon, {LATITUDE_SQL} AS lat, {LONGITUDE_SQL} AS lon FROM incident_feed"
INCIDENT_YEAR_FIELD_SQL = f"SELECT crimedate, {INCIDENT_YEAR_SQL} AS crimeyear FROM incident_feed"
PARSE_INCIDENT_DATE_SQL = f"SELECT crimedate, {CRIME_DAY_SQL} AS crime_day FROM incident_feed"
SQL_PARSERS_SQL = (
    f"SELECT latlon, crimedate, {LATITUDE_SQL} AS lat, {LONGITUDE_SQL} AS lon, {INCIDENT_YEAR_SQL} AS crimeyear FROM incident_feed"
)
# Each month's end against all reports known by then, straight from the definition of growth.
LATE_REPORT_NOWCAST_SQL = f"""
WITH r AS (SELECT {CRIME_DAY_SQL} AS ds, received_at::DATE AS got FROM incident_feed),
b AS (SELECT min(got) AS lo, max(got) AS hi FROM r),
m AS (SELECT DISTINCT last_day(unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE) AS as_of FROM b),
a AS (SELECT as_of FROM m, b WHERE as_of BETWEEN lo AND hi),
c AS (SELECT ds, got - ds AS d, count(*) AS n FROM r WHERE got - ds BETWEEN 0 AND 90 GROUP BY ALL),
k AS (SELECT unnest(generate_series(1, 90)) AS k),
g AS (
  SELECT as_of, k, coalesce(sum(n) FILTER (WHERE d <= k) / nullif(sum(n) FILTER (WHERE d <= k - 1), 0), 1) AS growth
  FROM a CROSS JOIN k LEFT JOIN c ON ds <= as_of - k::INTEGER GROUP BY ALL),
days AS (SELECT as_of, (as_of - age::INTEGER)::DATE AS ds, age FROM a, (SELECT unnest(generate_series(0, 89)) AS age)),
n AS (
  SELECT days.as_of, days.ds, age, coalesce(sum(n) FILTER (WHERE d <= age), 0)::BIGINT AS n_reported, coalesce(sum(n), 0)::BIGINT AS n_all
  FROM days LEFT JOIN c USING (ds) GROUP BY ALL)
SELECT n.as_of, n.ds, n_reported, n_reported * product(growth) AS n_expected, CASE WHEN n.ds + 90 <= any_value(hi) THEN n_all END AS n_final
FROM n JOIN g ON g.as_of = n.as_of AND k > age, b GROUP BY n.as_of, n.ds, n_reported, n_all
"""
COORDINATE_STATUS_SQL = f"""
WITH p AS (
  SELECT latlon,
         {DECIMAL_SQL.format(f=TRIMMED_SQL.format(x="split_part(replace(replace(latlon, '(', ''), ')', ''), ',', 1)"))} AS lat,
         {DECIMAL_SQL.format(f=TRIMMED_SQL.format(x="split_part(replace(replace(latlon, '(', ''), ')', ''), ',', 2)"))} AS lon
  FROM incident_feed)
SELECT CASE WHEN {BLANK_SQL.format(c="latlon")} THEN 'blank'
            WHEN lat IS NULL THEN 'unreadable' WHEN lon IS NULL THEN 'partial'
            WHEN lat = 0 AND lon = 0 THEN 'zero'
            WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'out_of_range'
            ELSE 'valid' END AS status,
       count(*) AS n
FROM p GROUP BY 1
"""
DATE_STATUS_SQL = f"""
SELECT CASE WHEN {BLANK_SQL.format(c="crimedate")} THEN 'blank'
            WHEN {CRIME_DAY_SQL} IS NOT NULL THEN 'valid'
            WHEN ({INCIDENT_YEAR_SQL}) IS NOT NULL THEN 'year_only'
            ELSE 'unreadable' END AS status,
       {INCIDENT_YEAR_SQL} AS crimeyear,
       count(*) AS n
FROM incident_feed GROUP BY 1, 2
"""
ARRIVAL_DELAY_SQL = f"""
WITH d AS (SELECT {CRIME_DAY_SQL} AS crime_day, received_at FROM incident_feed),
l AS (SELECT year(crime_day)::INTEGER AS year, date_diff('day', crime_day, received_at::DATE) AS late FROM d WHERE crime_day IS NOT NULL)
SELECT year,
       CASE WHEN late < 0 THEN 'negative' WHEN late < 1 THEN 'under_1d' WHEN late < 7 THEN '1d_7d'
            WHEN late < 30 THEN '7d_30d' WHEN late < 90 THEN '30d_90d' WHEN late < 365 THEN '90d_365d'
            ELSE 'over_365d' END AS bucket,
       count(*) AS n
FROM l GROUP BY 1, 2
"""
REPEATED_FEED_ROWS_SQL = f"""
SELECT {", ".join(FEED_COLUMNS)}, count(*) AS n_rows, count(DISTINCT received_at) AS n_deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM incident_feed GROUP BY ALL HAVING count(*) >= 2
"""
_NAMES_SQL = "[" + ", ".join(f"'{c}'" for c in FEED_COLUMNS) + "]"
CLASSIFIED_LINES_SQL = f"""
WITH l AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM feed_lines),
h AS (
  SELECT f.file_name, l.text AS header_text,
         list_transform(string_split(l.text, chr(9)), lambda x: lower(trim(x))) AS names
  FROM (SELECT DISTINCT file_name FROM feed_lines) f LEFT JOIN l ON l.file_name = f.file_name AND l.line_no = 1),
k AS (
  SELECT *, CASE WHEN header_text IS NULL THEN 'invalid' WHEN names = {_NAMES_SQL} THEN 'standard'
                 WHEN list_sort(names) = list_sort({_NAMES_SQL}) THEN 'reordered' ELSE 'invalid' END AS header
  FROM h)
SELECT l.*, k.header, k.names, string_split(l.text, chr(9)) AS fields,
       CASE WHEN k.header = 'invalid' THEN 'bad_header' WHEN l.line_no = 1 THEN 'header_line'
            WHEN l.text = '' THEN 'empty' WHEN l.text = k.header_text THEN 'header'
            WHEN len(string_split(l.text, chr(9))) <> 12 THEN 'field_count' ELSE 'good' END AS status
FROM l JOIN k USING (file_name)
"""
FEED_TEXT_INGEST_SQL = (
    "SELECT line_id, "
    + ", ".join(f"nullif(fields[list_position(names, '{c}')], '') AS {c}" for c in FEED_COLUMNS)
    + f" FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'good'"
)
FEED_HEADER_CHECK_SQL = f"""
SELECT file_name, header, count(*) AS n_lines,
       CASE WHEN header = 'invalid' THEN 0 ELSE count(*) FILTER (WHERE status = 'good') END AS n_good,
       CASE WHEN header = 'invalid' THEN 0 ELSE count(*) FILTER (WHERE status = 'empty') END AS n_empty,
       CASE WHEN header = 'invalid' THEN count(*) - 1
            ELSE count(*) FILTER (WHERE status IN ('header', 'field_count')) END AS n_bad
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY file_name, header
"""


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "incident_feed")


def parse_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latitude and longitude read out of each feed record's coordinate text."""
    feed = _feed(spark, base_dir)
    return feed.select("latlon", parse_latitude("latlon").alias("lat"), parse_longitude("latlon").alias("lon"))


def incident_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year field of each feed record's date text, without validating the date."""
    return _feed(spark, base_dir).select("crimedate", year_field("crimedate").alias("crimeyear"))


def parse_incident_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed record's date text as a calendar day, or null when it is not a real date."""
    return _feed(spark, base_dir).select("crimedate", parse_crime_day("crimedate").alias("crime_day"))


def sql_registered_parsers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsers registered as SQL functions and applied to the feed by a SQL query."""
    register_parsers(spark)
    return spark.sql(
        "SELECT latlon, crimedate, latitude(latlon) AS lat, longitude(latlon) AS lon, "
        "incident_year(crimedate) AS crimeyear FROM {feed}",
        feed=_feed(spark, base_dir),
    )


def key_derived_incident_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed record with a repeatable id derived from its content and occurrence."""
    return with_content_ids(_feed(spark, base_dir))


def clean_incident_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed record as one clean incident row (random id, year, coordinates, address)."""
    return clean_columns(with_row_ids(_feed(spark, base_dir)))


def coordinate_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed records per state of their coordinate text."""
    return quality.coordinate_quality_report(_feed(spark, base_dir))


def date_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed records per state of their date text and year field."""
    return quality.date_quality_report(_feed(spark, base_dir))


def arrival_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late feed records arrive after the incident day, per year and delay bucket."""
    return quality.arrival_delay_profile(_feed(spark, base_dir))


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile reporting delay (hours) per district."""
    return quality.approx_delay_quantiles(_feed(spark, base_dir))


def repeated_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed records whose content repeats, with delivery counts and first and last arrival."""
    return quality.repeated_feed_rows(_feed(spark, base_dir))


def feed_text_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted lines of the raw tab-separated feed files, columns taken by header name."""
    accepted, _quarantine = ingest_feed_lines(read_table(spark, base_dir, "feed_lines"))
    return accepted


def feed_text_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the raw feed files that cannot be read, with the reason."""
    _accepted, quarantine = ingest_feed_lines(read_table(spark, base_dir, "feed_lines"))
    return quarantine


def feed_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw feed file: header layout and counts of good, empty and malformed lines."""
    return header_check(read_table(spark, base_dir, "feed_lines"))



def late_report_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """As of each month's end, how many incidents each of the last 90 days will have once late reports are in, and how many came."""
    received = F.to_date("received_at").alias("received_day")
    return nowcast.late_report_nowcast(read_table(spark, base_dir, "incident_feed").select(parse_crime_day("crimedate").alias("crime_day"), received))
