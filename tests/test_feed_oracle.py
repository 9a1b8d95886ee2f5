"""Feed parsing and quality jobs against reference SQL."""

from __future__ import annotations

import pytest

from blotter.plans import feed, incidents
from tests.oracle import assert_same, duck

CASES = [
    (feed.parse_coordinates, feed.PARSE_COORDINATES_SQL),
    (feed.incident_year, feed.INCIDENT_YEAR_FIELD_SQL),
    (feed.parse_incident_date, feed.PARSE_INCIDENT_DATE_SQL),
    (feed.sql_registered_parsers, feed.SQL_PARSERS_SQL),
    (feed.coordinate_quality_report, feed.COORDINATE_STATUS_SQL),
    (feed.date_quality_report, feed.DATE_STATUS_SQL),
    (feed.arrival_delay_profile, feed.ARRIVAL_DELAY_SQL),
    (feed.repeated_feed_rows, feed.REPEATED_FEED_ROWS_SQL),
    (feed.late_report_nowcast, feed.LATE_REPORT_NOWCAST_SQL),
    (incidents.daily_incident_counts, incidents.DAILY_INCIDENT_COUNTS_SQL),
    (incidents.daily_counts_by_district_category, incidents.DAILY_COUNTS_BY_DISTRICT_CATEGORY_SQL),
    (incidents.daily_counts_with_zero_days, incidents.DAILY_COUNTS_WITH_ZERO_DAYS_SQL),
    (incidents.incident_counts_by_year_category, incidents.INCIDENT_COUNTS_BY_YEAR_CATEGORY_SQL),
    (incidents.incidents_in_years, incidents.INCIDENTS_IN_YEARS_SQL),
    (incidents.incidents_of_category, incidents.INCIDENTS_OF_CATEGORY_SQL),
    (incidents.incident_slice, incidents.INCIDENT_SLICE_SQL),
    (incidents.hourly_incident_counts, incidents.HOURLY_INCIDENT_COUNTS_SQL),
    (incidents.weekday_hour_profile, incidents.WEEKDAY_HOUR_PROFILE_SQL),
    (incidents.incident_rollups, incidents.INCIDENT_ROLLUPS_SQL),
    (incidents.auto_theft_daily_counts, incidents.AUTO_THEFT_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    import os

    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd), sql)


MORE = [
    (feed.feed_text_ingest, feed.FEED_TEXT_INGEST_SQL),
    (feed.feed_header_check, feed.FEED_HEADER_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_files_match_reference_sql(spark, data_root, job, sql, folder):
    import os

    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duck(base), sql)
