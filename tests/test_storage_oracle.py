"""Storage and keyed-table jobs against reference SQL."""

from __future__ import annotations

import os

import pytest

from blotter.plans import storage
from tests.oracle import assert_same, duck

CASES = [
    (storage.write_incidents_by_year, storage.STORE_ROWS_SQL),
    (storage.write_incidents_tsv, storage.STORE_ROWS_SQL),
    (storage.create_catalog_table_once, storage.STORE_ROWS_SQL),
    (storage.bucketed_incident_table, storage.STORE_ROWS_SQL),
    (storage.archive_old_years, storage.ARCHIVE_OLD_YEARS_SQL),
    (storage.incident_key_validation, storage.INCIDENT_KEY_VALIDATION_SQL),
    (storage.insert_new_incidents, storage.INSERT_NEW_INCIDENTS_SQL),
    (storage.upsert_incident_updates, storage.UPSERT_INCIDENT_UPDATES_SQL),
    (storage.update_change_summary, storage.UPDATE_CHANGE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd), sql)
