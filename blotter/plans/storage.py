"""Jobs that store incidents: files, catalog tables, the keyed table and the cleaning ETLs.

Each job writes under the session's shared scratch folder (see
`blotter.sources.workspace`) into a path no other run uses, and returns what
it reads back, so the result shows what was actually stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import keyed
from blotter.functions.parsing import incident_year, uuid_text_from_hex
from blotter.operators.clean import clean_feed, clean_incident_columns
from blotter.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, VALUE_COLUMNS
from blotter.sources.sinks import (
    create_bucketed_table,
    create_table_if_absent,
    read_clean_parquet,
    write_parquet_by_year,
    write_parquet_for_table,
)
from blotter.sources.tables import read_table
from blotter.sources.text import classify_feed_lines, read_tsv, split_classified, write_tsv
from blotter.sources.workspace import new_work_path, unique_table_name

# Reference SQL (DuckDB) over incident_store and incident_updates.
_COLS = ", ".join(CLEAN_COLUMNS)
STORE_ROWS_SQL = f"SELECT {_COLS} FROM incident_store"
ARCHIVE_OLD_YEARS_SQL = f"SELECT {_COLS}, CASE WHEN crimeyear < 2014 THEN 'archive' ELSE 'recent' END AS tier FROM incident_store"
REJECT_REASON_SQL = (
    "CASE WHEN id IS NULL THEN 'null_id' WHEN crimeyear IS NULL THEN 'null_year' "
    "WHEN NOT (crimeyear > 2010 AND crimeyear <= 2016) THEN 'year_out_of_range' END"
)
INCIDENT_KEY_VALIDATION_SQL = f"SELECT *, {REJECT_REASON_SQL} AS reject_reason FROM incident_updates"
_ACCEPTED_SQL = f"SELECT * FROM incident_updates WHERE ({REJECT_REASON_SQL}) IS NULL"
INSERT_NEW_INCIDENTS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id, crimeyear
                               ORDER BY loaded_at, {", ".join(c + " NULLS FIRST" for c in VALUE_COLUMNS)}) AS rn
  FROM ({_ACCEPTED_SQL}))
SELECT {_COLS} FROM incident_store
UNION ALL
SELECT {_COLS} FROM r WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM incident_store s WHERE s.id = r.id AND s.crimeyear = r.crimeyear)
"""
KEPT_UPDATES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, crimeyear
                               ORDER BY loaded_at DESC, {", ".join(c + " DESC NULLS LAST" for c in VALUE_COLUMNS)}) AS rn
  FROM ({_ACCEPTED_SQL})) WHERE rn = 1
"""
UPSERT_INCIDENT_UPDATES_SQL = f"""
WITH k AS ({KEPT_UPDATES_SQL})
SELECT {_COLS} FROM incident_store s WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.id = s.id AND k.crimeyear = s.crimeyear)
UNION ALL SELECT {_COLS} FROM k
"""
INCIDENT_VERSION_HISTORY_SQL = f"""
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY id, crimeyear, loaded_at
                               ORDER BY {", ".join(c + " DESC NULLS LAST" for c in VALUE_COLUMNS)}) AS rn
  FROM ({_ACCEPTED_SQL})),
s AS (SELECT {_COLS}, NULL::TIMESTAMP AS valid_from FROM incident_store UNION ALL SELECT {_COLS}, loaded_at FROM l WHERE rn = 1),
c AS (
  SELECT *, row_number() OVER w AS place, {" AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in VALUE_COLUMNS)} AS repeats
  FROM s WINDOW w AS (PARTITION BY id, crimeyear ORDER BY valid_from NULLS FIRST))
SELECT {_COLS}, valid_from, lead(valid_from) OVER (PARTITION BY id, crimeyear ORDER BY valid_from NULLS FIRST) AS valid_to
FROM c WHERE place = 1 OR NOT repeats
"""
UPDATE_CHANGE_SUMMARY_SQL = f"""
WITH k AS ({KEPT_UPDATES_SQL})
SELECT s.id, s.crimeyear,
       list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM k.{c} THEN '{c}' END" for c in VALUE_COLUMNS)}], lambda x: x IS NOT NULL)
         AS changed_columns
FROM incident_store s JOIN k ON s.id = k.id AND s.crimeyear = k.crimeyear
"""


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "incident_store").select(*CLEAN_COLUMNS)


def _updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "incident_updates")


def write_incidents_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the keyed incidents as year-partitioned Parquet (capped file sizes) and read them back."""
    path = new_work_path(spark, "incidents-by-year")
    write_parquet_by_year(_store(spark, base_dir), path)
    return read_clean_parquet(spark, path)


def write_incidents_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the keyed incidents as headered TSV and read every part file back with the clean types."""
    path = new_work_path(spark, "incidents-tsv")
    write_tsv(_store(spark, base_dir), path)
    return read_tsv(spark, path, CLEAN_SCHEMA)


def create_catalog_table_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create a catalog table from the store; a second create from the updates changes nothing."""
    name = unique_table_name("incidents_catalog")
    path = new_work_path(spark, name)
    create_table_if_absent(_store(spark, base_dir), name, path)
    create_table_if_absent(_updates(spark, base_dir).select(*CLEAN_COLUMNS), name, path)
    return spark.table(name).select(*CLEAN_COLUMNS)


def keyed_table_from_store(spark: SparkSession, store: DataFrame) -> str:
    """Lay the store out as the keyed catalog table (years x 10 buckets of id); returns its name."""
    name = unique_table_name("incidents_keyed")
    create_bucketed_table(store.select(*CLEAN_COLUMNS), name, new_work_path(spark, name))
    return name


def bucketed_incident_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed incidents as a catalog table partitioned by year with 10 hash buckets of id."""
    name = keyed_table_from_store(spark, _store(spark, base_dir))
    return spark.table(name).select(*CLEAN_COLUMNS)


def archive_old_years(spark: SparkSession, base_dir: str, cutoff_year: int = 2014) -> DataFrame:
    """Split the keyed incidents into archive (years before the cutoff) and recent storage.

    Each tier is its own year-partitioned Parquet location; the returned frame
    (also the temp view `incident_tiers`) reads both back as one table with a
    `tier` column.  Filters on crimeyear prune partitions in either tier.
    """
    store = _store(spark, base_dir)
    archive_path = new_work_path(spark, "incidents-archive")
    recent_path = new_work_path(spark, "incidents-recent")
    # Every row goes to exactly one tier; a missing year is not old, so it stays recent.
    archived = F.coalesce(F.col("crimeyear") < cutoff_year, F.lit(False))
    write_parquet_by_year(store.where(archived), archive_path)
    write_parquet_by_year(store.where(~archived), recent_path)
    both = read_clean_parquet(spark, archive_path).withColumn("tier", F.lit("archive")).unionByName(
        read_clean_parquet(spark, recent_path).withColumn("tier", F.lit("recent"))
    )
    both.createOrReplaceTempView("incident_tiers")
    return both


def incident_key_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every correction row with the reason it cannot enter the keyed table (null when it can)."""
    return keyed.check_constraints(_updates(spark, base_dir))


def insert_new_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append correction rows with new keys to the keyed table; existing keys keep their values."""
    table = keyed_table_from_store(spark, _store(spark, base_dir))
    accepted, _rejected = keyed.split_accepted(_updates(spark, base_dir))
    batch = keyed.one_row_per_key(accepted, "loaded_at", latest=False).select(*CLEAN_COLUMNS)
    keyed.insert_new_rows(spark, table, batch)
    return spark.table(table).select(*CLEAN_COLUMNS)


def upsert_incident_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the validated corrections into the keyed table, written to a new location.

    Matching keys are replaced by the latest correction, new keys added.  The
    rejected rows go to a `rejected` folder beside the merged table.
    """
    store = _store(spark, base_dir)
    kept, rejected = keyed.latest_kept_rows(_updates(spark, base_dir))
    merged = keyed.upsert(store, kept)
    path = new_work_path(spark, "incidents-merged")
    write_parquet_by_year(merged, path + "/table")
    rejected.write.mode("error").parquet(path + "/rejected")
    return read_clean_parquet(spark, path + "/table")


def incident_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each keyed incident through all correction batches, with the time it was valid.

    The rejected rows go, with a reason, to a new folder `version-history-rejected`.
    """
    history, rejected = keyed.version_history(_store(spark, base_dir), _updates(spark, base_dir))
    rejected.write.parquet(new_work_path(spark, "version-history-rejected"))
    return history


def update_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each stored incident a correction restates: the columns the correction changes."""
    kept, _rejected = keyed.latest_kept_rows(_updates(spark, base_dir))
    return keyed.changed_columns(_store(spark, base_dir), kept)


def etl_to_keyed_table(spark: SparkSession, feed: DataFrame, parquet_path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Clean a feed, write it as year-partitioned Parquet, and load valid new keys into `table`.

    Stops before writing anything when the keyed table does not exist.  The
    Parquet copy is written once (failing if the path exists) and the table is
    loaded from what was written, so both hold the same ids.  Ids derive from
    content and occurrence, so loading the same feed again adds no rows.

    Returns (the keyed table, the rejected rows with a reason).
    """
    if not spark.catalog.tableExists(table):
        raise ValueError(f"keyed table {table} does not exist")
    write_parquet_for_table(clean_feed(feed), parquet_path)
    written = read_clean_parquet(spark, parquet_path)
    accepted, rejected = keyed.split_accepted(written)
    keyed.insert_new_rows(spark, table, accepted, grouped=True)
    return spark.table(table).select(*CLEAN_COLUMNS), rejected


def feed_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean feed rows the keyed table refuses (no id, no year, or a year outside 2011-2016), with the reason."""
    checked = keyed.check_constraints(clean_feed(read_table(spark, base_dir, "incident_feed")))
    return checked.where(F.col("reject_reason").isNotNull())


def etl_incidents_to_keyed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw feed into Parquet and load its valid rows into the keyed table built from the store."""
    table = keyed_table_from_store(spark, _store(spark, base_dir))
    loaded, _rejected = etl_to_keyed_table(
        spark, read_table(spark, base_dir, "incident_feed"), new_work_path(spark, "feed-clean"), table
    )
    return loaded


def feed_lines_to_keyed_table(
    spark: SparkSession, lines: DataFrame, folder: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Load raw feed lines into keyed table `table`; returns it and every line with what became of it.

    Stops before writing anything when the table does not exist.  Lines are
    read by their file's header; `folder` gets the unreadable ones
    (`quarantine`), the clean rows by year (`clean`) and the rows the table
    refuses, with a reason (`refused`).  A row's id derives from its line_id, so
    lines with equal content stay apart and a file loaded again adds nothing.
    The account has line_id and outcome: loaded, refused, quarantined, empty
    or header_line.
    """
    if not spark.catalog.tableExists(table):
        raise ValueError(f"keyed table {table} does not exist")
    classified = classify_feed_lines(lines)
    accepted, quarantine = split_classified(classified)
    quarantine.write.parquet(f"{folder}/quarantine")
    identified = accepted.withColumn("id", uuid_text_from_hex(F.md5(F.concat(F.lit("feed line "), F.col("line_id").cast("string")))))
    write_parquet_for_table(clean_incident_columns(identified), f"{folder}/clean")
    valid, refused = keyed.split_accepted(read_clean_parquet(spark, f"{folder}/clean"))
    refused.write.parquet(f"{folder}/refused")
    keyed.insert_new_rows(spark, table, valid, grouped=True)
    year = incident_year(F.element_at("fields", F.col("_pos_crimedate")))
    in_table = keyed.year_is_kept(year)
    outcome = (
        F.when(F.col("status").isin("empty", "header_line"), F.col("status"))
        .when(F.col("status") != "good", "quarantined")
        .when(in_table, "loaded")
        .otherwise("refused")
    )
    return spark.table(table).select(*CLEAN_COLUMNS), classified.select("line_id", outcome.alias("outcome"))


def feed_files_to_keyed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all raw feed files into the keyed table built from the store."""
    table = keyed_table_from_store(spark, _store(spark, base_dir))
    lines = read_table(spark, base_dir, "feed_lines")
    loaded, _account = feed_lines_to_keyed_table(spark, lines, new_work_path(spark, "feed-files"), table)
    return loaded


def etl_to_catalog(spark: SparkSession, feed: DataFrame, tsv_path: str, table: str, table_path: str) -> DataFrame:
    """Clean a feed into headered TSV, then load all of that text into a catalog table created if absent."""
    write_tsv(clean_feed(feed), tsv_path)
    create_table_if_absent(read_tsv(spark, tsv_path, CLEAN_SCHEMA), table, table_path)
    return spark.table(table).select(*CLEAN_COLUMNS)


def etl_incidents_to_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw feed through tab-separated text into a catalog table."""
    name = unique_table_name("incidents_from_tsv")
    return etl_to_catalog(
        spark,
        read_table(spark, base_dir, "incident_feed"),
        new_work_path(spark, "feed-tsv"),
        name,
        new_work_path(spark, name),
    )
