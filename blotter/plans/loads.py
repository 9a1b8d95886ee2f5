"""Loading the feed into the keyed table one arrival day at a time, resumable after a stop.

The daily scheduled rerun takes the feed records that arrived on the days
after the last fully loaded day, cleans them, gives them content-derived ids,
checks them, appends their clean rows to year-partitioned Parquet and inserts
the valid new keys into the keyed table.  The state lives in one folder:

* ``clean/`` - the year-partitioned Parquet of clean rows, within a year by the
  run's first arrival day.  The keyed table is loaded from these files;
* ``occurrences/`` - the contents that arrived, as 16-byte digests in
  folders by the run's first arrival day and the incident year.  Later runs
  carry on the occurrence numbering from it, and read only the incident years
  that their own rows are from.  A run writes its own first and tells from them
  which of its contents repeat;
* ``progress/`` - ``started`` before a run writes anything, and after all its
  writes ``done`` with one record per arrival day.  The last ``done`` day is
  the last fully loaded one.

Ids depend only on content and on the occurrence number in arrival order, so
loading the days in one run or in many gives the same rows and ids as the
whole-feed ETL.  A run that stopped half-way leaves a ``started`` record
without ``done``; the next run then removes from its batch every row whose id
is already stored, so nothing is loaded twice, and its own occurrence counts
replace the partial ones, as it starts on the same day.  Days at or before the last loaded day are never
loaded again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import content_digest, incident_year
from blotter.operators import keyed
from blotter.operators.clean import clean_incident_columns, with_content_ids
from blotter.operators.marks import MARKS_IN_TASK
from blotter.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, FEED_COLUMNS
from blotter.sources.sinks import COMPRESSION, read_clean_parquet, write_parquet_for_table
from blotter.sources.tables import read_table
from blotter.sources.workspace import new_work_path, written_once
from blotter.plans.storage import keyed_table_from_store

PROGRESS_SCHEMA = "state string, day date, n long"
OCCURRENCES_SCHEMA = "digest binary, n long, first_day date, incident_year int"
#: A run with less than this share of the feed's records copies them out, as looking for them in the whole feed costs more.
SMALL_SHARE = 0.1


class ArrivalDayLoader:
    """Incremental, restart-safe load of a feed into a keyed catalog table.

    `feed` is the whole feed table (12 text columns and `received_at`);
    `table` names an existing keyed catalog table; `state_dir` is a folder on
    shared storage that keeps the Parquet copy and the progress records.
    """

    def __init__(self, spark: SparkSession, feed: DataFrame, table: str, state_dir: str):
        self.spark = spark
        self.feed = feed.select(*FEED_COLUMNS, "received_at").withColumn("arrival_day", F.to_date("received_at"))
        self.table = table
        self.state_dir = state_dir

    # -- state -------------------------------------------------------------------------------
    def _path(self, *parts: str) -> str:
        return os.path.join(self.state_dir, *parts)

    def _read_if_present(self, reader):
        try:
            return reader()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _stored_ids(self, clean_path: str) -> DataFrame | None:
        return self._read_if_present(lambda: read_clean_parquet(self.spark, clean_path).select("id"))

    def _record(self, state: str, run: str, days: DataFrame) -> None:
        """Write one progress record per row of `days` (day, n), in one file."""
        records = days.select(F.lit(state).alias("state"), "day", "n").coalesce(1)
        records.write.mode("overwrite").json(self._path("progress", f"{state}-{run}"))

    def loaded_days(self) -> DataFrame:
        """Every fully loaded arrival day with its number of records."""
        progress = self._read_if_present(self._progress)
        if progress is None:
            progress = self.spark.createDataFrame([], PROGRESS_SCHEMA)
        return progress.where("state = 'done'").select("day", "n")

    def _progress(self) -> DataFrame:
        return self.spark.read.schema(PROGRESS_SCHEMA).option("recursiveFileLookup", True).json(self._path("progress"))

    def last_loaded_day(self) -> dt.date | None:
        """The last arrival day whose rows are fully loaded, or None before the first run."""
        return self._position()[0]

    def _position(self) -> tuple[dt.date | None, bool]:
        """The last fully loaded day, and whether a run started after it and never finished."""
        progress = self._read_if_present(self._progress)
        if progress is None:
            return None, False
        done, started = progress.agg(F.expr("max(day) FILTER (WHERE state = 'done')"), F.expr("max(day) FILTER (WHERE state = 'started')")).first()
        return done, started is not None and (done is None or started > done)

    # -- one run -----------------------------------------------------------------------------
    def _records_by_day(self) -> dict[dt.date, int]:
        """How many records of the feed arrived on each day."""
        days = self.feed.where("arrival_day IS NOT NULL").groupBy("arrival_day").agg(F.count(F.lit(1)).alias("n"))
        return {r.arrival_day: r.n for r in days.collect()}

    @staticmethod
    def _next_range(days: dict[dt.date, int], last: dt.date | None, until: dt.date | None, max_days: int | None) -> tuple[dt.date, dt.date] | None:
        pending = [day for day in days if (last is None or day > last) and (until is None or day <= until)]
        if not pending:
            return None
        first, end = min(pending), until
        if max_days is not None:
            cap = first + dt.timedelta(days=max_days - 1)
            end = cap if end is None else min(end, cap)
        return first, max(pending) if end is None else end

    def _occurrences(self) -> DataFrame:
        return self.spark.read.schema(OCCURRENCES_SCHEMA).parquet(self._path("occurrences"))

    def _prior_occurrences(self, contents: DataFrame, first: dt.date, few: bool) -> DataFrame:
        """Counts of the contents that arrived before `first`: of those in `contents` if these are `few`, else maybe of others too."""
        # Equal contents have equal dates, so other incident years can't hold any; a four-digit year has few values.
        years = [r[0] for r in contents.select("incident_year").distinct().collect()]
        counts = self._occurrences().where((F.col("first_day") < F.lit(first)) & F.col("incident_year").isin(years))
        if few:
            # The contents go to the counts, so that a day's load doesn't move those of whole years.
            wanted = contents.select(F.xxhash64("digest").alias("_mark"))
            counts = counts.withColumn("_mark", F.xxhash64("digest")).join(F.broadcast(wanted), "_mark", "left_semi")
            counts = written_once(counts.groupBy("digest").agg(F.sum("n").alias("n")), "earlier-contents")
        return counts.select("digest", "n")

    @staticmethod
    def _incident_year() -> Column:
        return F.coalesce(incident_year("crimedate"), F.lit(-1)).alias("incident_year")

    def _store_occurrences(self, batch: DataFrame, first: dt.date, few: bool) -> None:
        """Write the contents in the run that starts on day `first`, one count per record; only `few` rows are brought together."""
        counts = batch.select(self._incident_year(), content_digest(FEED_COLUMNS).alias("digest"), F.lit(1).cast("long").alias("n"))
        if few:
            counts = counts.hint("rebalance", "incident_year")
        path = self._path("occurrences", f"first_day={first}")
        counts.write.mode("overwrite").partitionBy("incident_year").option("compression", COMPRESSION).parquet(path)

    def _clean_since(self, first: dt.date, recovering: bool) -> DataFrame:
        """The clean rows of the run that starts on day `first`, and of one that stopped before it if `recovering`."""
        path = self._path("clean")
        files = path if recovering else os.path.join(path, "crimeyear=*", f"first_day={first}")
        rows = self.spark.read.schema(CLEAN_SCHEMA).option("basePath", path).parquet(files)
        return rows.where(F.col("first_day") >= F.lit(first)).select(*CLEAN_COLUMNS)

    def run_once(self, until: dt.date | None = None, max_days: int | None = 1) -> tuple[dt.date, dt.date] | None:
        """Load the next `max_days` arrival days (all pending days for None), up to `until`.

        Returns the loaded day range, or None when there was nothing to load.
        """
        if not self.spark.catalog.tableExists(self.table):
            raise ValueError(f"keyed table {self.table} does not exist")
        loaded, recovering = self._position()
        if loaded is not None and until is not None and until <= loaded:
            return None
        days = self._records_by_day()
        span = self._next_range(days, loaded, until, max_days)
        if span is None:
            return None
        first, last = span
        run = f"{first:%Y%m%d}_{last:%Y%m%d}"
        self._record("started", run, self.spark.createDataFrame([(first, None)], "day date, n long"))

        batch = self.feed.where(F.col("arrival_day").between(F.lit(first), F.lit(last)))
        arrived = {day: n for day, n in days.items() if first <= day <= last}
        few = sum(arrived.values()) <= MARKS_IN_TASK
        if sum(arrived.values()) < SMALL_SHARE * sum(days.values()):
            batch = written_once(batch, "arrivals")
        self._store_occurrences(batch, first, few)
        contents = self._occurrences().where(F.col("first_day") == F.lit(first))
        prior = None if loaded is None else self._prior_occurrences(contents, first, few)
        fresh = clean_incident_columns(with_content_ids(batch, prior_occurrences=prior, digests=contents.select("digest")))
        clean_path = self._path("clean")
        if recovering:
            stored = self._stored_ids(clean_path)
            if stored is not None:
                fresh = fresh.join(stored, "id", "left_anti")
        write_parquet_for_table(fresh.withColumn("first_day", F.lit(first)), clean_path, within=("first_day",), mode="append")
        # The table is loaded from what was written, so both hold the very same rows.
        accepted, rejected = keyed.split_accepted(self._clean_since(first, recovering))
        rejected.write.mode("overwrite").parquet(self._path("rejected", f"run={run}"))
        keyed.insert_new_rows(self.spark, self.table, accepted, grouped=True)
        self._record("done", run, self.spark.createDataFrame(sorted(arrived.items()), "day date, n long"))
        return first, last

    def run(self, until: dt.date | None = None, max_days: int | None = 1) -> list[tuple[dt.date, dt.date]]:
        """Load every pending arrival day up to `until`, `max_days` days per committed run."""
        loaded = []
        while True:
            span = self.run_once(until, max_days)
            if span is None:
                return loaded
            loaded.append(span)

    def keyed_rows(self) -> DataFrame:
        """The keyed table as it stands."""
        return self.spark.table(self.table).select(*CLEAN_COLUMNS)


def daily_incremental_load(
    spark: SparkSession, base_dir: str, days_per_run: int | None = None, daily_tail: int = 3
) -> DataFrame:
    """Load the whole feed into the keyed table built from the store, in arrival-day runs.

    The loader is started as a scheduler would start it: the first start
    loads the arrival days of the first half of the span, the second start is
    asked for the same days again and loads nothing, the third catches up to
    `daily_tail` days before the last arrival day, and the last days are then
    loaded one day per run, as the daily rerun does.  Catch-up starts load
    their pending days in runs of `days_per_run` days (all in one run by
    default); each day is still staged and recorded by itself.  Returns the keyed table after all days.
    """
    store = read_table(spark, base_dir, "incident_store").select(*CLEAN_COLUMNS)
    table = keyed_table_from_store(spark, store)
    feed = read_table(spark, base_dir, "incident_feed")
    state_dir = new_work_path(spark, "daily-load")
    days = feed.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    if days[0] is None:
        return spark.table(table).select(*CLEAN_COLUMNS)
    first, last = days
    middle = first + (last - first) / 2
    catch_up = max(middle, last - dt.timedelta(days=daily_tail))
    ArrivalDayLoader(spark, feed, table, state_dir).run(until=middle, max_days=days_per_run)
    ArrivalDayLoader(spark, feed, table, state_dir).run(until=middle, max_days=days_per_run)
    ArrivalDayLoader(spark, feed, table, state_dir).run(until=catch_up, max_days=days_per_run)
    ArrivalDayLoader(spark, feed, table, state_dir).run(until=None, max_days=1)
    return spark.table(table).select(*CLEAN_COLUMNS)
