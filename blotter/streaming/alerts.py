"""Warnings of near repeats while the feed streams in.

An incident is alerted when a second one of its category turns out to have
happened close by shortly before, as soon as both have been reported.  State is
kept per map square and span of days, and is dropped as a whole once
no report can matter to it any more.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blotter.deploy import ship_to_executors
from blotter.functions.parsing import content_fingerprint, parse_crime_day, parse_latitude, parse_longitude
from blotter.operators.geo import known_point, plane_metres
from blotter.operators.preceding import preceding_pairs
from blotter.schemas import FEED_COLUMNS
from blotter.streaming.jobs import _batch_dir, _run, _state_partitions, _stream_files, wall_clock_instant

KEYS = ["column", "row", "span"]
ALERTS = "record string, alerted_at timestamp_ntz"
DAY_MS = 86_400_000
#: What incidents are compared by, `kind` being the number of their category.
POINT = ["kind", "x", "y", "day"]


def _watched(records: DataFrame, radius_m: float, window_days: int, report_days: int, square_m: float) -> DataFrame:
    """Each record once in every square and span it may warn about or be alerted in, with its text in its own."""
    day = parse_crime_day("crimedate")
    lat, lon = parse_latitude("latlon"), parse_longitude("latlon")
    x, y = plane_metres(F.col("lat"), F.col("lon"))
    reach = radius_m + 0.001
    # An exploded row is read once; a plain column would be read again for each of the conditions on it.
    read = F.explode(F.array(F.struct(F.unix_date(day).alias("day"), lat.alias("lat"), lon.alias("lon")))).alias("read")
    placed = (
        records.where("description IS NOT NULL")
        .select("*", read)
        .select("*", "read.*")
        .where(F.col("day").isNotNull() & (F.unix_date(F.to_date("received_at")) - F.col("day") <= report_days))
        .where(known_point(F.col("lat"), F.col("lon")))
        .select("description", "received_at", "day", x.alias("x"), y.alias("y"), content_fingerprint(FEED_COLUMNS).alias("text"))
        .withColumn("content", F.unhex(F.md5("text")))
    )

    def squares(c: str):
        return F.explode(F.sequence(F.floor((F.col(c) - reach) / square_m), F.floor((F.col(c) + reach) / square_m)))

    spans = F.explode(F.sequence(F.floor(F.col("day") / window_days), F.floor((F.col("day") + window_days) / window_days)))
    own = (F.floor(F.col("x") / square_m) == F.col("column")) & (F.floor(F.col("y") / square_m) == F.col("row")) & (F.floor(F.col("day") / window_days) == F.col("span"))
    return placed.withColumn("column", squares("x")).withColumn("row", squares("y")).withColumn("span", spans).select(
        "description", "x", "y", "day", "content", wall_clock_instant(F.col("received_at")).alias("event_time"), "received_at",
        *KEYS, F.when(own, F.col("text")).alias("record"),
    )


def first_arrivals(causes: pd.DataFrame, places: pd.DataFrame, radius_m: float, window_days: int) -> np.ndarray:
    """For each of `places`, the earliest arrival among `causes` of its kind that precede it close by, else infinity."""
    found, arrived = np.full(len(places), np.inf), causes["arrived"].to_numpy(float)
    for i, j in preceding_pairs(causes[POINT].to_numpy(float), places[POINT].to_numpy(float), radius_m, window_days):
        np.minimum.at(found, i, arrived[j])
    return found


def run_near_repeat_alerts(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    output_dir: str,
    radius_m: float = 200.0,
    window_days: int = 14,
    report_days: int = 14,
    square_m: float = 2000.0,
    files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> None:
    """Alert incidents that another of their category preceded close by, once both have been reported.

    Files must land in the order of `received_at`.  Records with the same text
    are one incident, reported when the first of them arrives; incidents reported
    before their day or more than `report_days` after it take no part.  Each
    alert is raised once, with the arrival of the later of the two reports.
    `square_m` is the side of the map squares whose incidents are compared in one
    place: small ones suit dense data, large ones save overhead on sparse data.
    """
    ship_to_executors(spark)
    records = _watched(_stream_files(spark, source_dir, schema, files_per_batch=files_per_batch), radius_m, window_days, report_days, square_m)

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        # Whole microseconds since 1970 stay exact in a double for centuries.
        rows = pd.concat(batches)
        rows["arrived"] = rows["received_at"].to_numpy().astype("datetime64[us]").astype(np.int64)
        rows = rows.astype({"day": "int64"}).sort_values("arrived", kind="stable")
        nothing = rows.iloc[:0].assign(kind=0)[[*POINT, "arrived", "record"]]
        kinds, early, known, causes, waiting = pickle.loads(state.get[0]) if state.exists else ({}, set(), set(), nothing.drop(columns="record"), nothing)
        for kind in rows["description"].unique():
            kinds.setdefault(kind, len(kinds))
        rows["kind"] = rows["description"].map(kinds)
        early.update(rows["content"][rows["arrived"] < rows["day"] * (DAY_MS * 1000)])
        rows = rows[~rows["content"].isin(early)]
        places = rows[rows["record"].notna()].drop_duplicates("content")
        places = places[~places["content"].isin(known)]
        known.update(places["content"])
        # Of incidents at one place and day, the first reported says it all.
        fresh = rows[causes.columns].drop_duplicates(POINT)
        causes = pd.concat([causes, fresh]).drop_duplicates(POINT)
        # Those that wait were compared with the earlier reports when these came.
        asked = pd.concat([waiting, places[waiting.columns]])
        first = np.concatenate([first_arrivals(fresh, waiting, radius_m, window_days), first_arrivals(causes, places, radius_m, window_days)])
        alerted = asked[first < np.inf]
        state.update((pickle.dumps((kinds, early, known, causes, asked[first == np.inf])),))
        # The last incident of the span may be reported, or a report warn about it, until then.
        end = ((int(key[2]) + 1) * window_days + report_days) * DAY_MS
        state.setTimeoutTimestamp(max(end, state.getCurrentWatermarkMs() + 1))
        if len(alerted):
            times = np.maximum(alerted["arrived"].to_numpy(float), first[first < np.inf]).astype(np.int64).astype("datetime64[us]")
            yield pd.DataFrame({"record": alerted["record"].to_numpy(), "alerted_at": times})

    found = (
        records.withWatermark("event_time", "1 day")
        .groupBy(*KEYS)
        .applyInPandasWithState(update, ALERTS, "state binary", "append", GroupStateTimeout.EventTimeTimeout)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(output_dir, batch_id))

    writer = found.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    with _state_partitions(spark, state_partitions):
        query = writer.trigger(availableNow=True).start()
    _run(query)


def near_repeat_alerts_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alerts so far: the 12 text columns of the incident and `alerted_at`."""
    written = spark.read.schema(ALERTS).option("recursiveFileLookup", True).parquet(output_dir)
    values = F.from_json("record", "array<string>")
    return written.select(*(values[i].alias(c) for i, c in enumerate(FEED_COLUMNS)), "alerted_at")
