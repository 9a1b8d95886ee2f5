"""Intermediate tables: written once to the shared scratch folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.deploy import ship_to_executors
from blotter.sources.workspace import new_work_path

#: Rows that a Python task gets at a time; texts are long, and a batch is held in several copies.
ROWS_IN_BATCH = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, and pass them at most ROWS_IN_BATCH rows at a time."""
    ship_to_executors(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_IN_BATCH:
        spark.conf.set(key, ROWS_IN_BATCH)


def saved(df: DataFrame, label: str) -> DataFrame:
    """`df` as a Parquet table in the session's shared folder.

    Later steps read the files, so a lost executor costs no earlier work and
    the plan that made them is not run again.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
