"""Parquet and catalog-table sinks of the incident tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA

# Most rows in one Parquet file.
MAX_ROWS_PER_FILE = 300_000
# Hash buckets of id within each year of the keyed table.
KEYED_BUCKETS = 10
# Ids are random hexadecimal digits, which this codec halves and the default one leaves as they are.
COMPRESSION = "zstd"


def write_parquet_by_year(
    df: DataFrame,
    path: str,
    by: str = "crimeyear",
    max_records: int = MAX_ROWS_PER_FILE,
    mode: str = "error",
) -> None:
    """Parquet with one directory per value of `by` and at most `max_records` rows per file.

    The rows are rebalanced on `by` first: adaptive execution splits a year
    holding most of the data into several tasks and merges small ones, so
    each year gets a few well-sized files rather than one file per task and
    year, and no single task writes a whole year.  Fails when `path` exists
    unless another `mode` is given.
    """
    (
        df.hint("rebalance", by)
        .write.mode(mode)
        .partitionBy(by)
        .option("maxRecordsPerFile", max_records)
        .option("compression", COMPRESSION)
        .parquet(path)
    )


def write_parquet_for_table(df: DataFrame, path: str, within: tuple[str, ...] = (), mode: str = "error") -> None:
    """Clean incidents as Parquet by year, and by the columns `within` a year, laid out for the keyed table.

    Each file holds the rows of one bucket or a few, so rows read from here can
    go into the table without being moved again.  Files have at most `MAX_ROWS_PER_FILE` rows.
    """
    (
        grouped_by_bucket(df)
        .write.mode(mode)
        .partitionBy("crimeyear", *within)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .option("compression", COMPRESSION)
        .parquet(path)
    )


def read_clean_parquet(spark: SparkSession, path: str, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Read year-partitioned clean incidents back in the clean column order and types."""
    return spark.read.schema(schema).parquet(path).select(*CLEAN_COLUMNS)


def create_table_if_absent(df: DataFrame, name: str, path: str) -> None:
    """Create catalog table `name` at `path` from `df`; do nothing when the table exists."""
    df.write.mode("ignore").format("parquet").option("path", path).saveAsTable(name)


def grouped_by_bucket(df: DataFrame, partition_by: str = "crimeyear", bucket_by: str = "id", buckets: int = KEYED_BUCKETS) -> DataFrame:
    """`df` rebalanced so that each partition value and bucket is written by one task, or a few if it is large."""
    bucket = F.pmod(F.hash(bucket_by), F.lit(buckets))
    return df.withColumn("_bucket", bucket).hint("rebalance", partition_by, "_bucket").drop("_bucket")


def create_bucketed_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: str = "crimeyear",
    bucket_by: str = "id",
    buckets: int = KEYED_BUCKETS,
) -> None:
    """Catalog table partitioned by `partition_by` with `buckets` hash buckets of `bucket_by`.

    Rows with equal ids share a bucket, so later joins and aggregations on id
    against this table can skip the shuffle of its side.  Rows are grouped by
    year and bucket first, so the number of files doesn't grow with the number
    of tasks.  Buckets are not sorted: inserts add files to them, so a later
    join would sort again anyway.
    """
    (
        grouped_by_bucket(df, partition_by, bucket_by, buckets)
        .write.mode("error")
        .format("parquet")
        .partitionBy(partition_by)
        .bucketBy(buckets, bucket_by)
        .option("path", path)
        .option("compression", COMPRESSION)
        .saveAsTable(name)
    )
