"""Reading the Parquet tables the jobs work on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir` (one Parquet dataset per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table by name.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))
