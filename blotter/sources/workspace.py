"""Scratch space for jobs that write intermediate or output tables.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and a lost
executor's work can be recomputed or read back.  Only in local mode, when the
setting is absent, a fresh folder is made and registered as the session's
checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared scratch folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="blotter-work-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_path(spark: SparkSession, label: str) -> str:
    """A path under the scratch folder that no other run uses (it does not exist yet)."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def written_once(rows: DataFrame, label: str) -> DataFrame:
    """`rows` as read back from a new scratch folder, so that steps that share them don't each work them out again."""
    path = new_work_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def unique_table_name(label: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
