"""Making this package importable in the Python workers of a Spark application.

Grouped pandas functions run in Python worker processes on the executors.
When the package is not installed there (e.g. a job started from a source
checkout), it is zipped once per application and shipped with `addPyFile`,
which is what `spark-submit --py-files` does for a deployed job.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()
# Native math libraries in the workers get one thread each: every task fits
# one small series at a time and the parallelism comes from the tasks, so
# multithreaded BLAS would only oversubscribe the cores.
WORKER_THREAD_SETTINGS = {"OPENBLAS_NUM_THREADS": "1", "OMP_NUM_THREADS": "1", "MKL_NUM_THREADS": "1"}


def _package_zip() -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    folder = tempfile.mkdtemp(prefix="blotter-code-")
    path = os.path.join(folder, "blotter.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for here, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(here, name)
                    archive.write(full, os.path.relpath(full, parent))
    return path


def ship_to_executors(spark: SparkSession) -> None:
    """Add this package to the application's Python path on every executor (once).

    Also passes one-thread settings for native math libraries to the Python
    workers, unless the application already sets them.
    """
    for name, value in WORKER_THREAD_SETTINGS.items():
        spark.sparkContext.environment.setdefault(name, value)
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    spark.sparkContext.addPyFile(_package_zip())
    _shipped.add(app)


def session_settings(total_cores: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Spark settings the jobs are designed for, given the cluster's total executor cores.

    Adaptive execution picks join strategies from runtime sizes (so broadcasts
    happen only under the size threshold), merges small shuffle partitions,
    and splits skewed join partitions.  Scan splits and shuffle partitions aim
    at `target_partition_mb` per task; the initial shuffle partition count is a
    few per core and adaptive execution coalesces from there.  Streaming state
    lives in RocksDB so large state does not sit on the JVM heap.
    """
    size = f"{target_partition_mb}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
        "spark.executorEnv.OMP_NUM_THREADS": "1",
    }
