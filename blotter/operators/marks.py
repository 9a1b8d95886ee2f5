"""Telling rows that may have an equal from those that have none, without moving the rows.

A mark is a 64-bit hash of what rows are compared by.  Rows whose mark occurs once
have no equal.  The others are usually few, and may still differ, so they are
compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.workspace import written_once

#: Most marks that are sent to every task.
MARKS_IN_TASK = 5_000_000


def repeated_marks(marks: DataFrame) -> DataFrame | None:
    """The values of `_mark` that occur more than once, to be sent to every task; None if they are too many for that."""
    repeated = written_once(marks.groupBy("_mark").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_mark"), "marks")
    return F.broadcast(repeated) if repeated.count() <= MARKS_IN_TASK else None
