"""Physical plans: partition pruning, pushed filters, and no Python in the native paths."""

from __future__ import annotations

import re
from blotter.plans import feed
from blotter.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fit_does_not_depend_on_partitioning(spark, sf0001):
    from blotter.operators import forecast as fc
    from blotter.operators.series import daily_counts

    series = daily_counts(read_table(spark, sf0001, "incident_store"), keys=["district"])
    a = sorted(map(tuple, fc.fit_models(series, ["district"]).collect()), key=repr)
    b = sorted(map(tuple, fc.fit_models(series.repartition(7), ["district"]).collect()), key=repr)
    assert a == b
