"""Forecasts of a whole and its parts that add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.deploy import ship_to_executors
from blotter.operators.select import union_by_name
from blotter.operators.series import daily_counts, day_spine

KEYS = ["level", "district", "description"]
#: Days that are reconciled in one task.
DAYS_IN_TASK = 46


def series_of_all_levels(incidents: DataFrame) -> DataFrame:
    """Daily counts of the city, its districts, the categories and each district's categories: (level, district, description, ds, y).

    Keys that a level doesn't use are null.  Every series has every day from the first to the last of all, with 0 where nothing happened.
    """
    pairs = daily_counts(incidents, keys=["district", "description"])
    levels = {"city": [], "district": ["district"], "category": ["description"], "district_category": ["district", "description"]}
    counted = []
    for level, used in levels.items():
        unused = {c: F.lit(None).cast("string") for c in ("district", "description") if c not in used}
        counted.append(pairs.groupBy(*used, "ds").agg(F.sum("y").alias("y")).withColumns({"level": F.lit(level), **unused}))
    counts = union_by_name(*counted)
    # A count of 0 for each series and day, added to those there are, fills the gaps without a join on null keys.
    every = counts.select(*KEYS).distinct().withColumn("_one", F.lit(1))
    days = day_spine(pairs).agg(F.collect_list("ds").alias("days")).withColumn("_one", F.lit(1))
    zeros = every.join(F.broadcast(days), "_one").select(*KEYS, F.explode("days").alias("ds"), F.lit(0).cast("long").alias("y"))
    return union_by_name(counts, zeros).groupBy(*KEYS, "ds").agg(F.sum("y").alias("y"))


def _means(values: np.ndarray, groups: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(sizes), values.shape[1]))
    np.add.at(sums, groups, values)
    return (sums / sizes[:, None])[groups]


def reconcile(rows: pd.DataFrame) -> pd.DataFrame:
    """`rows` (level, district, description, ds, yhat_base) of all series on some days, with `yhat`, the nearest values that add up.

    The parts b minimise the sum over series of (forecast - sum of its parts)^2 / number of parts.
    At the minimum, b plus its means over district, category and city equals the
    same of the forecasts.  That system has all its eigenvalues between 1 and
    4, so a few conjugate-gradient steps solve it for any number of series.
    """
    rows = rows.reset_index(drop=True)
    wide = rows.pivot_table("yhat_base", pd.factorize(pd.MultiIndex.from_frame(rows[KEYS].fillna("\0")))[0], "ds", sort=True)
    names = rows[KEYS].fillna("\0").drop_duplicates().reset_index(drop=True)
    base = wide.to_numpy()
    part = (names["level"] == "district_category").to_numpy()
    groups = []
    for level, used in (("district", ["district"]), ("category", ["description"]), ("city", [])):
        # Where each part's district, category or city stands among the series.
        place = {tuple(k): i for i, k in zip(names.index[names["level"] == level], names.loc[names["level"] == level, used].to_numpy().tolist())}
        whole = np.array([place[tuple(k)] for k in names.loc[part, used].to_numpy().tolist()])
        groups.append((whole, np.bincount(whole, minlength=len(names)).clip(1)))

    def spread(parts: np.ndarray) -> np.ndarray:
        return parts + sum(_means(parts, whole, sizes) for whole, sizes in groups)

    target = base[part] + sum((base / sizes[:, None])[whole] for whole, sizes in groups)
    found, rest = np.zeros_like(target), target.copy()
    step, size = rest.copy(), (rest**2).sum()
    for _ in range(100):
        if size <= 1e-24 * max(1.0, (target**2).sum()):
            break
        moved = spread(step)
        length = size / (step * moved).sum()
        found, rest = found + length * step, rest - length * moved
        size, before = (rest**2).sum(), size
        step = rest + size / before * step
    values = np.zeros_like(base)
    values[part] = found
    for whole, _ in groups:
        np.add.at(values, whole, found)
    code, day = pd.factorize(pd.MultiIndex.from_frame(rows[KEYS].fillna("\0")))[0], wide.columns.get_indexer(rows["ds"])
    return rows.assign(yhat=values[code, day])


def coherent(forecasts: DataFrame) -> DataFrame:
    """`forecasts` (level, district, description, ds, yhat_base) with `yhat`: the nearest forecasts that add up each day."""
    ship_to_executors(forecasts.sparkSession)
    schema = "level string, district string, description string, ds date, yhat_base double, yhat double"
    block = F.floor(F.unix_date("ds") / DAYS_IN_TASK)
    return forecasts.select(*KEYS, "ds", "yhat_base").groupBy(block).applyInPandas(reconcile, schema)
