"""When a district's share of a category's incidents changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.deploy import ship_to_executors
from blotter.operators.series import daily_counts

#: What a cut must add to the fit, per log of the number of weeks.
CUT = 3.0


def best_periods(n: np.ndarray, city: np.ndarray) -> list[int]:
    """First places of the periods that `n` of `city` incidents per week fall into.

    The periods maximise the sum of 2 * n * log(n / city) less CUT * log(weeks)
    for each cut; of equal sums the one with fewer, then earlier cuts.  Solved
    exactly from the last week back: the best periods from a week on are a
    first period and the best ones after it.
    """
    weeks = len(n)
    own, all_ = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(city))
    value, cuts, following = np.zeros(weeks + 1), np.zeros(weeks + 1, dtype=int), np.zeros(weeks, dtype=int)
    for start in range(weeks - 1, -1, -1):
        inside, total = own[start + 1 :] - own[start], all_[start + 1 :] - all_[start]
        fit = 2 * inside * np.log(np.where(inside > 0, inside, total) / total)
        more = (np.arange(start + 1, weeks + 1) < weeks).astype(int)
        sums = fit + value[start + 1 :] - CUT * np.log(weeks) * more
        # Sums that differ in their last digits only are equal.
        near = np.flatnonzero(sums >= sums.max() - 1e-9 * max(1.0, abs(sums.max())))
        best = near[np.argmin((cuts[start + 1 :] + more)[near])]
        value[start], cuts[start], following[start] = sums[best], cuts[start + 1 + best] + more[best], start + 1 + best
    found = [0]
    while following[found[-1]] < weeks:
        found.append(int(following[found[-1]]))
    return found


def level_shifts(incidents: DataFrame) -> DataFrame:
    """Periods of each district and category in which the district has a steady share of the category's incidents.

    Measuring shares takes out season and city-wide trend.  Weeks start on
    Monday, and count if the category has an incident anywhere.  Returns
    district, description, first_week, last_week, n, n_city and share.  Incidents are
    counted per week first, so a category's rows in one task are at most districts times weeks.
    """
    ship_to_executors(incidents.sparkSession)
    days = daily_counts(incidents, keys=["district", "description"])
    weekly = days.groupBy("district", "description", F.trunc("ds", "week").alias("week")).agg(F.sum("y").alias("n"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        weeks, week = np.unique(rows["week"].to_numpy(), return_inverse=True)
        district, districts = pd.factorize(rows["district"], use_na_sentinel=False)
        counts = np.zeros((len(districts), len(weeks)), dtype=np.int64)
        counts[district, week] = rows["n"]
        city, found = counts.sum(axis=0), []
        for name, n in zip(districts, counts):
            starts = best_periods(n, city)
            for a, b in zip(starts, [*starts[1:], len(weeks)]):
                found.append((None if pd.isna(name) else name, rows["description"].iloc[0], weeks[a], weeks[b - 1], n[a:b].sum(), city[a:b].sum()))
        return pd.DataFrame(found, columns=["district", "description", "first_week", "last_week", "n", "n_city"])

    periods = weekly.groupBy("description").applyInPandas(
        cut, "district string, description string, first_week date, last_week date, n long, n_city long"
    )
    return periods.withColumn("share", F.col("n") / F.col("n_city"))
