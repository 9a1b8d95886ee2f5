"""Where and when incidents cluster: a space-time scan over cylinders of map cells and weeks.

A cylinder is a cell with its neighbours up to some radius, over some
successive weeks.  Its score compares its incidents with those expected if
place and week had nothing to do with each other (Kulldorff et al., "A
Space-Time Permutation Scan Statistic", 2005).  Incidents are counted per cell
and week first, so what follows grows with the map and the calendar only.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.deploy import ship_to_executors
from blotter.operators.geo import DEFAULT_RADIUS_M, hex_cell

RADII_M = (0, 1800, 3600)
LONGEST_WEEKS = 4
#: Shuffles of the weeks that a cluster's chance is judged by, and how many of them one task makes.
SHUFFLES, SHUFFLES_IN_TASK = 199, 10
#: The random generator shuffles no more incidents than this one by one.
MOST_SHUFFLED = 1_000_000_000


def reached(cells: np.ndarray, radius_m: float) -> np.ndarray:
    """For each (hex_col, hex_row), the places in `cells` of those within `radius_m`; the last place + 1 fills up."""
    place = {tuple(c): i for i, c in enumerate(cells.tolist())}
    across, up = DEFAULT_RADIUS_M * math.sqrt(3) / 2, DEFAULT_RADIUS_M * 1.5
    steps = range(-int(radius_m / across) - 1, int(radius_m / across) + 2)
    near = [(a, b) for a in steps for b in steps if (a * across) ** 2 + (b * up) ** 2 <= radius_m**2]
    return np.array([[place.get((c + a, r + b), len(cells)) for a, b in near] for c, r in cells.tolist()])


def scan_scores(counts: np.ndarray, weeks: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scores of the cylinders about each cell (rows) over each run of weeks (columns), with n and expected.

    `counts` has the incidents per cell and week; only `weeks` that hold some are
    needed, since a cylinder gains nothing from an empty first or last week.  Also
    returns each column's number of weeks and place of its first week; columns go
    by these.
    """
    total = counts.sum()
    done = np.zeros((len(counts) + 1, len(weeks) + 1))
    np.cumsum(counts, axis=1, out=done[:-1, 1:])
    around = done[near].sum(axis=1)
    first, last = np.meshgrid(np.arange(len(weeks)), np.arange(LONGEST_WEEKS), indexing="ij")
    first, last = first.ravel(), (first + last).ravel()
    first, last = first[last < len(weeks)], last[last < len(weeks)]
    length = weeks[last] - weeks[first] + 1
    order = np.lexsort((first, length))
    order = order[length[order] <= LONGEST_WEEKS]
    first, last, length = first[order], last[order], length[order]
    n = around[:, last + 1] - around[:, first]
    in_weeks = np.append(0, np.cumsum(counts.sum(axis=0)))
    expected = around[:, -1:] * (in_weeks[last + 1] - in_weeks[first]) / total
    score = np.zeros_like(n)
    more = n > expected * (1 + 1e-12)
    inside, should, rest = n[more], expected[more], total - n[more]
    # No incident outside leaves 0 * log(0), which counts as 0.
    outside = rest * np.log(np.where(rest > 0, rest, 1) / np.where(rest > 0, total - should, 1))
    score[more] = inside * np.log(inside / should) + outside
    return score, n, expected, length, first


def shuffled_counts(in_cells: np.ndarray, in_weeks: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Incidents per cell and week after the weeks have been shuffled among all incidents.

    Drawn cell by cell from the weeks that are left, so the work doesn't grow with the incidents.
    """
    if in_weeks.sum() >= MOST_SHUFFLED:
        # So many incidents hardly miss the weeks already drawn.
        return np.stack([rng.multinomial(n, in_weeks / in_weeks.sum()) for n in in_cells])
    left, drawn = in_weeks.copy(), np.zeros((len(in_cells), len(in_weeks)), dtype=np.int64)
    for i, n in enumerate(in_cells):
        drawn[i] = rng.multivariate_hypergeometric(left, n, method="marginals")
        left -= drawn[i]
    return drawn


def _table(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cells, cell = np.unique(rows[["hex_col", "hex_row"]].to_numpy(), axis=0, return_inverse=True)
    weeks, week = np.unique(rows["week"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(cells), len(weeks)), dtype=np.int64)
    counts[cell.ravel(), week] = rows["n"]
    return cells, weeks, counts


def highest_clusters(rows: pd.DataFrame) -> pd.DataFrame:
    """The cylinders of one kind of incident by falling score, without those that share a cell with one before.

    `rows` has n per hex_col, hex_row and week.  Of the cylinders about one cell
    and radius, only the highest can ever be taken, as all share their cells.
    """
    cells, weeks, counts = _table(rows)
    found = []
    for radius in RADII_M:
        near = reached(cells, radius)
        score, n, expected, length, first = scan_scores(counts, weeks, near)
        # Equal cylinders reached from several cells must tie, whatever the last digits are.
        best = np.round(score, 9).argmax(axis=1)
        for i, b in enumerate(best):
            found.append((-round(score[i, b], 9), radius, length[b], weeks[first[b]], *cells[i], n[i, b], expected[i, b], score[i, b], set(near[i]) - {len(cells)}))
    taken, kept = set(), []
    for *row, members in sorted(found, key=lambda f: f[:6]):
        if row[0] < 0 and taken.isdisjoint(members):
            taken |= members
            kept.append(row[1:])
    names = ["radius_m", "n_weeks", "week", "hex_col", "hex_row", "n", "expected", "score"]
    return pd.DataFrame(kept, columns=names)


def highest_shuffled(rows: pd.DataFrame, trials: range) -> list[float]:
    """The highest score of any cylinder, for each of some shuffles of the weeks among the incidents."""
    cells, weeks, counts = _table(rows)
    reach = [reached(cells, radius) for radius in RADII_M]
    highest = []
    for trial in trials:
        drawn = shuffled_counts(counts.sum(axis=1), counts.sum(axis=0), np.random.default_rng(trial))
        highest.append(max(scan_scores(drawn, weeks, near)[0].max() for near in reach))
    return highest


def space_time_clusters(points: DataFrame, kind: str = "description", day: str = "crime_day", shuffles: int = SHUFFLES) -> DataFrame:
    """Clusters of each `kind` among `points` (kind, day, lat, lon): hex_col, hex_row, radius_m, week_start, n_weeks, n, expected, score, p_value.

    `p_value` is the share of shuffles, this data counted as one of them, whose
    highest score is at least the cluster's.  The shuffles of a kind are spread over tasks.
    """
    ship_to_executors(points.sparkSession)
    column, row = hex_cell(F.col("lat"), F.col("lon"))
    # Mondays are 4 days after a multiple of 7 from 1970-01-01 on.
    week = F.floor((F.unix_date(day) - 4) / 7).cast("int")
    counts = points.groupBy(kind, column.alias("hex_col"), row.alias("hex_row"), week.alias("week")).agg(F.count("*").alias("n"))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        found = highest_clusters(rows)
        found.insert(0, kind, rows[kind].iloc[0])
        return found

    def shuffle(rows: pd.DataFrame) -> pd.DataFrame:
        name, block = rows[kind].iloc[0], int(rows["block"].iloc[0])
        start = zlib.crc32(str(name).encode("utf-8", "replace")) * shuffles
        trials = range(start + block * SHUFFLES_IN_TASK, start + min(shuffles, (block + 1) * SHUFFLES_IN_TASK))
        return pd.DataFrame({kind: name, "highest": highest_shuffled(rows, trials)})

    name = f"`{kind}` {points.schema[kind].dataType.simpleString()}"
    clusters = counts.groupBy(kind).applyInPandas(
        find, f"{name}, radius_m int, n_weeks int, week int, hex_col int, hex_row int, n long, expected double, score double"
    )
    blocks = F.explode(F.sequence(F.lit(0), F.lit((shuffles - 1) // SHUFFLES_IN_TASK))).alias("block")
    spread = counts.select("*", blocks).repartition(points.sparkSession.sparkContext.defaultParallelism * 4, kind, "block")
    highest = spread.groupBy(kind, "block").applyInPandas(shuffle, f"{name}, highest double")
    chances = highest.groupBy(kind).agg(F.collect_list("highest").alias("highest"))
    as_high = F.size(F.filter("highest", lambda h: h >= F.col("score") - 1e-9))
    return clusters.join(chances, kind).select(
        kind, "hex_col", "hex_row", "radius_m",
        F.date_from_unix_date(F.col("week") * 7 + 4).alias("week_start"),
        "n_weeks", "n", "expected", "score",
        ((as_high + 1) / F.lit(shuffles + 1)).alias("p_value"),
    )
