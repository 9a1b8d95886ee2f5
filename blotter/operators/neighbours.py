"""The incidents nearest to each place, however far, found tile by tile."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.deploy import ship_to_executors
from blotter.operators.geo import plane_metres
from blotter.sources.workspace import new_work_path

#: Incidents in a tile, which are compared with one another in one task.
IN_TILE = 1000
#: Distances computed at once.
PAIRS = 1_000_000


class Tiles(NamedTuple):
    """The plane cut into strips from west to east, and every strip from south to north, so that tiles hold about equally many points."""

    x_cuts: np.ndarray
    #: One row of cuts for each strip.
    y_cuts: np.ndarray

    def strip(self, x: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.x_cuts, x, side="right")

    def tile(self, strip: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The number of the tile of a strip that holds `y`; those of a strip are consecutive."""
        return strip * len(self.y_cuts) + (self.y_cuts[strip] <= y[:, None]).sum(axis=1)

    def touched(self, x: np.ndarray, y: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position of a circle, tile) for every tile that a circle about (x, y) may touch."""
        reach = reach * (1 + 1e-9) + 1e-6
        first, last = self.strip(x - reach), self.strip(x + reach)
        circles, tiles = [], []
        for step in range(int((last - first).max(initial=0)) + 1):
            at = np.flatnonzero(first + step <= last)
            south = self.tile(first[at] + step, y[at] - reach[at])
            n = self.tile(first[at] + step, y[at] + reach[at]) - south + 1
            circles.append(np.repeat(at, n))
            tiles.append(np.repeat(south - np.cumsum(n) + n, n) + np.arange(n.sum()))
        return np.concatenate(circles), np.concatenate(tiles)


def even_tiles(points: DataFrame, in_tile: int) -> Tiles:
    """Tiles of about `in_tile` of `points` (x, y) each, from approximate quantiles."""
    strips = max(1, round(math.sqrt(points.count() / in_tile)))
    if strips == 1:
        return Tiles(np.empty(0), np.empty((1, 0)))
    shares = [i / strips for i in range(1, strips)]
    x_cuts = np.array(points.agg(F.percentile_approx("x", shares)).first()[0])
    strip = F.pandas_udf(lambda x: pd.Series(np.searchsorted(x_cuts, x, side="right")), "long")
    y_cuts = np.full((strips, strips - 1), np.inf)
    for row in points.groupBy(strip("x").alias("strip")).agg(F.percentile_approx("y", shares).alias("cuts")).collect():
        y_cuts[row.strip] = row.cuts
    return Tiles(x_cuts, y_cuts)


def _distances(places: pd.DataFrame, points: pd.DataFrame):
    """The squared distances of `places` (rows) from `points` (columns), some places at a time, with the position of the first."""
    x, y = points["x"].to_numpy(), points["y"].to_numpy()
    step = max(1, PAIRS // max(1, len(points)))
    for start in range(0, len(places), step):
        part = places.iloc[start : start + step]
        yield start, (x - part["x"].to_numpy()[:, None]) ** 2 + (y - part["y"].to_numpy()[:, None]) ** 2


def nearest_incidents(points: DataFrame, label: str, k: int, in_tile: int = IN_TILE) -> DataFrame:
    """For each place (lat, lon), the `k` + 1 incidents nearest to it: `near`, an array of (apart, id, label).

    Incidents at the place itself come first, and equal distances go by id, so
    the neighbours of an incident are these without itself.  Only incidents at the
    place are sure to have their id there.  `points` has id, lat, lon and `label`.
    Of the incidents at one place only the first k + 1 can ever be among the nearest.

    The k + 1 nearest within a place's own tile tell how far its nearest can be.
    Each tile that this circle touches, for most places their own alone, then
    gives its nearest.  No rows if there are no more than `k` incidents.
    """
    spark = points.sparkSession
    ship_to_executors(spark)
    place = ["lat", "lon"]
    x, y = plane_metres(F.col("lat"), F.col("lon"))
    first = F.row_number().over(Window.partitionBy(*place).orderBy("id"))
    kept = points.select("id", *place, F.col(label).alias("label")).withColumn("_first", first).where(F.col("_first") <= k + 1).drop("_first")
    path = new_work_path(spark, "placed")
    kept.withColumn("x", x).withColumn("y", y).write.parquet(path)
    kept = spark.read.parquet(path)
    tiles = even_tiles(kept, in_tile)

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        places = rows.drop_duplicates(place)
        reach = np.full(len(places), np.inf)
        if len(rows) > k:
            for start, apart in _distances(places, rows):
                reach[start : start + len(apart)] = np.sqrt(np.partition(apart, k, axis=1)[:, k])
        circle, tile = tiles.touched(places["x"].to_numpy(), places["y"].to_numpy(), reach)
        return places.iloc[circle].assign(tile=tile, reach=reach[circle], alone=(np.bincount(circle) == 1)[circle])

    def answer(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        rows = rows.sort_values("id")
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        last = min(k, len(rows) - 1)
        for start, apart in _distances(asked, rows) if len(rows) else ():
            part = asked.iloc[start : start + len(apart)]
            within = np.minimum(np.partition(apart, last, axis=1)[:, last], part["reach"].to_numpy() ** 2 * (1 + 1e-9))
            i, j = np.nonzero(apart <= within[:, None])
            order = np.lexsort((j, apart[i, j], i))
            nearest = order[np.arange(len(i)) - np.searchsorted(i, i) <= last]
            i, j = i[nearest], j[nearest]
            far, alone = apart[i, j], part["alone"].to_numpy()[i]
            # What needs no merging goes without the distances and ids of other places, which would be most of its size.
            far, near_ids = np.where(alone, np.sign(far), far), np.where(alone & (far > 0), None, ids[j])
            ends = np.searchsorted(i, np.arange(1, len(part)))
            found.append(part[place].assign(**{c: np.split(v, ends) for c, v in (("apart", far), ("id", near_ids), ("label", labels[j]))}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in (*place, "apart", "id", "label")})

    tile = F.pandas_udf(lambda x, y: pd.Series(tiles.tile(tiles.strip(x.to_numpy()), y.to_numpy())), "long")
    tiled = kept.withColumn("tile", tile("x", "y"))
    # Few rows take long here, so tasks are not to be merged by size.
    tasks = max(4 * spark.sparkContext.defaultParallelism, tiles.y_cuts.size // 100)
    asked = tiled.select(*place, "x", "y", "tile").repartition(tasks, "tile").groupBy("tile").applyInPandas(
        ask, "lat double, lon double, x double, y double, tile long, reach double, alone boolean"
    )
    answers = asked.repartition(tasks, "tile").groupBy("tile").cogroup(tiled.repartition(tasks, "tile").groupBy("tile")).applyInPandas(
        answer, "lat double, lon double, apart array<double>, id array<string>, label array<string>"
    )
    every = F.flatten(F.collect_list(F.arrays_zip("apart", "id", "label")))
    return answers.groupBy(*place).agg(F.slice(F.array_sort(every), 1, k + 1).alias("near")).where(F.size("near") > k)


def contradicted_labels(points: DataFrame, label: str, k: int = 15, min_agree: int = 12) -> DataFrame:
    """`points` whose `label` differs from that which at least `min_agree` of their `k` nearest share.

    Adds likely (that label) and n_agree (how many share it).
    """
    near = nearest_incidents(points, label, k)
    others = F.slice(F.filter("near", lambda n: ~n["id"].eqNullSafe(F.col("id"))), 1, k)
    labels = F.transform(others, lambda n: n["label"])
    most = F.array_max(F.transform(F.array_distinct("labels"), lambda v: F.struct(F.size(F.filter("labels", lambda w: w == v)).alias("n"), v.alias("label"))))
    judged = points.join(near, ["lat", "lon"]).withColumn("labels", labels).withColumn("most", most)
    return judged.where((F.col("most.n") >= min_agree) & (F.col("most.label") != F.col(label))).select(
        *points.columns, F.col("most.label").alias("likely"), F.col("most.n").alias("n_agree")
    )


def smooth_density(points: DataFrame, cell_m: tuple[int, ...], reach: int = 12, spread: float = 32.0) -> DataFrame:
    """Points per square kilometre, each spread over the cells about it: (cell_m, col, row, per_km2), one map per cell size.

    A cell i columns and j rows away gets w(i) * w(j), with w(i) in proportion
    to exp(-i * i / `spread`) up to `reach`.  Points are counted per cell, then
    spread along rows and along columns in turn: 2 * (2 * reach + 1) parts for a
    cell in place of the square of that.
    """
    x, y = plane_metres(F.col("lat"), F.col("lon"))
    each = points.select(x.alias("x"), y.alias("y"), F.explode(F.array(*map(F.lit, cell_m))).alias("cell_m"))
    counted = each.groupBy("cell_m", F.floor(F.col("x") / F.col("cell_m")).alias("col"), F.floor(F.col("y") / F.col("cell_m")).alias("row")).agg(
        F.count("*").cast("double").alias("part")
    )
    weights = [math.exp(-i * i / spread) for i in range(-reach, reach + 1)]
    steps = F.explode(F.array(*(F.struct(F.lit(i - reach).alias("by"), F.lit(w / sum(weights)).alias("w")) for i, w in enumerate(weights)))).alias("step")
    for axis in ("col", "row"):
        moved = counted.select("*", steps).withColumn(axis, F.col(axis) + F.col("step.by")).withColumn("part", F.col("part") * F.col("step.w"))
        counted = moved.groupBy("cell_m", "col", "row").agg(F.sum("part").alias("part"))
    return counted.select("cell_m", "col", "row", (F.col("part") * 1e6 / (F.col("cell_m") * F.col("cell_m"))).alias("per_km2"))
