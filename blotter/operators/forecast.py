"""Trend-plus-seasonality forecasts of many keyed count series at once.

The model is the additive one of Taylor and Letham, "Forecasting at Scale"
(2018): y(t) = g(t) + s(t) + h(t) + noise, with a piecewise-linear trend g
whose slope may change at fixed changepoints, Fourier seasonality s and
indicator effects h for special days.  It is fitted per series at its
posterior mode:

* time t runs from 0 to 1 over the history; y is divided by its largest
  absolute value (y_scale);
* k, m ~ N(0, 5); slope changes delta ~ Laplace(0, changepoint_prior_scale);
  seasonal and special-day coefficients ~ N(0, 10); noise sigma ~ half-N(0, 0.5);
* the mode is found by alternating a penalised least-squares solve (the L1
  penalty on delta by iteratively reweighted ridge, a majorise-minimise
  scheme) with the closed-form update of sigma;
* a series whose Gaussian fit has a larger mean absolute error than its own
  mean (sparse counts that are nearly always one value, where least squares
  chases the rare values) is also fitted with a Laplace likelihood, which fits
  the typical value instead; the blend of both fits and the mean is kept that
  most lowers both the squared and the absolute error below the mean's.

How the work is split:

* changepoints, future dates, prediction, components and intervals are Spark
  expressions over ordinary columns and arrays (no Python);
* only the fit runs in Python, once per series, through `applyInPandas`:
  Spark shuffles the (already aggregated) series so each arrives whole in one
  task, and the numerical work is a small dense solve.  A series is bounded by
  its time span, not by the number of incidents behind it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.deploy import ship_to_executors

# Seasonalities: name -> (period in days, Fourier order, shortest history span in days).
YEARLY = ("yearly", 365.25, 10, 730.0)
WEEKLY = ("weekly", 7.0, 3, 14.0)
DAILY = ("daily", 1.0, 4, 0.0)
# Prior standard deviations and the noise prior scale.
TREND_PRIOR_SD = 5.0
SEASONAL_PRIOR_SD = 10.0
HOLIDAY_PRIOR_SD = 10.0
SIGMA_PRIOR_SD = 0.5
DEFAULT_CHANGEPOINT_PRIOR_SCALE = 0.8
MAX_CHANGEPOINTS = 25
CHANGEPOINT_SPAN = Fraction(4, 5)
# Smallest noise level, used for series the model fits exactly (e.g. constant ones).
SIGMA_FLOOR = 1e-6
# Fit tasks per executor core: several, so uneven series sizes balance out.
FIT_TASKS_PER_CORE = 2
# Normal quantile for an 80% band.
Z_80 = 1.2815515655446004

MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("n_changepoints", T.IntegerType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("betas", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("t_start", T.DoubleType()),
    T.StructField("t_span", T.DoubleType()),
    T.StructField("changepoints_t", T.ArrayType(T.DoubleType())),
    T.StructField("yearly_order", T.IntegerType()),
    T.StructField("weekly_order", T.IntegerType()),
    T.StructField("daily_order", T.IntegerType()),
    T.StructField("holiday_names", T.ArrayType(T.StringType())),
    T.StructField("holiday_coefs", T.ArrayType(T.DoubleType())),
]


# --- time ---------------------------------------------------------------------------------------

def days_since_epoch(c: Column, hourly: bool) -> Column:
    """Days (with fractions for timestamps) since 1970-01-01, independent of the session time zone."""
    day = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("double")
    if not hourly:
        return day
    return day + (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("double") / 86400.0


SERIES_KEY = "_series"


def series_keys(keys: Sequence[str]) -> list[str]:
    """The grouping keys; a single unkeyed series gets the constant key `_series`."""
    return list(keys) or [SERIES_KEY]


def with_series_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the constant `_series` key to frames of an unkeyed series."""
    if keys or SERIES_KEY in df.columns:
        return df
    return df.withColumn(SERIES_KEY, F.lit(0))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on keys where null equals null (a null key is a series of its own)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


# --- changepoints and future dates -------------------------------------------------------------

def changepoint_count(n: int) -> tuple[int, int]:
    """(H, S): the rows eligible for changepoints and the number of changepoints for n rows."""
    h = int(math.floor(CHANGEPOINT_SPAN * n))
    return h, max(0, min(MAX_CHANGEPOINTS, h - 1))


def changepoint_ranks(n: int) -> list[int]:
    """Zero-based ranks of the changepoint rows: round(j*(H-1)/S), halves to even, j = 1..S."""
    h, s = changepoint_count(n)
    return [round(Fraction(j * (h - 1), s)) for j in range(1, s + 1)]


def trend_changepoints(series: DataFrame, keys: Sequence[str], time_col: str = "ds") -> DataFrame:
    """Per series, the dates where the trend may change slope: (*keys, j, ds)."""
    from pyspark.sql import Window

    out_keys = list(keys)
    keys = series_keys(keys)
    series = with_series_key(series, out_keys)
    w = Window.partitionBy(*keys).orderBy(time_col)
    ranked = series.select(*keys, time_col, (F.row_number().over(w) - 1).alias("_rank"))
    sizes = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    h = F.floor(F.col("_n") * 4 / 5).cast("long")
    s = F.greatest(F.lit(0), F.least(F.lit(MAX_CHANGEPOINTS), h - 1))
    plan = sizes.select(*keys, h.alias("_h"), s.cast("int").alias("_s")).where(F.col("_s") > 0)
    plan = plan.select(*keys, "_h", "_s", F.explode(F.sequence(F.lit(1), F.col("_s"))).alias("j"))
    exact = (F.col("j").cast("decimal(20,0)") * (F.col("_h") - 1).cast("decimal(20,0)")) / F.col("_s").cast("decimal(20,0)")
    plan = plan.withColumn("_rank", F.bround(exact, 0).cast("long"))
    joined = _null_safe_join(plan, ranked.withColumnRenamed("_rank", "_r2"), keys)
    return joined.where(F.col("_rank") == F.col("_r2")).select(*out_keys, F.col("j").cast("int").alias("j"), time_col)


def future_frame(series: DataFrame, keys: Sequence[str], periods: int, time_col: str = "ds", hourly: bool = False) -> DataFrame:
    """Per series, every observed time plus the `periods` days (or hours) after the last one."""
    last = series.groupBy(*keys).agg(F.max(time_col).alias("_last"))
    step = F.explode(F.sequence(F.lit(1), F.lit(int(periods)))).alias("_step")
    ahead = last.select(*keys, "_last", step)
    if hourly:
        nxt = F.timestamp_add("HOUR", F.col("_step"), F.col("_last"))
    else:
        nxt = F.date_add(F.col("_last"), F.col("_step"))
    future = ahead.select(*keys, nxt.alias(time_col))
    return series.select(*keys, time_col).unionByName(future)


# --- fitting ------------------------------------------------------------------------------------

def _fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for i in range(1, order + 1):
        angle = 2.0 * math.pi * i * t_days / period
        cols.append(np.cos(angle))
        cols.append(np.sin(angle))
    return np.column_stack(cols) if cols else np.zeros((len(t_days), 0))


def _solve(xtx: np.ndarray, xty: np.ndarray, weights: np.ndarray) -> np.ndarray:
    a = xtx + np.diag(weights)
    try:
        return np.linalg.solve(a, xty)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, xty, rcond=None)[0]


def _beats_mean(ys: np.ndarray, fitted: np.ndarray) -> bool:
    """True when the fitted values have smaller absolute and squared errors than the series mean."""
    errors, spread = np.abs(ys - fitted), np.abs(ys - np.mean(ys))
    return bool(np.sum(errors) < np.sum(spread) and np.sum(errors**2) < np.sum(spread**2))


def _laplace_refit(
    x: np.ndarray,
    ys: np.ndarray,
    start: np.ndarray,
    prior_var: np.ndarray,
    idx_delta: slice,
    changepoint_prior_scale: float,
    floor: float,
    iterations: int = 200,
) -> np.ndarray:
    """Posterior mode under a Laplace likelihood (penalised least absolute deviations).

    Used for series whose Gaussian fit chases rare values: mostly-constant
    sparse counts.  Both absolute values (residuals and slope changes) are
    majorised by quadratics and the weighted ridge problem is re-solved until
    the coefficients settle; the Laplace scale b takes its closed-form update
    (the positive root of 4b^3 + n*b - sum|r| = 0 under the half-normal prior).
    """
    n = len(ys)
    coef = start.copy()
    b = max(float(np.mean(np.abs(ys - x @ coef))), floor)
    ridge = ~np.isnan(prior_var)
    previous_objective = math.inf
    for _ in range(iterations):
        r = np.abs(ys - x @ coef)
        w = 1.0 / np.maximum(r, 1e-7)
        xtw = x.T * w
        weights = np.empty(x.shape[1])
        weights[ridge] = b / prior_var[ridge]
        weights[idx_delta] = b / (changepoint_prior_scale * np.maximum(np.abs(coef[idx_delta]), 1e-9))
        coef = _solve(xtw @ x, xtw @ ys, weights)
        total = float(np.sum(np.abs(ys - x @ coef)))
        roots = np.roots([4.0, 0.0, float(n), -total])
        b = max(float(max(z.real for z in roots if abs(z.imag) < 1e-9)), floor)
        objective = (
            total / b
            + n * math.log(b)
            + float(np.sum(coef[ridge] ** 2 / (2.0 * prior_var[ridge])))
            + float(np.sum(np.abs(coef[idx_delta]))) / changepoint_prior_scale
            + b**2 / (2.0 * SIGMA_PRIOR_SD**2)
        )
        if abs(previous_objective - objective) <= 1e-10 * (1.0 + abs(objective)):
            break
        previous_objective = objective
    return coef


def _balanced_blend(x: np.ndarray, ys: np.ndarray, fits: Sequence[np.ndarray], steps: int = 20) -> np.ndarray:
    """The blend of the series mean and two fits whose errors lie furthest below those of the mean.

    Judged by the larger of its root mean squared and mean absolute error, each
    as a share of the mean's own: both errors are convex in the coefficients, so
    a blend can be better than the mean in both where neither fit is.
    """
    mean = np.zeros(x.shape[1])
    mean[0] = ys.mean()
    shares = [(a / steps, b / steps) for a in range(steps + 1) for b in range(steps + 1 - a)]
    blends = np.array([mean + a * (fits[0] - mean) + b * (fits[1] - mean) for a, b in shares])
    errors = ys - blends @ x.T
    spread = ys - ys.mean()
    squared = np.sqrt(np.mean(errors**2, axis=1) / np.mean(spread**2))
    absolute = np.mean(np.abs(errors), axis=1) / np.mean(np.abs(spread))
    return blends[np.argmin(np.maximum(squared, absolute))]


def fit_series(
    t_days: np.ndarray,
    y: np.ndarray,
    changepoint_prior_scale: float = DEFAULT_CHANGEPOINT_PRIOR_SCALE,
    hourly: bool = False,
    holiday_matrix: np.ndarray | None = None,
    holiday_names: Sequence[str] = (),
    iterations: int = 500,
) -> dict:
    """Posterior-mode fit of one series given sorted times (days since epoch) and values."""
    n = len(y)
    base = {"n_obs": n, "holiday_names": list(holiday_names)}
    if n < 2:
        return {**base, "status": "too_short"}
    y = np.asarray(y, dtype=float)
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale
    t0 = float(t_days[0])
    span = float(t_days[-1] - t_days[0]) or 1.0
    t = (t_days - t0) / span
    ranks = changepoint_ranks(n)
    cps = t[ranks] if ranks else np.zeros(0)
    span_days = float(t_days[-1] - t_days[0])
    yearly = YEARLY[2] if span_days >= YEARLY[3] else 0
    weekly = WEEKLY[2] if span_days >= WEEKLY[3] else 0
    daily = DAILY[2] if hourly else 0
    blocks = [
        np.ones((n, 1)),
        t[:, None],
        np.maximum(t[:, None] - cps[None, :], 0.0),
        _fourier(t_days, YEARLY[1], yearly),
        _fourier(t_days, WEEKLY[1], weekly),
        _fourier(t_days, DAILY[1], daily),
    ]
    n_hol = 0
    if holiday_matrix is not None and holiday_matrix.shape[1] > 0:
        blocks.append(holiday_matrix)
        n_hol = holiday_matrix.shape[1]
    x = np.hstack(blocks)
    s = len(cps)
    n_season = 2 * (yearly + weekly + daily)
    idx_delta = slice(2, 2 + s)
    prior_var = np.concatenate(
        [
            np.full(2, TREND_PRIOR_SD**2),
            np.full(s, np.nan),
            np.full(n_season, SEASONAL_PRIOR_SD**2),
            np.full(n_hol, HOLIDAY_PRIOR_SD**2),
        ]
    )
    if np.all(ys == ys[0]):
        coef = np.zeros(x.shape[1])
        coef[0] = ys[0]
        sigma = SIGMA_FLOOR
    else:
        xtx = x.T @ x
        xty = x.T @ ys
        # With more terms than rows the mode would interpolate and sigma would
        # collapse, switching the priors off; half the noise seen in first
        # differences is kept as the least noise level.
        floor = max(SIGMA_FLOOR, 0.5 * float(np.std(np.diff(ys))) / math.sqrt(2.0))
        sigma = max(float(np.std(ys)), floor)
        coef = np.zeros(x.shape[1])
        delta_abs = np.ones(s)
        ridge = ~np.isnan(prior_var)
        weights = np.empty(x.shape[1])
        previous_objective = math.inf
        # One majorise-minimise loop: each pass re-weights the L1 terms, solves
        # the ridge system, and updates sigma; every pass lowers the objective.
        for _ in range(iterations):
            weights[ridge] = sigma**2 / prior_var[ridge]
            weights[idx_delta] = sigma**2 / (changepoint_prior_scale * np.maximum(delta_abs, 1e-9))
            coef = _solve(xtx, xty, weights)
            delta_abs = np.abs(coef[idx_delta])
            rss = float(np.sum((ys - x @ coef) ** 2))
            sigma = max(math.sqrt((-n + math.sqrt(n * n + 16.0 * rss)) / 8.0), floor)
            objective = (
                rss / (2.0 * sigma**2)
                + n * math.log(sigma)
                + float(np.sum(coef[ridge] ** 2 / (2.0 * prior_var[ridge])))
                + float(np.sum(delta_abs)) / changepoint_prior_scale
                + sigma**2 / (2.0 * SIGMA_PRIOR_SD**2)
            )
            if abs(previous_objective - objective) <= 1e-10 * (1.0 + abs(objective)):
                break
            previous_objective = objective
        fitted = x @ coef
        if not _beats_mean(ys, fitted):
            typical = _laplace_refit(x, ys, coef, prior_var, idx_delta, changepoint_prior_scale, floor)
            coef = _balanced_blend(x, ys, (coef, typical))
            sigma = max(float(np.sqrt(np.mean((ys - x @ coef) ** 2))), floor)
    season = coef[2 + s : 2 + s + n_season]
    return {
        **base,
        "status": "ok",
        "n_changepoints": s,
        "y_scale": y_scale,
        "k": float(coef[1]),
        "m": float(coef[0]),
        "deltas": [float(v) for v in coef[idx_delta]],
        "betas": [float(v) for v in season],
        "sigma": float(sigma),
        "t_start": t0,
        "t_span": span,
        "changepoints_t": [float(v) for v in cps],
        "yearly_order": yearly,
        "weekly_order": weekly,
        "daily_order": daily,
        "holiday_coefs": [float(v) for v in coef[2 + s + n_season :]],
    }


def model_schema(series: DataFrame, keys: Sequence[str]) -> T.StructType:
    return T.StructType([series.schema[k] for k in keys] + MODEL_FIELDS)


def fit_models(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str = "ds",
    hourly: bool = False,
    changepoint_prior_scale: float | str = DEFAULT_CHANGEPOINT_PRIOR_SCALE,
    special_days: DataFrame | None = None,
) -> DataFrame:
    """One model row per series (status 'too_short' for fewer than 2 rows).

    An unkeyed series gives one row keyed by the constant `_series`.
    `changepoint_prior_scale` is a number or names the key that holds it.

    `series` holds (*keys, time_col, y) with one row per time.  With
    `special_days` (holiday, ds, lower_window, upper_window) every
    (holiday, offset) pair becomes an indicator term.
    """
    group_keys = series_keys(keys)
    series = with_series_key(series, keys)
    data = series.select(*group_keys, days_since_epoch(F.col(time_col), hourly).alias("_t"), F.col("y").cast("double").alias("y"))
    if special_days is not None:
        data = data.join(holiday_features(special_days, hourly), "_t", "left")
    else:
        data = data.withColumn("_features", F.lit(None).cast("array<string>"))
    schema = model_schema(series, group_keys)
    names = [f.name for f in schema.fields]

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_t", kind="mergesort")
        t_days = pdf["_t"].to_numpy(dtype=float)
        features = pdf["_features"].tolist()
        present = sorted({f for fs in features if fs is not None for f in fs})
        matrix = None
        if present:
            col = {name: i for i, name in enumerate(present)}
            matrix = np.zeros((len(pdf), len(present)))
            for r, fs in enumerate(features):
                if fs is not None:
                    for f in fs:
                        matrix[r, col[f]] = 1.0
        scale = changepoint_prior_scale
        if isinstance(scale, str):
            scale = float(pdf[scale].iloc[0])
        result = fit_series(t_days, pdf["y"].to_numpy(), scale, hourly, matrix, present)
        row = {k: pdf[k].iloc[0] for k in group_keys}
        row.update(result)
        return pd.DataFrame([{name: row.get(name) for name in names}])

    spark = series.sparkSession
    ship_to_executors(spark)
    # The series are small as data but costly to fit; an explicit partition
    # count keeps adaptive execution from merging them into a few tasks.
    slots = max(1, spark.sparkContext.defaultParallelism * FIT_TASKS_PER_CORE)
    spread = data.repartition(slots, *group_keys)
    return spread.groupBy(*group_keys).applyInPandas(fit_group, schema=schema)


def holiday_features(special_days: DataFrame, hourly: bool = False) -> DataFrame:
    """Per day: the (holiday@offset) indicator terms active on it, as (_t, _features)."""
    offsets = F.explode(F.sequence(F.col("lower_window"), F.col("upper_window"))).alias("offset")
    expanded = special_days.select("holiday", "ds", offsets)
    active = expanded.select(
        F.date_add("ds", F.col("offset")).alias("day"), F.concat_ws("@", "holiday", F.col("offset").cast("string")).alias("f")
    )
    per_day = active.groupBy("day").agg(F.array_sort(F.collect_set("f")).alias("_features"))
    if not hourly:
        return per_day.select(days_since_epoch(F.col("day"), False).alias("_t"), "_features")
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")
    return per_day.select("day", "_features", hours).select(
        (days_since_epoch(F.col("day"), False) + F.col("_h") / 24.0).alias("_t"), "_features"
    )


# --- prediction ---------------------------------------------------------------------------------

def _seasonal(t_days: Column, period: float, order: Column, offset: Column) -> Column:
    """Sum over harmonics i = 1..order of betas[offset+2i-1]*cos + betas[offset+2i]*sin (1-based)."""
    def term(acc, i):
        angle = F.lit(2.0 * math.pi) * i * t_days / F.lit(period)
        cos_b = F.element_at(F.col("betas"), (offset + 2 * i - 1).cast("int"))
        sin_b = F.element_at(F.col("betas"), (offset + 2 * i).cast("int"))
        return acc + cos_b * F.cos(angle) + sin_b * F.sin(angle)

    total = F.aggregate(F.sequence(F.lit(1), F.greatest(order, F.lit(1))), F.lit(0.0), term)
    return F.when(order > 0, total).otherwise(F.lit(0.0))


def predict(
    models: DataFrame,
    frame: DataFrame,
    keys: Sequence[str],
    time_col: str = "ds",
    hourly: bool = False,
    special_days: DataFrame | None = None,
    band_z: float = Z_80,
) -> DataFrame:
    """Evaluate fitted models at the frame's times.

    Returns (*keys, time_col, trend, daily, weekly, yearly, holidays, yhat,
    yhat_lower, yhat_upper) in the series' original units; yhat is the sum of
    the components.  Series whose model is not 'ok' give no rows.
    """
    out_keys = list(keys)
    keys = series_keys(keys)
    ok = with_series_key(models, out_keys).where(F.col("status") == "ok")
    rows = with_series_key(frame, out_keys).withColumn("_t", days_since_epoch(F.col(time_col), hourly))
    if special_days is not None:
        rows = rows.join(holiday_features(special_days, hourly), "_t", "left")
    else:
        rows = rows.withColumn("_features", F.lit(None).cast("array<string>"))
    joined = _null_safe_join(rows, ok, keys)
    t = (F.col("_t") - F.col("t_start")) / F.col("t_span")
    bends = F.zip_with("deltas", "changepoints_t", lambda d, s: d * F.greatest(t - s, F.lit(0.0)))
    trend = F.col("k") * t + F.col("m") + F.aggregate(bends, F.lit(0.0), lambda a, b: a + b)
    yo, wo, do = F.col("yearly_order"), F.col("weekly_order"), F.col("daily_order")
    yearly = _seasonal(F.col("_t"), YEARLY[1], yo, F.lit(0))
    weekly = _seasonal(F.col("_t"), WEEKLY[1], wo, 2 * yo)
    daily = _seasonal(F.col("_t"), DAILY[1], do, 2 * (yo + wo))
    coefs = F.map_from_arrays(F.col("holiday_names"), F.col("holiday_coefs"))
    hol = F.aggregate(
        F.coalesce(F.col("_features"), F.array().cast("array<string>")),
        F.lit(0.0),
        lambda acc, f: acc + F.coalesce(F.try_element_at(coefs, f), F.lit(0.0)),
    )
    scale = F.col("y_scale")
    lam = F.when(F.size("deltas") > 0, F.aggregate("deltas", F.lit(0.0), lambda a, d: a + F.abs(d)) / F.size("deltas")).otherwise(0.0)
    h = F.greatest(t - 1.0, F.lit(0.0))
    spread = F.lit(band_z) * scale * F.sqrt(F.pow("sigma", 2) + 2.0 * F.col("n_changepoints") * F.pow(lam, 2) * F.pow(h, 3) / 3.0)
    out = joined.select(
        *keys,
        time_col,
        (scale * trend).alias("trend"),
        (scale * daily).alias("daily"),
        (scale * weekly).alias("weekly"),
        (scale * yearly).alias("yearly"),
        (scale * hol).alias("holidays"),
        spread.alias("_spread"),
    )
    yhat = F.col("trend") + F.col("daily") + F.col("weekly") + F.col("yearly") + F.col("holidays")
    return out.withColumn("yhat", yhat).select(
        *out_keys,
        time_col,
        "trend",
        "daily",
        "weekly",
        "yearly",
        "holidays",
        "yhat",
        (F.col("yhat") - F.col("_spread")).alias("yhat_lower"),
        (F.col("yhat") + F.col("_spread")).alias("yhat_upper"),
    )


def forecast(
    series: DataFrame,
    keys: Sequence[str],
    periods: int,
    time_col: str = "ds",
    hourly: bool = False,
    special_days: DataFrame | None = None,
    changepoint_prior_scale: float = DEFAULT_CHANGEPOINT_PRIOR_SCALE,
    models: DataFrame | None = None,
) -> DataFrame:
    """Fit every series and predict its history plus `periods` steps ahead."""
    if models is None:
        models = fit_models(series, keys, time_col, hourly, changepoint_prior_scale, special_days)
    frame = future_frame(series, keys, periods, time_col, hourly)
    return predict(models, frame, keys, time_col, hourly, special_days)
