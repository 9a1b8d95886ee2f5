"""Forecast jobs: daily and hourly incident series, per category, per district and category.

The aggregated series and the fitted model tables are written to the shared
scratch folder and read back: the incident table is scanned once per job
although the series feed the fit, the forecast dates and the scoring, the
per-series fit runs exactly once even when the forecast is evaluated several
times, and lost executors recompute from the written tables rather than
rescanning or refitting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import coherence
from blotter.operators import forecast as fc
from blotter.operators.select import incident_slice
from blotter.operators.series import daily_counts, hourly_counts
from blotter.plans.feed import CRIME_DAY_SQL
from blotter.sources.tables import read_table
from blotter.sources.workspace import new_work_path

HORIZON_DAYS = 365
HORIZON_HOURS = 720
MODEL_COLUMNS = ["status", "n_obs", "n_changepoints", "y_scale", "k", "m", "deltas", "betas", "sigma"]
# First day held out by the hold-out evaluation.
HOLDOUT_START = dt.date(2016, 1, 1)
# Last days fitted on in the rolling backtest: the ends of four quarters.
BACKTEST_CUTOFFS = (dt.date(2015, 12, 31), dt.date(2016, 3, 31), dt.date(2016, 6, 30), dt.date(2016, 9, 30))

# Reference SQL (DuckDB) over incident_store: the category series, changepoint dates and forecast dates.
STORE_SERIES_DAYS_SQL = f"SELECT district, description, {CRIME_DAY_SQL} AS ds FROM incident_store"
CATEGORY_SERIES_SQL = f"""
SELECT description, ds, count(*) AS y FROM ({STORE_SERIES_DAYS_SQL})
WHERE ds IS NOT NULL GROUP BY ALL
"""
TREND_CHANGEPOINTS_SQL = f"""
WITH r AS (SELECT description, ds, row_number() OVER (PARTITION BY description ORDER BY ds) - 1 AS rk,
                  count(*) OVER (PARTITION BY description) AS n
           FROM ({CATEGORY_SERIES_SQL})),
p AS (SELECT DISTINCT description, (4 * n) // 5 AS h, greatest(0, least(25, (4 * n) // 5 - 1)) AS s FROM r),
j AS (SELECT description, h, s, unnest(generate_series(1, s)) AS j FROM p WHERE s > 0),
q AS (SELECT description, j, (j * (h - 1)) // s AS q, (j * (h - 1)) % s AS rem, s FROM j),
t AS (SELECT description, j, q + CASE WHEN 2 * rem > s OR (2 * rem = s AND q % 2 = 1) THEN 1 ELSE 0 END AS rk FROM q)
SELECT t.description, t.j::INTEGER AS j, r.ds
FROM t JOIN r ON t.description IS NOT DISTINCT FROM r.description AND t.rk = r.rk
"""
FORECAST_FUTURE_DATES_SQL = f"""
WITH s AS ({CATEGORY_SERIES_SQL})
SELECT description, ds FROM s
UNION ALL
SELECT description, unnest(generate_series(max(ds) + INTERVAL 1 DAY, max(ds) + INTERVAL 365 DAY, INTERVAL 1 DAY))::DATE
FROM s GROUP BY description
"""


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "incident_store")


def category_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts per offence category: (description, ds, y)."""
    return daily_counts(_store(spark, base_dir), keys=["description"])


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder in the shared scratch space and read it back (cuts lineage)."""
    path = new_work_path(spark, label)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def fitted(spark: SparkSession, series: DataFrame, keys, label: str, **options) -> DataFrame:
    """Fit the models of `series` once and keep them as a written table."""
    return written(spark, fc.fit_models(series, keys, **options), label)


def trend_changepoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category series, the dates at which the forecast trend may change slope."""
    return fc.trend_changepoints(category_series(spark, base_dir), ["description"])


def forecast_future_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category series, the observed days plus the 365 days after the last one."""
    return fc.future_frame(category_series(spark, base_dir), ["description"], HORIZON_DAYS)


def forecast_model_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fitted trend-plus-seasonality model per category series (prior scale 0.80)."""
    models = fitted(spark, category_series(spark, base_dir), ["description"], "category-models")
    return models.select("description", *MODEL_COLUMNS)


def _category_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    series = written(spark, category_series(spark, base_dir), "category-series")
    models = fitted(spark, series, ["description"], "category-models")
    return fc.forecast(series, ["description"], HORIZON_DAYS, models=models)


def forecast_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend and predicted counts per category series, on history and the next 365 days."""
    return _category_forecast(spark, base_dir).select("description", "ds", "trend", "yhat")


def forecast_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted counts per category series with their 80% uncertainty band."""
    return _category_forecast(spark, base_dir).select("description", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category forecast split into trend, weekly and yearly parts."""
    return _category_forecast(spark, base_dir).select("description", "ds", "trend", "weekly", "yearly")


def holdout_error(spark: SparkSession, series: DataFrame, keys: list[str], holdout_start: dt.date, label: str) -> DataFrame:
    """Fit each series on days before `holdout_start` and score the forecast on the later days.

    Returns per series: training and test days, mean absolute and root mean
    squared error on the test days, and the mean absolute error of the
    training mean as a baseline.  Series with no test days give no row;
    series too short to fit give null errors.
    """
    series = written(spark, series, label + "-series")
    cut = F.lit(holdout_start)
    train = series.where(F.col("ds") < cut)
    test = series.where(F.col("ds") >= cut)
    models = fitted(spark, train, keys, label)
    predicted = fc.predict(models, test.select(*keys, "ds"), keys)
    pairs = _pair_on_series(test, predicted, keys)
    means = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_train"), F.avg("y").alias("_train_mean"))
    errors = fc._null_safe_join(pairs, means, keys, "left")
    return errors.groupBy(*keys).agg(
        F.first("n_train").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("yhat"), 2))).alias("rmse"),
        F.avg(F.abs(F.col("y") - F.col("_train_mean"))).alias("mae_train_mean"),
    )


def forecast_holdout_error(spark: SparkSession, base_dir: str, holdout_start: dt.date = HOLDOUT_START) -> DataFrame:
    """Fit each category series on days before 2016 and measure the forecast error on 2016 days."""
    return holdout_error(spark, category_series(spark, base_dir), ["description"], holdout_start, "holdout-models")


def holdout_error_by_district_category(spark: SparkSession, base_dir: str, holdout_start: dt.date = HOLDOUT_START) -> DataFrame:
    """Hold-out forecast error for every district and category series: which series are worth forecasting."""
    keys = ["district", "description"]
    series = daily_counts(_store(spark, base_dir), keys=keys)
    return holdout_error(spark, series, keys, holdout_start, "holdout-district-models")


def backtest(
    spark: SparkSession, series: DataFrame, key: str, cutoffs: Sequence[dt.date], horizons: Sequence[int], prior_scales: Sequence[float]
) -> DataFrame:
    """Forecast error of every series for each cut-off date, horizon in days and changepoint prior scale.

    Models are fitted on the days up to the cut-off, all in one distributed
    job.  `mae` is null where fewer than two days could be fitted or none
    scored; `chosen` marks the series' scale with the least average error.
    """
    series = written(spark, series, "backtest-series")
    cut = series.withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
    each_scale = F.explode(F.array(*(F.lit(float(s)) for s in prior_scales)))
    each_horizon = F.explode(F.array(*map(F.lit, horizons)))
    keys = [key, "cutoff", "prior_scale"]

    train = cut.where("ds <= cutoff").withColumn("prior_scale", each_scale)
    models = fitted(spark, train, keys, "backtest-models", changepoint_prior_scale="prior_scale")
    ahead = F.date_diff("ds", "cutoff")
    test = cut.where(ahead.between(1, max(horizons))).withColumn("prior_scale", each_scale)
    pairs = _pair_on_series(test, fc.predict(models, test.select(*keys, "ds"), keys), keys)
    errors = (
        pairs.withColumn("horizon", each_horizon)
        .where(ahead <= F.col("horizon"))
        .groupBy(*keys, "horizon")
        .agg(F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"))
    )
    days = cut.withColumn("horizon", each_horizon).groupBy(key, "cutoff", "horizon").agg(
        F.count_if(ahead <= 0).alias("n_train"), F.count_if(ahead.between(1, F.col("horizon"))).alias("n_scored")
    )
    scored = fc._null_safe_join(days.withColumn("prior_scale", each_scale), errors, [*keys, "horizon"], "left")
    average = F.avg("mae").over(Window.partitionBy(key, "prior_scale"))
    best = F.min(F.when(F.col("_average").isNotNull(), F.struct("_average", "prior_scale"))).over(Window.partitionBy(key))
    return scored.withColumn("_average", average).select(
        key, "cutoff", "horizon", "prior_scale", "n_train", "n_scored", "mae",
        F.coalesce(best["prior_scale"] == F.col("prior_scale"), F.lit(False)).alias("chosen"),
    )


def rolling_forecast_backtest(
    spark: SparkSession,
    base_dir: str,
    cutoffs: Sequence[dt.date] = BACKTEST_CUTOFFS,
    horizons: Sequence[int] = (7, 30, 90),
    prior_scales: Sequence[float] = (0.05, 0.2, 0.8, 3.2),
) -> DataFrame:
    """Forecast error of each category over rolling cut-off dates, to choose its changepoint prior scale."""
    return backtest(spark, category_series(spark, base_dir), "description", cutoffs, horizons, prior_scales)


def _pair_on_series(test: DataFrame, predicted: DataFrame, keys: list[str]) -> DataFrame:
    """Test rows with the prediction for the same series and day (null-safe on the series keys)."""
    p = predicted.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("ds").alias("_ds"), "yhat")
    cond = test["ds"] == p["_ds"]
    for k in keys:
        cond = cond & test[k].eqNullSafe(p[f"_k_{k}"])
    return test.join(p, cond, "left").drop("_ds", *[f"_k_{k}" for k in keys])


def incident_daily_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily incident counts forecast 365 days ahead with components and an 80% band."""
    sliced = incident_slice(_store(spark, base_dir), years=(), limit=None, category="ALL")
    series = written(spark, daily_counts(sliced), "daily-series")
    models = fitted(spark, series, [], "daily-model")
    out = fc.forecast(series, [], HORIZON_DAYS, models=models)
    return out.select("ds", "trend", "weekly", "yearly", "yhat", "yhat_lower", "yhat_upper")


def forecast_with_special_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily incident forecast with an effect for each special day and offset it covers."""
    series = written(spark, daily_counts(_store(spark, base_dir)), "special-day-series")
    special = read_table(spark, base_dir, "special_days")
    models = fitted(spark, series, [], "special-day-model", special_days=special)
    out = fc.forecast(series, [], HORIZON_DAYS, special_days=special, models=models)
    return out.select("ds", "trend", "weekly", "yearly", "holidays", "yhat", "yhat_lower", "yhat_upper")


def district_category_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every district-and-category series fitted and forecast 365 days ahead in one job.

    The model table (one row per series, status 'too_short' for series under
    two days) is written beside the forecast and registered as the temp view
    `district_category_models`.
    """
    keys = ["district", "description"]
    series = written(spark, daily_counts(_store(spark, base_dir), keys=keys), "district-category-series")
    models = fitted(spark, series, keys, "district-category-models")
    models.createOrReplaceTempView("district_category_models")
    out = fc.forecast(series, keys, HORIZON_DAYS, models=models)
    return out.select(*keys, "ds", "yhat", "yhat_lower", "yhat_upper")


def hourly_forecast(spark: SparkSession, base_dir: str, horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """Hourly incident counts forecast with daily, weekly and yearly cycles."""
    series = written(spark, hourly_counts(_store(spark, base_dir)), "hourly-series")
    models = fitted(spark, series, [], "hourly-model", time_col="ds_hour", hourly=True)
    out = fc.forecast(series, [], horizon_hours, time_col="ds_hour", hourly=True, models=models)
    return out.select("ds_hour", "trend", "daily", "weekly", "yearly", "yhat", "yhat_lower", "yhat_upper")


def coherent_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city, its districts, the categories and each district's categories forecast for 365 days so that all parts add up.

    `yhat_base` is each series' own forecast, `yhat` the nearest values that add
    up.  The errors of both on the last 365 known days, by models fitted on the days
    before, are written and registered as the temp view `coherent_forecast_errors`.
    """
    series = written(spark, coherence.series_of_all_levels(_store(spark, base_dir)), "levels-series")
    coherence_errors(spark, series).createOrReplaceTempView("coherent_forecast_errors")
    last = series.agg(F.max("ds")).first()[0]
    return _coherent(spark, series, last)


def _coherent(spark: SparkSession, series: DataFrame, last: dt.date | None) -> DataFrame:
    """Coherent forecasts for the 365 days after `last`, from the days up to it."""
    keys = coherence.KEYS
    models = fitted(spark, series.where(F.col("ds") <= F.lit(last)), keys, "levels-models")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS)))
    days = models.select(*keys, ahead.alias("_step")).select(*keys, F.date_add(F.lit(last).cast("date"), F.col("_step")).alias("ds"))
    return coherence.coherent(fc.predict(models, days, keys).withColumnRenamed("yhat", "yhat_base"))


def coherence_errors(spark: SparkSession, series: DataFrame) -> DataFrame:
    """Per level, root mean squared errors of the own and the coherent forecasts on the last 365 known days."""
    last = series.agg(F.date_sub(F.max("ds"), HORIZON_DAYS)).first()[0]
    tested = _coherent(spark, series, last).unionByName(series.where(F.col("ds") > F.lit(last)), allowMissingColumns=True)
    paired = tested.groupBy(*coherence.KEYS, "ds").agg(*(F.max(c).alias(c) for c in ("yhat_base", "yhat", "y"))).where("yhat IS NOT NULL AND y IS NOT NULL")
    errors = (F.sqrt(F.avg(F.pow(F.col("y") - F.col(c), 2))).alias(n) for c, n in (("yhat_base", "rmse_base"), ("yhat", "rmse")))
    return written(spark, paired.groupBy("level").agg(*errors), "levels-errors")
