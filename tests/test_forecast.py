"""Forecasts: brute-force changepoints and dates, planted-model recovery, and the laws of the outputs."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from blotter.operators import forecast as fc
from blotter.operators.series import daily_counts
from blotter.plans import forecasts as jobs
from blotter.sources.tables import read_table
from tests.oracle import duck


def _halves_to_even(num: int, den: int) -> int:
    q, r = divmod(num, den)
    if 2 * r > den or (2 * r == den and q % 2 == 1):
        q += 1
    return q


def test_changepoints_match_brute_force(spark, sf001):
    got = jobs.trend_changepoints(spark, sf001).toPandas()
    series = jobs.category_series(spark, sf001).toPandas()
    want = []
    for desc, g in series.groupby("description", dropna=False):
        days = sorted(g["ds"])
        n = len(days)
        h = (4 * n) // 5
        s = max(0, min(25, h - 1))
        for j in range(1, s + 1):
            want.append((desc, j, days[_halves_to_even(j * (h - 1), s)]))
    got_rows = sorted((("" if pd.isna(d) else "v" + d), int(j), ds) for d, j, ds in got.itertuples(index=False))
    want_rows = sorted((("" if pd.isna(d) else "v" + d), j, ds) for d, j, ds in want)
    assert got_rows == want_rows


def test_future_dates_add_365_days_per_series(spark, sf001):
    frame = jobs.forecast_future_dates(spark, sf001)
    sizes = jobs.category_series(spark, sf001).groupBy("description").count()
    per = frame.groupBy("description").count().withColumnRenamed("count", "rows")
    joined = sizes.join(per, sizes["description"].eqNullSafe(per["description"]))
    assert joined.where(F.col("rows") != F.col("count") + 365).count() == 0
    assert joined.count() == sizes.count()


def _planted(keys: int = 3, start=dt.date(2011, 1, 1), days=2192, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    truth = {}
    for key in range(keys):
        t_days = np.array([(start - dt.date(1970, 1, 1)).days + i for i in range(days)], dtype=float)
        t = (t_days - t_days[0]) / (t_days[-1] - t_days[0])
        bend = 0.5
        trend = 20 + 5 * t + 15 * np.maximum(t - bend, 0) + key
        weekly = 3 * np.sin(2 * math.pi * t_days / 7.0)
        yearly = 4 * np.cos(2 * math.pi * t_days / 365.25)
        y = trend + weekly + yearly
        truth[key] = (t_days, y)
        noise = rng.normal(0, 0.5, size=days)
        for i in range(days):
            if i % 11 == 5:
                continue  # leave gaps in the history
            rows.append((f"k{key}", start + dt.timedelta(days=i), float(y[i] + noise[i])))
    return rows, truth


def test_planted_models_are_recovered_for_many_keys(spark):
    rows, truth = _planted()
    series = spark.createDataFrame(rows, "key string, ds date, y double")
    models = fc.fit_models(series, ["key"])
    frame = fc.future_frame(series, ["key"], 60)
    out = fc.predict(models, frame, ["key"]).toPandas()
    for key, (t_days, y) in truth.items():
        got = out[out.key == f"k{key}"].sort_values("ds")
        hist = got[got.ds <= dt.date(2016, 12, 31)]
        # in-sample error well below the noise level plus the missing days
        err = np.abs(hist.yhat.to_numpy() - y[[(d - dt.date(2011, 1, 1)).days for d in hist.ds]])
        assert err.mean() < 0.5
        assert len(got) == len(hist) + 60


def test_constant_single_and_short_series(spark):
    rows = [("const", dt.date(2014, 1, 1) + dt.timedelta(days=i), 3.0) for i in range(40)]
    rows += [("one", dt.date(2014, 1, 1), 5.0)]
    rows += [("twenty", dt.date(2015, 1, 1) + dt.timedelta(days=i), float(i % 3)) for i in range(20)]
    rows += [(None, dt.date(2015, 1, 1) + dt.timedelta(days=i), 1.0 + i) for i in range(5)]
    series = spark.createDataFrame(rows, "key string, ds date, y double")
    models = {r.key: r for r in fc.fit_models(series, ["key"]).collect()}
    assert models["one"].status == "too_short" and models["one"].n_obs == 1
    assert models["const"].status == "ok" and models["const"].sigma > 0
    assert models["twenty"].n_changepoints == 15 and len(models["twenty"].deltas) == 15
    assert models["twenty"].weekly_order == 3 and models["twenty"].yearly_order == 0
    assert models[None].status == "ok"
    out = fc.predict(fc.fit_models(series, ["key"]), fc.future_frame(series, ["key"], 10), ["key"]).toPandas()
    const = out[out.key == "const"]
    assert np.allclose(const.yhat, 3.0)
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()
    assert "one" not in set(out.key.dropna())


def _check_daily_laws(out: pd.DataFrame, hist: pd.DataFrame, parts):
    out = out.sort_values("ds").reset_index(drop=True)
    assert np.allclose(out[parts].sum(axis=1), out.yhat, atol=1e-9)
    assert (out.yhat_lower <= out.yhat + 1e-12).all() and (out.yhat <= out.yhat_upper + 1e-12).all()
    days = pd.to_datetime(out.ds)
    weekly = dict(zip(days, out.weekly))
    for d, w in list(weekly.items())[:200]:
        later = d + pd.Timedelta(days=7)
        if later in weekly:
            assert abs(weekly[later] - w) < 1e-6
    last = pd.to_datetime(hist.ds).max()
    future = out[days > last]
    steps = np.diff(future.trend.to_numpy())
    assert len(future) == 365 and np.allclose(steps, steps[0], atol=1e-7)
    joined = hist.merge(out, on="ds")
    mae = np.abs(joined.y - joined.yhat).mean()
    base = np.abs(joined.y - joined.y.mean()).mean()
    return mae, base


def test_incident_daily_forecast_laws(spark, sf001):
    out = jobs.incident_daily_forecast(spark, sf001).toPandas()
    hist = daily_counts(read_table(spark, sf001, "incident_store")).toPandas()
    assert len(out) == len(hist) + 365
    mae, base = _check_daily_laws(out, hist, ["trend", "weekly", "yearly"])
    assert mae < base


def test_special_day_forecast_laws(spark, sf001):
    out = jobs.forecast_with_special_days(spark, sf001).toPandas()
    plain = jobs.incident_daily_forecast(spark, sf001).toPandas()
    hist = daily_counts(read_table(spark, sf001, "incident_store")).toPandas()
    mae, _ = _check_daily_laws(out, hist, ["trend", "weekly", "yearly", "holidays"])
    plain_mae, _ = _check_daily_laws(plain, hist, ["trend", "weekly", "yearly"])
    assert mae <= plain_mae * 1.01
    special = read_table(spark, sf001, "special_days").toPandas()
    covered = set()
    for r in special.itertuples():
        for o in range(int(r.lower_window), int(r.upper_window) + 1):
            covered.add(pd.Timestamp(r.ds) + pd.Timedelta(days=o))
    uncovered = out[~pd.to_datetime(out.ds).isin(covered)]
    assert (uncovered.holidays == 0).all()


def test_district_category_forecasts_laws(spark, sf001):
    out = jobs.district_category_forecasts(spark, sf001).toPandas()
    models = spark.table("district_category_models").toPandas()
    series = daily_counts(read_table(spark, sf001, "incident_store"), keys=["district", "description"]).toPandas()
    assert set(models.status) <= {"ok", "too_short"}
    short = models[models.status == "too_short"]
    assert (short.n_obs < 2).all()
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()
    key = ["district", "description"]
    hist = series.merge(out, on=[*key, "ds"])
    for _, g in hist.groupby(key, dropna=False):
        mae = np.abs(g.y - g.yhat).mean()
        base = np.abs(g.y - g.y.mean()).mean()
        assert mae < base or (base == 0 and mae < 1e-6)


def test_every_fit_has_smaller_errors_than_the_mean(data_root):
    fits = 0
    for tables, keys in (("sf0.001", "district, description"), ("sf0.01", "district, description"), ("sf0.01", "description"), ("sf0.1", "description")):
        sql = f"SELECT ({keys}) AS k, ds, count(*) AS y FROM ({jobs.STORE_SERIES_DAYS_SQL}) WHERE ds IS NOT NULL GROUP BY ALL ORDER BY ds"
        days = duck(os.path.join(data_root, tables)).execute(sql).df()
        days["at"] = (pd.to_datetime(days.ds) - pd.Timestamp("1970-01-01")).dt.days.astype(float)
        for _, series in days.groupby(days.k.map(str)):
            t, y = series["at"].to_numpy(), series.y.to_numpy(dtype=float)
            if len(y) < 20 or (y == y[0]).all():
                continue
            fitted = fitted_values(fc.fit_series(t, y), t)
            assert np.mean((y - fitted) ** 2) < np.var(y)
            assert np.mean(np.abs(y - fitted)) < np.mean(np.abs(y - y.mean()))
            fits += 1
    assert fits > 50


def fitted_values(model, t_days):
    t = (t_days - model["t_start"]) / model["t_span"]
    value = model["m"] + model["k"] * t + np.maximum(t[:, None] - np.array(model["changepoints_t"]), 0) @ np.array(model["deltas"])
    betas = iter(model["betas"])
    for period, order in ((365.25, model["yearly_order"]), (7.0, model["weekly_order"])):
        for i in range(1, order + 1):
            angle = 2 * math.pi * i * t_days / period
            value = value + next(betas) * np.cos(angle) + next(betas) * np.sin(angle)
    return value * model["y_scale"]


def test_model_fit_shape_and_errors(spark, sf001):
    models = jobs.forecast_model_fit(spark, sf001).toPandas()
    predicted = jobs.forecast_predict(spark, sf001).toPandas().merge(
        daily_counts(read_table(spark, sf001, "incident_store"), keys=["description"]).toPandas(), on=["description", "ds"]
    )
    assert predicted.description.nunique(dropna=False) == (models.status == "ok").sum()
    for _, g in predicted.groupby("description", dropna=False):
        assert np.mean((g.y - g.yhat) ** 2) < np.var(g.y) or len(g) < 20 or g.y.nunique() == 1
    ok = models[models.status == "ok"]
    assert (ok.sigma > 0).all()
    assert all(len(d) == n for d, n in zip(ok.deltas, ok.n_changepoints))


def test_hourly_forecast_laws(spark, sf001):
    out = jobs.hourly_forecast(spark, sf001).toPandas().sort_values("ds_hour")
    assert np.allclose(out[["trend", "daily", "weekly", "yearly"]].sum(axis=1), out.yhat, atol=1e-9)
    by_time = dict(zip(pd.to_datetime(out.ds_hour), zip(out.daily, out.weekly)))
    checked = 0
    for ts, (d, w) in by_time.items():
        if ts + pd.Timedelta(hours=24) in by_time:
            assert abs(by_time[ts + pd.Timedelta(hours=24)][0] - d) < 1e-6
            checked += 1
        if ts + pd.Timedelta(hours=168) in by_time:
            assert abs(by_time[ts + pd.Timedelta(hours=168)][1] - w) < 1e-6
        if checked > 300:
            break
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()
    from blotter.operators.series import hourly_counts

    hist = hourly_counts(read_table(spark, sf001, "incident_store")).toPandas()
    joined = hist.merge(out, on="ds_hour")
    assert len(joined) == len(hist) and len(out) == len(hist) + 720
    assert np.abs(joined.y - joined.yhat).mean() < np.abs(joined.y - joined.y.mean()).mean()


def test_changepoint_and_future_date_sql(spark, sf001):
    from tests.oracle import assert_same

    assert_same(jobs.trend_changepoints(spark, sf001), duck(sf001), jobs.TREND_CHANGEPOINTS_SQL)
    assert_same(jobs.forecast_future_dates(spark, sf001), duck(sf001), jobs.FORECAST_FUTURE_DATES_SQL)


def test_holdout_errors_cover_series_with_test_days(spark, sf001):
    out = jobs.holdout_error_by_district_category(spark, sf001).toPandas()
    series = daily_counts(read_table(spark, sf001, "incident_store"), keys=["district", "description"]).toPandas()
    tested = series[series.ds >= dt.date(2016, 1, 1)].groupby(["district", "description"], dropna=False).size()
    assert len(out) == len(tested)
    assert (out.n_test > 0).all()
    fitted = out[out.mae.notna()]
    assert (fitted.rmse >= fitted.mae - 1e-12).all()
