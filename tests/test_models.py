"""Recovery tests for the per-series forecasting kernels and their grouped job."""

import datetime as dt

import numpy as np

from barflow.operators import forecasting as fc
from barflow.operators import model_fits
from barflow.operators.kernels import models as m


def business_days(n, start="2020-01-06"):
    d = np.arange(np.datetime64(start), np.datetime64(start) + 3 * n)
    return d[np.is_busday(d)][:n]


def test_arima_recovers_ar_coefficient_and_differencing():
    rng = np.random.default_rng(0)
    x = np.zeros(1000)
    for i in range(1, 1000):
        x[i] = 0.7 * x[i - 1] + rng.normal()
    fit = m.fit_arima(20 + x, business_days(1000))
    assert abs(fit.params["ar"][0] - 0.7) < 0.06 and fit.params["d"] == [0.0]
    # KPSS at 5% wrongly rejects a stationary difference about one time in
    # twenty, so judge the choice over several walks.
    picks = [m.fit_arima(20 + np.cumsum(np.random.default_rng(s).normal(size=1000)), business_days(1000)).params["d"]
             for s in range(10)]
    assert sum(p == [1.0] for p in picks) >= 8


def test_ets_beats_last_value_on_damped_trend():
    n = 300
    t = np.arange(n)
    y = 50 + 10 * (1 - 0.98 ** t) + np.tile([0.3, -0.1, 0.0, -0.3, 0.1], n // 5) + \
        np.random.default_rng(2).normal(0, 0.05, n)
    dates = business_days(n)
    fit = m.fit_ets(y[:250], dates[:250])
    pred = fit.predict(dates[250:], np.arange(1, 51))
    assert np.mean(np.abs(pred - y[250:])) < np.mean(np.abs(y[249] - y[250:]))


def test_trend_season_follows_a_slope_change():
    dates = business_days(300)
    x = np.arange(300, dtype=float)
    y = 20 + np.where(x < 150, 0.02 * x, 3 + 0.08 * (x - 150))
    fit = m.fit_trend_season(y, dates)
    slope = fit.params["final_slope_per_day"][0]
    assert 0.04 < slope < 0.09


def test_boosting_lowers_training_loss():
    rng = np.random.default_rng(4)
    dates = business_days(300)
    months = (dates.astype("datetime64[M]").astype(int) % 12 + 1)
    y = 20 + np.cumsum(rng.normal(0, 0.1, 300)) + np.where(np.isin(months, (3, 7)), 1.0, 0.0)
    fit = m.fit_arima_boost(y, dates)
    before, after = fit.params["train_sse"]
    assert after < before


def test_grouped_models_give_rows_for_every_series_and_fail_softly(spark):
    rows = []
    dates = business_days(120)
    rng = np.random.default_rng(5)
    y = 30 + np.cumsum(rng.normal(0, 0.2, 120))
    for i, d in enumerate(dates):
        rows.append((1, dt.date.fromisoformat(str(d)), float(y[i])))
    rows += [(2, dt.date(2021, 1, 4), 5.0), (2, dt.date(2021, 1, 5), 5.0)]
    df = spark.createDataFrame(rows, "contract_id long, date date, close double")
    split = fc.time_split(df, start="2019-01-01", end="2023-01-01")
    recs = model_fits.fit_models(split, horizon=10)
    models = model_fits.model_rows(recs).collect()
    assert len(models) == 6
    assert {r["status"] for r in models if r["contract_id"] == 2} == {"failed"}
    assert {r["status"] for r in models if r["contract_id"] == 1} == {"ok"}
    calib = model_fits.calibration_rows(recs).where("contract_id = 1")
    assert calib.count() == 3 * 12
    assert model_fits.forecast_rows(recs).where("contract_id = 1").count() == 3 * 10


def test_arima_finds_a_moving_average_term():
    rng = np.random.default_rng(3)
    e = rng.normal(size=601)
    fit = m.fit_arima(10 + e[1:] + 0.6 * e[:-1], business_days(600))
    assert fit.desc.startswith("ARIMA(0,0,1)") and abs(fit.params["ma"][0] - 0.6) < 0.08


def test_tasks_do_not_grow_with_the_number_of_series(spark):
    from barflow.session import spread_groups

    series = spark.range(2000).withColumnRenamed("id", "contract_id")
    assert spread_groups(series, ["contract_id"], 10).rdd.getNumPartitions() == 200
