"""Recovery tests for smoothing, decomposition, anomalies and periods on
purpose-built series where the truth is known."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators import decomposition, periods, regression, smoothing
from barflow.operators.kernels.loess import loess

SEASON = [0.5, -0.2, 0.1, -0.3, -0.1]


def weekdays(n, start=dt.date(2021, 1, 4)):
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def seasonal_series(spark, spikes=(), n=260, seed=1):
    rng = np.random.default_rng(seed)
    y = 10 + 0.02 * np.arange(n) + np.tile(SEASON, n // 5 + 1)[:n] + rng.normal(0, 0.05, n)
    for i in spikes:
        y[i] += 4.0
    rows = [(1, d, float(v)) for d, v in zip(weekdays(n), y)]
    return spark.createDataFrame(rows, "contract_id long, date date, close double")


def test_loess_reproduces_a_parabola():
    x = np.arange(1, 41, dtype=float)
    y = 3 - 0.5 * x + 0.25 * x * x
    assert np.allclose(loess(x, y, x, 0.75), y, atol=1e-9)


def test_loess_jobs_match_the_kernel(spark):
    df = seasonal_series(spark, n=60)
    rows = smoothing.loess_rows(df).orderBy("date").toPandas()
    y = rows["close"].to_numpy()
    assert np.allclose(rows["smooth"].to_numpy(), loess(np.arange(1, 61.0), y, np.arange(1, 61.0)), atol=1e-12)
    grid = smoothing.loess_grid(df.withColumn("volume", F.col("close")), value="volume").orderBy("k").toPandas()
    assert len(grid) == 80 and grid["x"].iloc[0] == float(min(r.toordinal() for r in weekdays(60))) - 719163


def test_periods_of_weekday_data(spark):
    r = periods.infer_periods(seasonal_series(spark)).collect()[0]
    assert r["frequency"] == 5.0 and r["median_gap_days"] == 1.0 and 60 <= r["trend"] <= 66


def test_stl_recovers_season_and_parts_sum(spark):
    df = seasonal_series(spark)
    out = decomposition.decompose(df, periods.infer_periods(df)).orderBy("date").toPandas()
    assert np.allclose(out["season"] + out["trend"] + out["remainder"], out["observed"], atol=1e-9)
    first = out["season"].to_numpy()[:5]
    assert np.allclose(first - first.mean(), np.array(SEASON) - np.mean(SEASON), atol=0.05)


def test_anomalies_flag_planted_spikes(spark):
    df = seasonal_series(spark, spikes=(40, 121, 200))
    stl_rows = decomposition.decompose(df, periods.infer_periods(df))
    flags = decomposition.anomalies(stl_rows).where("anomaly").orderBy("date").collect()
    days = weekdays(260)
    assert [r["date"] for r in flags] == [days[40], days[121], days[200]]


def test_anomaly_cap_and_fences(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 15, 40]
    df = spark.createDataFrame([(1, dt.date(2021, 1, 1 + i), float(v), 0.0, 0.0, float(v)) for i, v in
                                enumerate(values)],
                               "contract_id long, date date, observed double, season double, trend double, "
                               "remainder double")
    fences = decomposition.anomaly_fences(df).collect()[0]
    assert (fences["fence_lo"], fences["fence_hi"]) == (-9.0, 19.0)
    flagged = [r["remainder"] for r in decomposition.anomalies(df).where("anomaly").collect()]
    assert flagged == [40.0]
    capped = decomposition.anomalies(df, max_share=0.1).where("anomaly").count()
    assert capped == 0


def test_trend_regression_recovers_month_effects(spark):
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(3 * 365)]
    rows = [(1, d, float(np.exp(1 + 0.001 * i + (0.2 if d.month in (2, 9) else 0.0)))) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "contract_id long, date date, close double")
    out = regression.trend_with_month(df).toPandas()
    assert out["slope"].iloc[0] == pytest.approx(0.001, rel=1e-9)
    assert np.allclose(out["fitted"], out["log_close"], atol=1e-9)


def test_loess_width_from_a_window_column(spark):
    df = seasonal_series(spark, n=60).withColumn("w", F.lit(30.0))
    out = smoothing.loess_rows(df, window_rows="w").orderBy("date").toPandas()
    assert "w" not in out.columns
    y = out["close"].to_numpy()
    assert np.allclose(out["smooth"].to_numpy(), loess(np.arange(1, 61.0), y, np.arange(1, 61.0), 0.5), atol=1e-12)
