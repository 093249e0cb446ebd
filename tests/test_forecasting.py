"""Forecast workflow: split arithmetic, metrics, bands and the lasso optimum."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.functions.contrasts import poly_contrasts
from barflow.operators import forecasting as fc


def calib(spark, actual, pred):
    rows = [(1, 4, dt.date(2021, 1, 1 + i), float(a), float(p), float(a - p)) for i, (a, p) in
            enumerate(zip(actual, pred))]
    return spark.createDataFrame(rows, "contract_id long, model_id int, date date, actual double, "
                                       "prediction double, residual double")


def test_accuracy_worked_example(spark):
    r = fc.accuracy(calib(spark, [10, 12, 11, 14], [11, 11, 12, 12])).collect()[0]
    assert r["mae"] == pytest.approx(1.25)
    assert r["mape"] == pytest.approx(10.427489, abs=1e-6)
    assert r["mase"] == pytest.approx(0.625)
    assert r["smape"] == pytest.approx(10.574932, abs=1e-6)
    assert r["rmse"] == pytest.approx(1.322876, abs=1e-6)
    assert r["rsq"] == pytest.approx(0.257143, abs=1e-6)


def test_constant_series_metrics_are_null(spark):
    r = fc.accuracy(calib(spark, [5, 5, 5], [5, 5, 5])).collect()[0]
    assert r["mae"] == 0 and r["rsq"] is None and r["mase"] is None


def test_band_half_width(spark):
    r = fc.prediction_bands(calib(spark, [10, 12, 11, 14], [11, 11, 12, 12])).collect()[0]
    assert r["m"] == 4 and r["half_width"] == pytest.approx(2.771808, abs=1e-6)


def test_split_uses_double_product(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(150)],
                               "contract_id long, date date, close double")
    out = fc.time_split(df, start="2019-12-31", end="2021-01-01", prop=0.82)
    assert out.where("split = 'train'").count() == 122


def test_contrasts_are_orthonormal():
    for k in (7, 12):
        c = np.asarray(poly_contrasts(k))
        assert np.allclose(c.T @ c, np.eye(k - 1))
        assert np.allclose(c.sum(axis=0), 0)
        assert all(c[-1, j] > 0 for j in range(k - 1) if j % 2 == 0)


def test_lasso_meets_optimality_conditions(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2021, 1, 4) + dt.timedelta(days=i) for i in range(400)]
    days = [d for d in days if d.weekday() < 5]
    y = [20 + 0.01 * i + (1.5 if d.month in (3, 7) else 0) + rng.normal(0, 0.3) for i, d in enumerate(days)]
    df = spark.createDataFrame([(1, d, float(v)) for d, v in zip(days, y)], "contract_id long, date date, close double")
    coefs = fc.fit_lasso(df, penalty=0.01)
    fitted = fc.predict_lasso(fc.with_design(df), coefs, name="fitted").toPandas()
    x = np.vstack(fitted["_x"].to_numpy())
    resid = fitted["close"].to_numpy() - fitted["fitted"].to_numpy()
    sd = x.std(axis=0)
    keep = sd > 0
    z = (x[:, keep] - x[:, keep].mean(axis=0)) / sd[keep]
    grad = z.T @ resid / len(resid)
    beta = np.asarray(coefs.collect()[0]["beta"])[keep]
    assert np.all(np.abs(grad) <= 0.01 + 1e-7)
    assert np.allclose(grad[beta != 0], 0.01 * np.sign(beta[beta != 0]), atol=1e-7)
    assert abs(resid.mean()) < 1e-9


def test_lasso_with_too_few_rows_fails_softly(spark):
    df = spark.createDataFrame([(1, dt.date(2021, 1, 4), 1.0)], "contract_id long, date date, close double")
    assert fc.fit_lasso(df).collect()[0]["status"] == "failed"


def test_future_frame_includes_weekends(spark):
    df = spark.createDataFrame([(1, dt.date(2021, 1, 8), 1.0)], "contract_id long, date date, close double")
    out = fc.future_frame(df, horizon=30).orderBy("step").collect()
    assert len(out) == 30 and out[0]["date"] == dt.date(2021, 1, 9) and out[-1]["step"] == 30
    weekdays = fc.future_frame(df, horizon=30, skip_weekends=True).count()
    assert weekdays < 30
