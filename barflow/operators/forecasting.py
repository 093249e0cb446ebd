"""Forecast workflow over many series: split, fit, calibrate, score, refit, project.

Splits, future dates, predictions, bands and accuracy are native Spark
(windows, joins and aggregations keyed on the series).  The lasso is fitted
from per-series sufficient statistics: Spark aggregates covariances of the
regressors (combined map-side, so a long series never sits whole in one
task) and only the small covariance matrix of each series reaches Python.
"""

from __future__ import annotations

import statistics

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.contrasts import calendar_design
from barflow.session import ship_package

LASSO_MODEL_ID = 4

# Models of the forecast workflow, in table order.
MODELS = {1: "arima_boost", 2: "ets", 3: "trend_season", 4: "calendar_lasso"}


def time_split(bars: DataFrame, key: str = "contract_id", time: str = "date", value: str = "close",
               start: str = "2021-01-15", end: str = "2022-03-01", prop: float = 0.9) -> DataFrame:
    """Cut each series to ``start < time < end`` and mark the first
    ``floor(n*prop)`` rows 'train', the rest 'test' (product in double)."""
    if not 0.8 <= prop <= 0.9:
        raise ValueError("prop must lie between 0.8 and 0.9")
    t = F.col(time)
    rows = bars.where((t > F.lit(start).cast("date")) & (t < F.lit(end).cast("date"))).select(key, time, value)
    ordered = Window.partitionBy(key).orderBy(time)
    whole = Window.partitionBy(key)
    numbered = rows.select("*", F.row_number().over(ordered).alias("row_num"),
                           F.count(F.lit(1)).over(whole).alias("_n"))
    n_train = F.floor(F.col("_n").cast("double") * F.lit(float(prop)))
    return numbered.select(key, time, value, F.col("row_num").cast("int").alias("row_num"),
                           F.when(F.col("row_num") <= n_train, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def future_frame(rows: DataFrame, key: str = "contract_id", time: str = "date", horizon: int = 30,
                 skip_weekends: bool = False) -> DataFrame:
    """The ``horizon`` calendar days after each series' last date, numbered by step.

    With ``skip_weekends`` only Monday-to-Friday dates are kept.
    """
    last = rows.groupBy(key).agg(F.max(time).alias("_last"))
    out = last.select(key, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "_last")
    out = out.select(key, F.date_add("_last", F.col("step")).alias(time), F.col("step").cast("int").alias("step"))
    if skip_weekends:
        out = out.where(F.dayofweek(time).between(2, 6))
    return out


N_REGRESSORS = 18


def with_design(df: DataFrame, time: str = "date") -> DataFrame:
    trend, wday, month = calendar_design(F.col(time))
    return df.withColumn("_x", F.concat(F.array(trend), wday, month))


def lasso_cells(rows: DataFrame, key: str = "contract_id", time: str = "date", value: str = "close") -> DataFrame:
    """Per-series sufficient statistics of the calendar lasso, by calendar cell.

    Weekday and month contrasts are constant within a (weekday, month)
    cell, so each series reduces to at most 84 cells holding the row count
    and the means and population (co)variances of the day trend and the
    response.  Spark combines these map-side; a long series never reaches
    one task whole.
    """
    d = F.col(time)
    t = F.unix_date(d).cast("double")
    src = rows.select(key, F.dayofweek(d).alias("weekday"), F.month(d).alias("month"), t.alias("_t"),
                      F.col(value).cast("double").alias("_y"))
    return src.groupBy(key, "weekday", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_t").alias("mean_t"), F.avg("_y").alias("mean_y"),
        F.var_pop("_t").alias("var_t"), F.covar_pop("_t", "_y").alias("cov_ty"), F.var_pop("_y").alias("var_y"))


def moments_from_cells(cells: pd.DataFrame):
    """Combine cell statistics into means and population covariances of the
    18 regressors and their covariances with the response."""
    from barflow.functions.contrasts import poly_contrasts

    wd = np.asarray(poly_contrasts(7))
    mo = np.asarray(poly_contrasts(12))
    cnt = cells["n"].to_numpy(dtype="float64")
    n = cnt.sum()
    w = cnt / n
    mt = cells["mean_t"].to_numpy(dtype="float64")
    my = cells["mean_y"].to_numpy(dtype="float64")
    vt = cells["var_t"].to_numpy(dtype="float64")
    cty = cells["cov_ty"].to_numpy(dtype="float64")
    vy = cells["var_y"].to_numpy(dtype="float64")
    z = np.hstack([wd[cells["weekday"].to_numpy() - 1], mo[cells["month"].to_numpy() - 1]])
    grand_t, grand_y = w @ mt, w @ my
    zbar = w @ z
    dt, dy, dz = mt - grand_t, my - grand_y, z - zbar
    means = np.concatenate([[grand_t], zbar])
    p = 1 + z.shape[1]
    cov = np.zeros((p, p))
    cov[0, 0] = w @ (vt + dt * dt)
    cov[0, 1:] = cov[1:, 0] = (w * dt) @ dz
    cov[1:, 1:] = (dz * w[:, None]).T @ dz
    cov_xy = np.concatenate([[w @ (cty + dt * dy)], (w * dy) @ dz])
    var_y = float(w @ (vy + dy * dy))
    return int(n), float(grand_y), means, cov, cov_xy, var_y


LASSO_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("status", T.StringType()),
])


def fit_lasso(rows: DataFrame, key: str = "contract_id", time: str = "date", value: str = "close",
              penalty: float = 0.01, min_rows: int = 2) -> DataFrame:
    """Fit the calendar lasso of ``value`` per series; one coefficient row per series.

    Minimises ``RSS/(2n) + penalty*sum(|beta|)`` over regressors standardised
    by their population deviation, with a free intercept.  ``coef`` holds the
    raw-scale slopes in regressor order (trend, weekday, month contrasts).
    Series with fewer than ``min_rows`` rows, and fits that don't converge, get
    status 'failed'.
    """
    cells = lasso_cells(rows, key, time, value)
    key_field = cells.schema[key]
    schema = T.StructType([key_field] + list(LASSO_SCHEMA.fields))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        from barflow.operators.forecasting import moments_from_cells
        from barflow.operators.kernels.lasso import lasso_from_moments

        n, mean_y, means, cov, cov_xy, var_y = moments_from_cells(pdf)
        k = pdf[key].iloc[0]
        if n < min_rows:
            return pd.DataFrame([(k, n, None, None, None, "failed")], columns=[f.name for f in schema.fields])
        b0, slopes, beta, converged = lasso_from_moments(n, mean_y, means, cov, cov_xy, penalty, var_y=var_y)
        return pd.DataFrame([(k, n, float(b0), [float(v) for v in slopes], [float(v) for v in beta],
                              "ok" if converged else "failed")],
                            columns=[f.name for f in schema.fields])

    ship_package(rows.sparkSession)
    return cells.groupBy(key).applyInPandas(solve, schema)


def predict_lasso(rows: DataFrame, coefs: DataFrame, key: str | list[str] = "contract_id", time: str = "date",
                  name: str = "prediction", keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the fitted lasso's value at each row's date, and the columns ``keep`` of its fit."""
    x = with_design(rows, time)
    keys = [key] if isinstance(key, str) else key
    joined = x.join(coefs.where(F.col("status") == "ok").select(*keys, "intercept", "coef", *keep), keys)
    dot = F.aggregate(F.zip_with("coef", "_x", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return joined.select(*rows.columns, *keep, (F.col("intercept") + dot).alias(name))


def calibrate(split_rows: DataFrame, coefs: DataFrame, model_id: int, key: str = "contract_id",
              time: str = "date", value: str = "close") -> DataFrame:
    """Predict the test rows with a model fitted on the training rows."""
    test = split_rows.where(F.col("split") == "test").select(key, time, value)
    pred = predict_lasso(test, coefs, key, time)
    return pred.select(key, F.lit(model_id).alias("model_id"), time, F.col(value).alias("actual"), "prediction",
                       (F.col(value) - F.col("prediction")).alias("residual"))


def residuals(calibration: DataFrame, key: str = "contract_id", time: str = "date") -> DataFrame:
    """Actual minus prediction per series, model and date."""
    return calibration.select(key, "model_id", time, (F.col("actual") - F.col("prediction")).alias("residual"))


def normal_quantile(level: float) -> float:
    """Two-sided normal quantile for a central ``level`` interval."""
    return statistics.NormalDist().inv_cdf(0.5 + level / 2.0)


def prediction_bands(calibration: DataFrame, level: float = 0.95, key: str = "contract_id") -> DataFrame:
    """Constant-width band half-width per series and model from test residuals.

    ``s = sqrt(2*sum(e^2)/(2m-1))`` is the sample deviation of the residuals
    mirrored about zero; the half-width is ``z*s``.
    """
    z = normal_quantile(level)
    agg = calibration.where(F.col("residual").isNotNull()).groupBy(key, "model_id").agg(
        F.count("residual").alias("m"), F.sum(F.col("residual") * F.col("residual")).alias("_sse"))
    s = F.sqrt(2 * F.col("_sse") / (2 * F.col("m") - 1))
    return agg.where(F.col("m") >= 1).select(key, "model_id", "m", s.alias("s"), (F.lit(z) * s).alias("half_width"))


def accuracy(calibration: DataFrame, key: str = "contract_id", time: str = "date") -> DataFrame:
    """MAE, MAPE, MASE, sMAPE, RMSE and R-squared per series and model.

    MASE is scaled by the mean absolute change between consecutive test
    actuals.  A metric that is undefined for the data is null.
    """
    w = Window.partitionBy(key, "model_id").orderBy(time)
    y, p = F.col("actual"), F.col("prediction")
    e = y - p
    rows = calibration.select(key, "model_id", y.alias("y"), p.alias("p"), e.alias("e"),
                              F.abs(y - F.lag(y).over(w)).alias("_dy"))
    y, p, e = F.col("y"), F.col("p"), F.col("e")
    denom = (F.abs(y) + F.abs(p)) / 2
    agg = rows.groupBy(key, "model_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.abs(e / F.when(y != 0, y))).alias("_ape"),
        F.sum(F.when(y == 0, 1).otherwise(0)).alias("_zero_y"),
        F.avg(F.abs(e) / F.when(denom != 0, denom)).alias("_sape"),
        F.sum(F.when(denom == 0, 1).otherwise(0)).alias("_zero_d"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.covar_pop(y, p).alias("_cov"), F.var_pop(y).alias("_vy"), F.var_pop(p).alias("_vp"),
        F.avg("_dy").alias("_scale"),
    )
    n = F.col("n_test")
    rsq = F.when((n >= 2) & (F.col("_vy") > 0) & (F.col("_vp") > 0),
                 F.col("_cov") * F.col("_cov") / (F.col("_vy") * F.col("_vp")))
    mase = F.when((n >= 2) & (F.col("_scale") != 0), F.col("mae") / F.col("_scale"))
    return agg.select(key, "model_id", "n_test", "mae",
                      F.when(F.col("_zero_y") == 0, 100 * F.col("_ape")).alias("mape"),
                      mase.alias("mase"),
                      F.when(F.col("_zero_d") == 0, 100 * F.col("_sape")).alias("smape"),
                      "rmse", rsq.alias("rsq"))


def rank_by_mae(acc: DataFrame, key: str = "contract_id") -> DataFrame:
    """Add ``mae_rank`` (1 is best) among each series' models."""
    w = Window.partitionBy(key).orderBy(F.col("mae").asc_nulls_last(), "model_id")
    return acc.withColumn("mae_rank", F.rank().over(w))


def actual_rows(split_rows: DataFrame, key: str = "contract_id", time: str = "date", value: str = "close") -> DataFrame:
    """History rows of a forecast stack: kind 'actual', no model and no band."""
    null = F.lit(None).cast("double")
    return split_rows.select(key, F.lit("actual").alias("kind"), F.lit(None).cast("int").alias("model_id"), time,
                             F.col(value).alias("value"), null.alias("conf_lo"), null.alias("conf_hi"))


def banded(pred: DataFrame, bands: DataFrame, kind: str, key: str = "contract_id", time: str = "date",
           value: str = "prediction") -> DataFrame:
    """Predictions with constant-width bands, as stack rows of ``kind``."""
    j = pred.join(bands.select(key, "model_id", "half_width"), [key, "model_id"], "left")
    return j.select(key, F.lit(kind).alias("kind"), F.col("model_id").cast("int").alias("model_id"), time,
                    F.col(value).alias("value"), (F.col(value) - F.col("half_width")).alias("conf_lo"),
                    (F.col(value) + F.col("half_width")).alias("conf_hi"))


def write_forecast(stack: DataFrame, path: str) -> None:
    """Write a forecast stack, replacing ``path`` as a whole."""
    stack.write.mode("overwrite").parquet(path)
