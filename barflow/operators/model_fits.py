"""Grouped fitting of the recursive and changepoint forecasting models.

One pandas pass per series fits each requested model on the training rows,
predicts the test rows from the end of training (calibration), refits on
all rows and projects the future dates.  A series in the forecast range has
one row per trading day of the range, so a group is bounded by the range.
A model that raises gets a 'failed' row; the job carries on.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.session import ship_package, spread_groups

# Forecasting models fitted per series, by model id.
GROUPED_MODELS = {1: "arima_boost", 2: "ets", 3: "trend_season"}
ARIMA_ONLY = {0: "arima"}
# Series whose models are fitted in one task, a few seconds each at most.
SERIES_PER_TASK = 50

RECORD_SCHEMA = [
    T.StructField("record", T.StringType()),
    T.StructField("model_id", T.IntegerType()),
    T.StructField("model_desc", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("train_end", T.DateType()),
    T.StructField("params", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
    T.StructField("date", T.DateType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
]


def _fitter(name):
    from barflow.operators.kernels import models as m

    return {"arima_boost": m.fit_arima_boost, "ets": m.fit_ets, "trend_season": m.fit_trend_season,
            "arima": m.fit_arima}[name]


def fit_models(split_rows: DataFrame, key: str = "contract_id", time: str = "date", value: str = "close",
               models: dict[int, str] = GROUPED_MODELS, horizon: int = 30, refit: bool = True) -> DataFrame:
    """Model, calibration and forecast records per series.

    ``record`` is 'model' (one per series and model, fitted on the training
    rows), 'calibration' (test-row predictions) or 'forecast' (predictions
    of the refit on all rows for the ``horizon`` calendar days after the
    last row).  ``split_rows`` is read twice and should be stored.
    """
    schema = T.StructType([split_rows.schema[key]] + RECORD_SCHEMA)
    names = [f.name for f in schema.fields]
    models = dict(models)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time, kind="mergesort").reset_index(drop=True)
        k = pdf[key].iloc[0]
        dates = pd.to_datetime(pdf[time]).to_numpy().astype("datetime64[D]")
        y = pdf[value].to_numpy(dtype="float64")
        train = (pdf["split"] == "train").to_numpy()
        test_idx = np.flatnonzero(~train)
        out = []
        n_train = int(train.sum())
        train_end = pdf[time][train].max() if n_train else None
        last = dates.max()
        future = last + np.arange(1, horizon + 1).astype("timedelta64[D]")
        for model_id, name in models.items():
            done = len(out)
            try:
                if n_train < 2:  # as for the lasso: one row tells nothing about changes
                    raise ValueError("too few training rows")
                fit = _fitter(name)(y[train], dates[train])
                params = {p: [float(v) for v in vals] for p, vals in fit.params.items()}
                out.append((k, "model", model_id, fit.desc, "ok", n_train, train_end, params, None, None, None))
                if len(test_idx):
                    pred = fit.predict(dates[test_idx], np.arange(1, len(test_idx) + 1))
                    for i, pv in zip(test_idx, pred):
                        out.append((k, "calibration", model_id, fit.desc, "ok", n_train, train_end, None,
                                    pdf[time].iloc[i], float(y[i]), float(pv)))
                if refit:
                    full = _fitter(name)(y, dates)
                    pred = full.predict(future, np.arange(1, horizon + 1))
                    for dte, pv in zip(future, pred):
                        out.append((k, "forecast", model_id, full.desc, "ok", len(y), pdf[time].max(), None,
                                    pd.Timestamp(dte).date(), None, float(pv)))
            except Exception as exc:  # a failed fit is one row, not a failed job
                del out[done:]
                out.append((k, "model", model_id, f"{name}: {type(exc).__name__}: {exc}"[:200], "failed",
                            n_train, train_end, None, None, None, None))
        return pd.DataFrame(out, columns=names)

    ship_package(split_rows.sparkSession)
    src = spread_groups(split_rows.select(key, time, value, "split"), [key], SERIES_PER_TASK)
    return src.groupBy(key).applyInPandas(per_series, schema)


def calibration_rows(records: DataFrame, key: str = "contract_id") -> DataFrame:
    return records.where(F.col("record") == "calibration").select(
        key, "model_id", "date", "actual", "prediction", (F.col("actual") - F.col("prediction")).alias("residual"))


def model_rows(records: DataFrame, key: str = "contract_id") -> DataFrame:
    return records.where(F.col("record") == "model").select(key, "model_id", "model_desc", "status", "n_train",
                                                             "train_end", "params")


def forecast_rows(records: DataFrame, key: str = "contract_id") -> DataFrame:
    return records.where(F.col("record") == "forecast").select(key, "model_id", "date", "prediction")


def model_ids(models: Sequence[str]) -> dict[int, str]:
    return {i: m for i, m in GROUPED_MODELS.items() if m in models}
