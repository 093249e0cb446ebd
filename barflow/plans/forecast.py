"""Forecast-tab jobs for every contract at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import forecasting as fc
from barflow.plans.bars import clean_bars
from barflow.session import job_folder, materialize

# Default forecast range (exclusive bounds), training share, horizon and band level.
FORECAST_START = "2021-01-15"
FORECAST_END = "2022-03-01"
TRAIN_SHARE = 0.9
HORIZON_DAYS = 30
LEVEL = 0.95
LASSO_PENALTY = 0.01


def time_split(spark: SparkSession, data_dir: str, start: str = FORECAST_START, end: str = FORECAST_END,
               prop: float = TRAIN_SHARE) -> DataFrame:
    """Each contract's closes in the forecast range, split into train and test."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "close")
    return fc.time_split(b, "contract_id", "date", "close", start, end, prop)


def future_frame_30d(spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The calendar days after each contract's last bar in the forecast range."""
    return fc.future_frame(time_split(spark, data_dir), "contract_id", "date", horizon)


def _lasso(rows: DataFrame) -> DataFrame:
    return fc.fit_lasso(rows, "contract_id", "date", "close", LASSO_PENALTY)


def calendar_lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso of close on weekday, month and trend, fitted per contract on training rows."""
    split = time_split(spark, data_dir)
    train = split.where(F.col("split") == "train").select("contract_id", "date", "close")
    coefs = _lasso(train)
    fitted = fc.predict_lasso(train, coefs, name="fitted")
    return fitted.select("contract_id", "date", F.col("close").alias("actual"), "fitted")


def _calibration(split: DataFrame) -> DataFrame:
    train = split.where(F.col("split") == "train").select("contract_id", "date", "close")
    return fc.calibrate(split, _lasso(train), fc.LASSO_MODEL_ID)


def calibrate_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso predictions and residuals on each contract's test rows."""
    return _calibration(time_split(spark, data_dir))


def lasso_prediction_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% band half-width per contract from the lasso's test residuals."""
    return fc.prediction_bands(calibrate_lasso(spark, data_dir), LEVEL)


def holdout_accuracy_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six holdout accuracy metrics of the lasso per contract."""
    return fc.accuracy(calibrate_lasso(spark, data_dir))


def holdout_forecast_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """All actual closes of the range stacked with the banded test predictions."""
    split = materialize(time_split(spark, data_dir), "forecast-split")
    calib = _calibration(split)
    bands = fc.prediction_bands(calib, LEVEL)
    return fc.actual_rows(split).unionByName(fc.banded(calib, bands, "prediction"))


def refit_forecast_lasso(spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Refit on all rows of the range and project ``horizon`` calendar days with
    the calibration bands, stacked with the actual closes."""
    split = materialize(time_split(spark, data_dir), "forecast-split")
    bands = fc.prediction_bands(_calibration(split), LEVEL)
    full = _lasso(split.select("contract_id", "date", "close"))
    future = fc.future_frame(split, "contract_id", "date", horizon).select("contract_id", "date")
    pred = fc.predict_lasso(future, full).withColumn("model_id", F.lit(fc.LASSO_MODEL_ID))
    stack = fc.actual_rows(split).unionByName(fc.banded(pred, bands, "forecast"))
    out_dir = job_folder(spark, "refit_forecast_lasso")
    fc.write_forecast(stack, out_dir)
    return spark.read.parquet(out_dir).select(*stack.columns)


def _lasso_model_rows(split: DataFrame, coefs: DataFrame) -> DataFrame:
    train = split.where(F.col("split") == "train").groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("n_train"), F.max("date").alias("train_end"))
    params = F.when(F.col("status") == "ok", F.create_map(
        F.lit("intercept"), F.array("intercept"), F.lit("coef"), F.col("coef"), F.lit("beta"), F.col("beta")))
    return train.join(coefs.select("contract_id", "status", "intercept", "coef", "beta"), "contract_id").select(
        "contract_id", F.lit(fc.LASSO_MODEL_ID).alias("model_id"),
        F.lit("lasso of close on trend, weekday and month contrasts (penalty 0.01)").alias("model_desc"),
        "status", "n_train", "train_end", params.cast("map<string,array<double>>").alias("params"))


def _records(split: DataFrame, models=None, refit: bool = True, horizon: int = HORIZON_DAYS) -> DataFrame:
    from barflow.operators import model_fits

    return model_fits.fit_models(split, models=models or model_fits.GROUPED_MODELS, horizon=horizon,
                                 refit=refit)


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contract and model: what was fitted, on how many rows, through
    which date, and whether it succeeded."""
    from barflow.operators import model_fits

    split = materialize(time_split(spark, data_dir), "forecast-split")
    train = split.where(F.col("split") == "train").select("contract_id", "date", "close")
    grouped = model_fits.model_rows(_records(split, refit=False)).where(F.col("n_train") > 0)
    return grouped.unionByName(_lasso_model_rows(split, _lasso(train))).select(
        "contract_id", F.col("model_id").cast("int"), "model_desc", "status", F.col("n_train").cast("bigint"),
        "train_end", "params")


def _single_model_fit(spark, data_dir, models):
    split = materialize(time_split(spark, data_dir), "forecast-split")
    rec = _records(split, models, refit=False)
    # One pass over the fitted records: test-row predictions, plus a row for
    # each fit that failed.
    keep = (F.col("record") == "calibration") | ((F.col("record") == "model") & (F.col("status") == "failed"))
    return rec.where(keep).select(
        "contract_id", "model_id", "model_desc", "status", "date", "actual", "prediction",
        (F.col("actual") - F.col("prediction")).alias("residual"))


def auto_arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatically selected ARIMA fitted on each contract's training closes, with
    its predictions of the test rows."""
    from barflow.operators import model_fits

    return _single_model_fit(spark, data_dir, model_fits.ARIMA_ONLY)


def arima_boost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA plus boosted trees on its residuals (day trend and month), per contract."""
    return _single_model_fit(spark, data_dir, {1: "arima_boost"})


def ets_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatically selected exponential smoothing per contract, with test-row predictions."""
    return _single_model_fit(spark, data_dir, {2: "ets"})


def prophet_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changepoint trend with weekly season by penalised estimation, per contract."""
    return _single_model_fit(spark, data_dir, {3: "trend_season"})


def _all_calibration(split: DataFrame, records: DataFrame) -> DataFrame:
    from barflow.operators import model_fits

    return model_fits.calibration_rows(records).unionByName(_calibration(split))


def model_accuracy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four models per contract ranked by holdout MAE, with all six metrics."""
    split = materialize(time_split(spark, data_dir), "forecast-split")
    acc = fc.accuracy(_all_calibration(split, _records(split, refit=False)))
    return fc.rank_by_mae(acc).select("contract_id", "model_id", "n_test", "mae", "mape", "mase", "smape", "rmse",
                                      "rsq", "mae_rank")


def report(split: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Test predictions and forecasts of the four models, with bands, error and rank.

    Models are fitted on training rows to predict the test rows and refitted on
    all rows for the ``horizon`` calendar days after them.  Bands come from each
    model's own test residuals.  Every model has a row for every date; a model
    that failed has nulls there.
    """
    from barflow.operators import model_fits

    records = materialize(_records(split, horizon=horizon), "model-records")
    tested = materialize(_all_calibration(split, records), "model-tests")
    future = fc.future_frame(split, "contract_id", "date", horizon).select("contract_id", "date")
    lasso = fc.predict_lasso(future, _lasso(split.select("contract_id", "date", "close"))).withColumn(
        "model_id", F.lit(fc.LASSO_MODEL_ID))
    columns = ["contract_id", "model_id", "date", "prediction"]
    values = tested.select(*columns).unionByName(model_fits.forecast_rows(records)).unionByName(lasso.select(*columns))

    trained = split.where(F.col("split") == "train").select("contract_id").distinct()
    dates = split.where(F.col("split") == "test").select("contract_id", "date", F.lit("test").alias("kind"), F.col("close").alias("actual"))
    dates = dates.unionByName(future.select("*", F.lit("forecast").alias("kind"), F.lit(None).cast("double").alias("actual")))
    rows = dates.join(trained, "contract_id", "left_semi").withColumn("model_id", F.explode(F.array(*map(F.lit, fc.MODELS))))
    errors = fc.rank_by_mae(tested.groupBy("contract_id", "model_id").agg(F.avg(F.abs("residual")).alias("mae")).where("mae is not null"))
    width = F.col("half_width")
    return (rows.join(values, ["contract_id", "model_id", "date"], "left").join(errors, ["contract_id", "model_id"], "left")
            .join(fc.prediction_bands(tested, LEVEL).select("contract_id", "model_id", "half_width"), ["contract_id", "model_id"], "left")
            .select("contract_id", "model_id", "kind", "date", "actual", F.col("prediction").alias("value"),
                    (F.col("prediction") - width).alias("conf_lo"), (F.col("prediction") + width).alias("conf_hi"), "mae", "mae_rank"))


def forecast_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forecast tab for every contract in one stack: actual closes, banded
    holdout predictions of the four models with their rank by error, and their
    banded 30-day forecasts after refitting on all rows."""
    split = materialize(time_split(spark, data_dir), "forecast-split")
    kind = F.when(F.col("kind") == "test", "prediction").otherwise(F.col("kind")).alias("kind")
    models = report(split).select("contract_id", kind, "model_id", "date", "value", "conf_lo", "conf_hi", "mae", "mae_rank")
    return fc.actual_rows(split).unionByName(models, allowMissingColumns=True)


def symbol_forecast_report(spark: SparkSession, data_dir: str, symbol: str = "W", start: str = FORECAST_START,
                           end: str = FORECAST_END, prop: float = TRAIN_SHARE, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The forecast tab for one symbol, date range (both ends excluded), training share and horizon."""
    closes = clean_bars(spark, data_dir, symbol).select("contract_id", "date", "close")
    split = materialize(fc.time_split(closes, start=start, end=end, prop=prop), "forecast-split")
    return report(split, horizon).select("contract_id", F.lit(symbol).alias("symbol"), "model_id", "kind", "date", "actual", "value",
                                         "conf_lo", "conf_hi", "mae", "mae_rank")
