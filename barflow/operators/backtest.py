"""Tests of forecasts and trading rules over the whole history of each series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.contrasts import poly_contrasts
from barflow.operators.forecasting import predict_lasso
from barflow.session import ship_package, spread_groups


def running_moments(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sums of products of (1, trend, weekday and month contrasts, value) up to each month.

    ``cells`` holds the (month, weekday) statistics of one series by month.
    Trend and value are centred on the whole series, which keeps the sums exact
    enough for long histories and changes no fit.  Returns the months and, for
    each, the sums over all months before it.
    """
    n = cells["n"].to_numpy("float64")
    months, start = np.unique(cells["month"].to_numpy("datetime64[D]"), return_index=True)
    number = cells["month"].dt.month.to_numpy() - 1
    t, y = cells["mean_t"].to_numpy("float64"), cells["mean_y"].to_numpy("float64")
    rows = np.column_stack([np.ones(len(n)), t, np.asarray(poly_contrasts(7))[cells["weekday"] - 1],
                            np.asarray(poly_contrasts(12))[number], y])
    sums = n[:, None, None] * rows[:, :, None] * rows[:, None, :]
    # What varies within a cell: only the trend and the value.
    sums[:, 1, 1] += n * cells["var_t"].to_numpy()
    sums[:, -1, -1] += n * cells["var_y"].to_numpy()
    sums[:, 1, -1] += n * cells["cov_ty"].to_numpy()
    sums[:, -1, 1] = sums[:, 1, -1]
    monthly = np.add.reduceat(sums, start, axis=0)
    return months, np.cumsum(monthly, axis=0) - monthly


def fit_every_month(cells: pd.DataFrame, penalty: float) -> list[tuple]:
    """(month, n_train, intercept, slopes) of the calendar lasso on all rows before each month
    whose weekdays and month number have occurred before it."""
    from barflow.operators.kernels.lasso import lasso_from_moments

    cells = cells.assign(month=pd.to_datetime(cells["month"])).sort_values(["month", "weekday"])
    weight = cells["n"] / cells["n"].sum()
    centre_t, centre_y = (weight * cells["mean_t"]).sum(), (weight * cells["mean_y"]).sum()
    months, sums = running_moments(cells.assign(mean_t=cells["mean_t"] - centre_t, mean_y=cells["mean_y"] - centre_y))
    weekdays = cells.groupby("month")["weekday"].agg(set).to_list()
    seen_days, seen_months, beta, out = set(), set(), None, []
    for month, moments, days in zip(months, sums, weekdays):
        number = month.astype("datetime64[M]").astype(int) % 12
        if days <= seen_days and number in seen_months:
            n = moments[0, 0]
            means = moments[0, 1:] / n
            cov = moments[1:, 1:] / n - np.outer(means, means)
            intercept, slopes, beta, converged = lasso_from_moments(
                int(round(n)), means[-1], means[:-1], cov[:-1, :-1], cov[:-1, -1], penalty, var_y=cov[-1, -1], start=beta)
            fitted = (float(intercept + centre_y - slopes[0] * centre_t), slopes.tolist()) if converged else (None, None)
            out.append((month.astype(object), int(round(n)), *fitted))
        seen_days |= days
        seen_months.add(number)
    return out


def walk_forward_lasso(bars: DataFrame, key: str = "contract_id", time: str = "date", value: str = "close",
                       penalty: float = 0.01) -> DataFrame:
    """Mean absolute error of the calendar lasso and of the last known value, month by month.

    A month is forecast from all rows before it.  Spark reduces each series once
    to statistics per month and weekday; running sums of these give the fit for
    every month, so no row is read again for a later one.  Months are left out
    while a weekday or month number of theirs is new to the series.
    ``mae_lasso`` is null for a fit that didn't converge.
    """
    rows = bars.select(key, time, F.col(value).cast("double").alias(value), F.trunc(time, "month").alias("month"))
    t = F.unix_date(time).cast("double")
    cells = rows.groupBy(key, "month", F.dayofweek(time).alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(t).alias("mean_t"), F.avg(value).alias("mean_y"), F.var_pop(t).alias("var_t"),
        F.covar_pop(t, value).alias("cov_ty"), F.var_pop(value).alias("var_y"))
    schema = T.StructType([rows.schema[key], T.StructField("month", T.DateType()), T.StructField("n_train", T.LongType()),
                           T.StructField("intercept", T.DoubleType()), T.StructField("coef", T.ArrayType(T.DoubleType()))])

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        found = fit_every_month(series, penalty)
        return pd.DataFrame([(series[key].iloc[0], *x) for x in found], columns=schema.names)

    ship_package(bars.sparkSession)
    fits = spread_groups(cells, [key]).groupBy(key).applyInPandas(fit, schema)
    last = rows.groupBy(key, "month").agg(F.max_by(value, time).alias("last"))
    naive = last.select(key, "month", F.lag("last").over(Window.partitionBy(key).orderBy("month")).alias("naive"))
    tests = predict_lasso(rows, fits.withColumn("status", F.lit("ok")), [key, "month"], time, keep=("n_train",))
    return tests.join(naive, [key, "month"]).groupBy(key, "month").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col(value) - F.col("prediction"))).alias("mae_lasso"),
        F.avg(F.abs(F.col(value) - F.col("naive"))).alias("mae_naive"))


def crossover_trades(signals: DataFrame, bars: DataFrame, key: str = "contract_id", time: str = "date",
                     price: str = "open") -> DataFrame:
    """One row per trade that buys on 'up' and sells on the next 'down', both at the next row's price.

    ``signals`` has ``direction`` per series and time.  An 'up' opens a trade if
    no 'up' stands before it since the last 'down'.  A signal on the last row
    cannot be filled: one that opens gives no trade, one that closes leaves the
    trade open, with null exit columns.
    """
    order = Window.partitionBy(key).orderBy(time)
    fills = bars.select(key, time, F.lead(time).over(order).alias("fill_date"), F.lead(price).over(order).alias("fill_price"))
    turns = signals.select(key, time, "direction", F.lag("direction").over(order).alias("before")).filter(
        (F.col("direction") != F.col("before")) | (F.col("before").isNull() & (F.col("direction") == "up")))
    # Turns alternate, so the one after an 'up' closes its trade.
    filled = turns.join(fills, [key, time]).select(
        key, "direction", F.col("fill_date").alias("entry_date"), F.col("fill_price").alias("entry_price"),
        F.lead("fill_date").over(order).alias("exit_date"), F.lead("fill_price").over(order).alias("exit_price"))
    return filled.filter((F.col("direction") == "up") & F.col("entry_date").isNotNull()).drop("direction")
