"""Per-series least-squares fits expressed as window aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.dates import log_value


def trend_with_month(bars: DataFrame, key: str = "contract_id", time: str = "date", value: str = "close",
                     log: bool = True) -> DataFrame:
    """Least squares of (log) value on a day trend with one intercept per month.

    The slope is ``sum((t - mean_t[m])*(y - mean_y[m])) / sum((t - mean_t[m])^2)``
    and ``fitted = mean_y[m] + b*(t - mean_t[m])``: demeaning within month
    gives the same fit as month dummies.  The input is hash-partitioned on
    the series key once; both the (series, month) and the series windows
    are satisfied by that partitioning, so there is a single shuffle.
    """
    y = log_value(F.col(value)) if log else F.col(value)
    src = (bars.where(F.col(value) > 0) if log else bars.where(F.col(value).isNotNull()))
    src = src.select(key, time, y.alias("_y"), F.unix_date(F.col(time)).cast("double").alias("_t"),
                     F.month(time).alias("_m")).repartition(key)
    wm = Window.partitionBy(key, "_m")
    wc = Window.partitionBy(key)
    demeaned = src.select("*", (F.col("_t") - F.avg("_t").over(wm)).alias("_dt"),
                          F.avg("_y").over(wm).alias("_my"))
    demeaned = demeaned.select("*", (F.col("_y") - F.col("_my")).alias("_dy"))
    num = F.sum(F.col("_dt") * F.col("_dy")).over(wc)
    den = F.sum(F.col("_dt") * F.col("_dt")).over(wc)
    slope = F.when(den != 0, num / den)
    out = demeaned.select(key, time, F.col("_y").alias(f"log_{value}" if log else value), F.col("_my"),
                          F.col("_dt"), slope.alias("slope"))
    return out.select(key, time, f"log_{value}" if log else value, "slope",
                      (F.col("_my") + F.col("slope") * F.col("_dt")).alias("fitted"))
