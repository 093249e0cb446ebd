"""Seasonal-trend decomposition and anomaly flags per series.

STL runs in one grouped pandas pass per series (a series in an explore
range is bounded by the range's calendar).  The anomaly fences are native:
exact quartiles of the remainder per series and a row-number cap, so the
rule can be checked against SQL.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.session import ship_package, spread_groups

STL_COLUMNS = ["observed", "season", "trend", "remainder", "seasadj"]


def decompose(df: DataFrame, periods: DataFrame, key: str = "contract_id", time: str = "date",
              value: str = "close", robust: bool = True) -> DataFrame:
    """Add season, trend, remainder and seasonally adjusted value per row.

    ``periods`` holds one row per series with ``frequency`` (rows per
    cycle) and ``trend`` (trend window in rows), as from
    :func:`barflow.operators.periods.infer_periods`.  Series too short for
    two cycles get nulls.
    """
    src = df.select(key, time, value).join(periods.select(key, F.col("frequency").alias("_freq"),
                                                          F.col("trend").alias("_trend_window")), key, "left")
    schema = T.StructType([df.schema[key], df.schema[time]] +
                          [T.StructField(c, T.DoubleType()) for c in STL_COLUMNS])

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        from barflow.operators.kernels.stl import stl

        pdf = pdf.sort_values(time, kind="mergesort").reset_index(drop=True)
        y = pdf[value].to_numpy(dtype="float64")
        freq = pdf["_freq"].iloc[0]
        window = pdf["_trend_window"].iloc[0]
        out = pd.DataFrame({key: pdf[key], time: pdf[time], "observed": y})
        parts = None
        if freq is not None and not pd.isna(freq):
            parts = stl(y, int(round(float(freq))), None if pd.isna(window) else float(window), robust)
        if parts is None:
            for c in STL_COLUMNS[1:]:
                out[c] = np.nan
        else:
            season, trend, remainder = parts
            out["season"], out["trend"], out["remainder"] = season, trend, remainder
            out["seasadj"] = y - season
        return out[[f.name for f in schema.fields]]

    ship_package(df.sparkSession)
    return spread_groups(src, [key]).groupBy(key).applyInPandas(per_series, schema)


def anomaly_fences(stl_rows: DataFrame, key: str = "contract_id", alpha: float = 0.05) -> DataFrame:
    """Per series: remainder quartiles and the fences ``q1 - c*IQR``, ``q3 + c*IQR``, ``c = 0.15/alpha``."""
    # 0.15/0.05 is not exactly 3 in binary floating point; round away the error.
    c = round(0.15 / alpha, 10)
    q = stl_rows.where(F.col("remainder").isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("remainder", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    return q.select(key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
                    (F.col("_q")[0] - c * iqr).alias("fence_lo"), (F.col("_q")[1] + c * iqr).alias("fence_hi"))


def anomalies(stl_rows: DataFrame, key: str = "contract_id", time: str = "date", alpha: float = 0.05,
              max_share: float = 0.2) -> DataFrame:
    """Flag rows whose remainder lies outside the fences, at most
    ``floor(max_share*n)`` per series, farthest from the fence midpoint
    first; the normal band is season + trend + fence."""
    fences = anomaly_fences(stl_rows, key, alpha)
    j = stl_rows.join(fences, key)
    outside = (F.col("remainder") < F.col("fence_lo")) | (F.col("remainder") > F.col("fence_hi"))
    dist = F.abs(F.col("remainder") - (F.col("fence_lo") + F.col("fence_hi")) / 2)
    w = Window.partitionBy(key).orderBy(F.when(outside, 0).otherwise(1), dist.desc(), time)
    ranked = j.select("*", F.coalesce(outside, F.lit(False)).alias("_out"), F.row_number().over(w).alias("_rank"))
    cap = F.floor(F.col("n") * F.lit(float(max_share)))
    base = F.col("season") + F.col("trend")
    return ranked.select(
        key, time, "observed", "season", "trend", "remainder", "fence_lo", "fence_hi",
        (F.col("_out") & (F.col("_rank") <= cap)).alias("anomaly"),
        (base + F.col("fence_lo")).alias("recomposed_lo"), (base + F.col("fence_hi")).alias("recomposed_hi"))
