"""LOESS smoothers per series, run as grouped pandas stages.

A series in an explore range holds one row per day of that range, so each
group is small and bounded; the quadratic cost of direct LOESS is paid per
series, in parallel across series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.session import ship_package


def loess_rows(df: DataFrame, keys: Sequence[str] = ("contract_id",), time: str = "date", value: str = "close",
               span: float = 0.75, name: str = "smooth", window_rows: str | None = None) -> DataFrame:
    """Add the LOESS smooth of ``value`` at every row, with x the row number 1..n.

    ``window_rows`` names a column holding a window width in rows (such as
    an inferred trend window); the span of each series is then that width
    divided by its row count, instead of the fixed ``span``.
    """
    schema = T.StructType([f for f in df.schema.fields if f.name != window_rows] +
                          [T.StructField(name, T.DoubleType())])

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        from barflow.operators.kernels.loess import loess

        pdf = pdf.sort_values(time, kind="mergesort").reset_index(drop=True)
        x = np.arange(1, len(pdf) + 1, dtype="float64")
        use = span
        if window_rows is not None and len(pdf) and not pd.isna(pdf[window_rows].iloc[0]):
            use = float(pdf[window_rows].iloc[0]) / len(pdf)
        pdf[name] = loess(x, pdf[value].to_numpy(dtype="float64"), x, use)
        return pdf[[f.name for f in schema.fields]]

    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(per_series, schema)


def loess_grid(df: DataFrame, keys: Sequence[str] = ("contract_id",), time: str = "date", value: str = "volume",
               span: float = 0.75, points: int = 80, name: str = "volume_fit") -> DataFrame:
    """LOESS curve of ``value`` against epoch day on an even grid of ``points``.

    Returns keys, ``k`` (1..points), grid position ``x`` and the fit.  A
    series with a single distinct date gives no rows.
    """
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField("k", T.IntegerType()), T.StructField("x", T.DoubleType()),
                                        T.StructField(name, T.DoubleType())])
    src = df.select(*keys, F.unix_date(F.col(time).cast("date")).cast("double").alias("_x"), value)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        from barflow.operators.kernels.loess import loess

        x = pdf["_x"].to_numpy(dtype="float64")
        y = pdf[value].to_numpy(dtype="float64")
        lo, hi = x.min(), x.max()
        if not hi > lo:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in schema.fields})
        grid = lo + np.arange(points) * (hi - lo) / (points - 1)
        out = pd.DataFrame({"k": np.arange(1, points + 1, dtype="int32"), "x": grid, name: loess(x, y, grid, span)})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[f.name for f in schema.fields]]

    ship_package(df.sparkSession)
    return src.groupBy(*keys).applyInPandas(per_series, schema)
