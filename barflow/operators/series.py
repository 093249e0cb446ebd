"""Slicing and ordering bar panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def for_symbols(df: DataFrame, *symbols: str, column: str = "symbol") -> DataFrame:
    """Keep the given series; pushed to the scan when the column is stored."""
    return df.where(F.col(column).isin(list(symbols)))


def date_range(df: DataFrame, start, end=None, time: str = "date", inclusive: bool = True) -> DataFrame:
    """Rows with ``start <= time <= end``, or strictly between when ``inclusive=False``.

    ``end=None`` keeps everything from ``start`` on.
    """
    t = F.col(time)
    lo = F.lit(start).cast("date")
    cond = (t >= lo) if inclusive else (t > lo)
    if end is not None:
        hi = F.lit(end).cast("date")
        cond = cond & ((t <= hi) if inclusive else (t < hi))
    return df.where(cond)


def trailing_view(df: DataFrame, end, days: int = 168, time: str = "date") -> DataFrame:
    """Rows from ``end - days`` to ``end``.  Apply it after computing indicators
    so that earlier rows still feed them."""
    hi = F.lit(end).cast("date")
    return df.where(F.col(time).between(F.date_sub(hi, days), hi))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``subset`` (default: all columns)."""
    return df.na.drop("any", subset=list(subset) if subset else None)


def stack_feeds(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def in_time_order(df: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "date",
                  name: str = "row_num") -> DataFrame:
    """Number each series' rows 1, 2, ... in time order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(time)))


def select_series(df: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "date",
                  value: str = "close") -> DataFrame:
    """Project the keys, the time column and one value."""
    return df.select(*keys, time, value)
