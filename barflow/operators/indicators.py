"""Technical indicators over bar panels, any number of series at once.

Frame indicators (SMA, Bollinger bands) are native window aggregates: one
shuffle on the series keys and one sort serve every window length.  The
recursive averages (EMA, DEMA, EVWMA) are not frame aggregates, so they run
in one grouped pandas pass per series that computes every requested column.
A daily series holds one row per calendar day, so a group is bounded by the
length of the calendar, not by the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.session import ship_package


def _ordered(keys: Sequence[str], time: str):
    return Window.partitionBy(*keys).orderBy(time)


def _frame(keys: Sequence[str], time: str, n: int):
    return _ordered(keys, time).rowsBetween(1 - n, 0)


def candles(df: DataFrame) -> DataFrame:
    """Candlestick parts: ``direction`` ('up' if close > open, else 'down', so a
    tie is down), body bounds and wick bounds as given."""
    o, c = F.col("open"), F.col("close")
    return df.select(
        "*",
        F.when(c > o, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        F.least(o, c).alias("body_lo"), F.greatest(o, c).alias("body_hi"),
        F.col("low").alias("wick_lo"), F.col("high").alias("wick_hi"),
    )


def direction(open_col: str = "open", close_col: str = "close") -> Column:
    """'up' if close > open, else 'down'."""
    return F.when(F.col(close_col) > F.col(open_col), F.lit("up")).otherwise(F.lit("down"))


def sma(df: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "date", value: str = "close",
        ns: Sequence[int] = (20, 50), prefix: str = "sma") -> DataFrame:
    """Simple moving averages over the last ``n`` rows, null until the frame is full."""
    rn = F.row_number().over(_ordered(keys, time))
    cols = [F.when(rn >= n, F.avg(value).over(_frame(keys, time, n))).alias(f"{prefix}_{n}") for n in ns]
    return df.select("*", *cols)


def bollinger(df: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "date", n: int = 20,
              k: float = 2.0) -> DataFrame:
    """Bollinger bands around the ``n``-row average of the typical price.

    ``tp = (high+low+close)/3``; ``mid`` is its average and the bands lie ``k``
    population deviations away.  All three are null until the frame is full.
    """
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    w = _frame(keys, time, n)
    rn = F.row_number().over(_ordered(keys, time))
    with_tp = df.withColumn("_tp", tp)
    mid = F.avg("_tp").over(w)
    sd = F.stddev_pop("_tp").over(w)
    out = with_tp.select("*", F.when(rn >= n, mid).alias("_mid"), F.when(rn >= n, sd).alias("_sd"))
    return (out.select(*df.columns,
                       (F.col("_mid") - k * F.col("_sd")).alias("bb_lower"),
                       F.col("_mid").alias("bb_mid"),
                       (F.col("_mid") + k * F.col("_sd")).alias("bb_upper")))


def recursive_averages(df: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "date",
                       price: str = "close", volume: str = "volume", ns: Sequence[int] = (20, 50),
                       kinds: Sequence[str] = ("ema", "dema", "evwma"), wilder: bool = True) -> DataFrame:
    """Add ``<kind>_<n>`` columns for the recursive averages of each series.

    ``ema`` and ``dema`` use Wilder weighting (``a = 1/n``) unless
    ``wilder=False`` (``a = 2/(n+1)``); ``evwma`` is the elastic
    volume-weighted average.  All input columns pass through unchanged, so
    no join back is needed; project before calling to keep the Arrow
    transfer small.
    """
    out_cols = [f"{kind}_{n}" for kind in kinds for n in ns]
    schema = T.StructType(list(df.schema.fields) + [T.StructField(c, T.DoubleType()) for c in out_cols])
    kinds = tuple(kinds)
    ns = tuple(ns)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        from barflow.operators.kernels import recurrences as rec

        pdf = pdf.sort_values(time, kind="mergesort").reset_index(drop=True)
        p = pdf[price].to_numpy(dtype="float64")
        for kind in kinds:
            for n in ns:
                if kind == "ema":
                    pdf[f"ema_{n}"] = rec.ema(p, n, wilder)
                elif kind == "dema":
                    pdf[f"dema_{n}"] = rec.dema(p, n, wilder)
                elif kind == "evwma":
                    pdf[f"evwma_{n}"] = rec.evwma(p, pdf[volume].to_numpy(dtype="float64"), n)
                else:
                    raise ValueError(f"unknown average {kind!r}")
        return pdf[[f.name for f in schema.fields]]

    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(per_series, schema)


def crossovers(df: DataFrame, keys: Sequence[str], time: str,
               pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rows where series ``a`` crosses ``b``, for each (name, a, b) pair.

    'up' when ``a[i-1] <= b[i-1]`` and ``a[i] > b[i]``, 'down' when
    ``a[i-1] >= b[i-1]`` and ``a[i] < b[i]``; both sides must be non-null
    at both rows.  Touching without crossing gives nothing.
    """
    w = _ordered(keys, time)
    lagged = df.select(*keys, time, *{c for _, a, b in pairs for c in (a, b)},
                       *[F.lag(c).over(w).alias(f"_prev_{c}") for c in {c for _, a, b in pairs for c in (a, b)}])
    signals = []
    for name, a, b in pairs:
        pa, pb, ca, cb = F.col(f"_prev_{a}"), F.col(f"_prev_{b}"), F.col(a), F.col(b)
        complete = pa.isNotNull() & pb.isNotNull() & ca.isNotNull() & cb.isNotNull()
        d = (F.when(complete & (pa <= pb) & (ca > cb), F.lit("up"))
             .when(complete & (pa >= pb) & (ca < cb), F.lit("down")))
        signals.append(F.struct(F.lit(name).alias("pair"), d.alias("direction"),
                                ca.alias("a"), cb.alias("b")))
    exploded = lagged.select(*keys, time, F.explode(F.array(*signals)).alias("s"))
    return (exploded.where(F.col("s.direction").isNotNull())
            .select(*keys, time, "s.pair", "s.direction", "s.a", "s.b"))


def band_position(df: DataFrame, price: str = "close") -> DataFrame:
    """``pct_b`` (where the price sits between the bands) and ``bandwidth``."""
    lo, mid, hi = F.col("lower"), F.col("mid"), F.col("upper")
    width = hi - lo
    return df.select(
        "*",
        F.when(width != 0, (F.col(price) - lo) / width).alias("pct_b"),
        F.when(mid != 0, width / mid).alias("bandwidth"),
    )


def candle_patterns(df: DataFrame, keys: Sequence[str] = ("symbol",), time: str = "date") -> DataFrame:
    """Hammer candles and three-white-soldiers runs, one row per bar and pattern.

    Hammer: a real body, a lower wick at least twice the body and an upper
    wick no longer than it.  Three white soldiers: three rising white
    candles, each of the last two opening within the previous body.
    """
    w = _ordered(keys, time)
    lagged = df.select(*keys, time, "open", "high", "low", "close",
                       *[F.lag(c, k).over(w).alias(f"_{c}{k}") for c in ("open", "close") for k in (1, 2)])
    o, h, l, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    o1, o2, c1, c2 = F.col("_open1"), F.col("_open2"), F.col("_close1"), F.col("_close2")
    body = F.abs(c - o)
    upper = h - F.greatest(o, c)
    lower = F.least(o, c) - l
    hammer = (body > 0) & (lower >= 2 * body) & (upper <= body)
    white = (c2 > o2) & (c1 > o1) & (c > o)
    rising = (c1 > c2) & (c > c1)
    in_body_1 = (o1 >= F.least(o2, c2)) & (o1 <= F.greatest(o2, c2))
    in_body_0 = (o >= F.least(o1, c1)) & (o <= F.greatest(o1, c1))
    soldiers = F.coalesce(white & rising & in_body_1 & in_body_0, F.lit(False))
    patterns = F.array(F.when(hammer, F.lit("hammer")), F.when(soldiers, F.lit("three_white_soldiers")))
    return lagged.select(*keys, time, F.explode(F.filter(patterns, lambda x: x.isNotNull())).alias("pattern"))
