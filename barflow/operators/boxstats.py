"""Box-plot statistics per period or calendar feature.

Exact quartiles use Spark's ``percentile`` (linear interpolation between
order statistics).  Quartiles and fences come from one window over the
group, the whiskers and outlier counts from an aggregation on the same
keys, so the input is shuffled once.  A group is one series' rows in a
calendar bucket, which the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.dates import week_number

BOX_COLUMNS = ["n", "mean", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]


def box_stats(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """n, mean, quartiles, whiskers and outlier count of ``value`` per group.

    Whiskers are the most extreme values within 1.5 IQR of the box; values
    beyond them are outliers.
    """
    w = Window.partitionBy(*group)
    v = F.col(value)
    with_q = df.select(*group, v.alias("_v"),
                       F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col("_v")
    return with_q.groupBy(*group).agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.first(q1).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(q3).alias("q3"),
        F.min(F.when(x >= lo, x)).alias("whisker_lo"),
        F.max(F.when(x <= hi, x)).alias("whisker_hi"),
        F.sum(F.when((x < lo) | (x > hi), 1).otherwise(0)).cast("bigint").alias("n_outliers"),
    )


def period_box_stats(bars: DataFrame, keys=("contract_id",), time: str = "date", value: str = "close",
                     period: str = "year") -> DataFrame:
    """Box statistics of ``value`` per series and calendar ``period``
    ('year', 'quarter' or 'month' as its start date)."""
    if period == "year":
        bucket = F.year(time).alias("year")
    else:
        bucket = F.date_trunc(period, F.col(time)).cast("date").alias(period)
    src = bars.where(F.col(value).isNotNull()).select(*keys, bucket, value)
    return box_stats(src, [*keys, period], value)


def seasonal_features(time: str) -> list[tuple[str, Column]]:
    """The calendar features of the seasonal diagnostics, as (name, bucket) pairs."""
    d = F.col(time)
    return [("weekday", F.dayofweek(d)), ("week", week_number(d)), ("month", F.month(d)),
            ("quarter", F.quarter(d)), ("year", F.year(d))]


def seasonal_box_stats(bars: DataFrame, keys=("contract_id",), time: str = "date", value: str = "open") -> DataFrame:
    """Box statistics of ``value`` per series, calendar feature and bucket.

    Each bar is expanded into one row per feature (a fixed five-fold
    expansion), then grouped once.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), b.cast("int").alias("bucket"))
                      for name, b in seasonal_features(time)])
    src = (bars.where(F.col(value).isNotNull())
           .select(*keys, value, F.inline(pairs)))
    return box_stats(src, [*keys, "feature", "bucket"], value)


def approx_period_box_stats(bars: DataFrame, keys=("contract_id",), time: str = "date", value: str = "close",
                            accuracy: int = 10000) -> DataFrame:
    """Yearly count, mean and approximate quartiles for very many series.

    ``percentile_approx`` keeps a mergeable sketch per group, so there is no
    per-group sort and hot groups combine map-side; with ``accuracy`` A the
    rank error is at most n/A.
    """
    src = bars.where(F.col(value).isNotNull()).select(*keys, F.year(time).alias("year"), value)
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    agg = src.groupBy(*keys, "year").agg(F.count(value).alias("n"), F.avg(value).alias("mean"), q.alias("_q"))
    return agg.select(*keys, "year", "n", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))
