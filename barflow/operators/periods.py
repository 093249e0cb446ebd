"""Seasonal frequency and trend window inferred from each series' calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def infer_periods(bars: DataFrame, key: str = "contract_id", time: str = "date") -> DataFrame:
    """Median gap in days, median rows per calendar week (frequency) and per
    calendar quarter (trend) for every series.

    Weeks start on Sunday.  All three medians interpolate between the two
    middle values of an even count.  Each statistic is an aggregation keyed
    on the series, so the three join on the same key.
    """
    d = F.col(time)
    gaps = (bars.select(key, time)
            .select(key, F.datediff(d, F.lag(d).over(Window.partitionBy(key).orderBy(time))).alias("_gap"))
            .groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.percentile("_gap", 0.5).alias("median_gap_days")))
    week = F.date_sub(d, F.dayofweek(d) - 1)
    weekly = (bars.groupBy(key, week.alias("_w")).agg(F.count(F.lit(1)).alias("_c"))
              .groupBy(key).agg(F.percentile("_c", 0.5).alias("frequency")))
    quarterly = (bars.groupBy(key, F.date_trunc("quarter", d).alias("_q")).agg(F.count(F.lit(1)).alias("_c"))
                 .groupBy(key).agg(F.percentile("_c", 0.5).alias("trend")))
    return (gaps.join(weekly, key).join(quarterly, key)
            .select(key, "n", F.col("median_gap_days").cast("double"), F.col("frequency").cast("double"),
                    F.col("trend").cast("double")))
