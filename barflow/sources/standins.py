"""Stand-in OHLCV bars built from generic order, line-item and event tables.

They give the series operators many panels of different shapes: a few long
daily series (order priorities), many daily series (suppliers) and an
hourly timestamp index (event types).  Each is one aggregation keyed on
(series, period) with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orders_priority_bars(orders: DataFrame) -> DataFrame:
    """Daily bars per order priority: open and close are the prices of the
    smallest and largest order key of the day."""
    o = orders.where(F.col("o_orderpriority").isNotNull() & F.col("o_orderdate").isNotNull()
                     & F.col("o_totalprice").isNotNull())
    return (o.groupBy(F.col("o_orderpriority").alias("symbol"), F.col("o_orderdate").cast("date").alias("date"))
            .agg(F.min_by("o_totalprice", "o_orderkey").alias("open"),
                 F.max("o_totalprice").alias("high"),
                 F.min("o_totalprice").alias("low"),
                 F.max_by("o_totalprice", "o_orderkey").alias("close"),
                 F.count(F.lit(1)).cast("double").alias("volume"),
                 F.countDistinct("o_custkey").cast("double").alias("open_interest")))


def lineitem_supplier_bars(lineitem: DataFrame) -> DataFrame:
    """Daily bars per supplier; open and close by (order key, line number, price)."""
    li = lineitem.where(F.col("l_suppkey").isNotNull() & F.col("l_shipdate").isNotNull()
                        & F.col("l_extendedprice").isNotNull())
    order = F.struct("l_orderkey", "l_linenumber", "l_extendedprice")
    return (li.groupBy(F.col("l_suppkey").alias("symbol"), F.col("l_shipdate").cast("date").alias("date"))
            .agg(F.min_by("l_extendedprice", order).alias("open"),
                 F.max("l_extendedprice").alias("high"),
                 F.min("l_extendedprice").alias("low"),
                 F.max_by("l_extendedprice", order).alias("close"),
                 F.count(F.lit(1)).cast("double").alias("volume"),
                 F.countDistinct("l_orderkey").cast("double").alias("open_interest")))


def events_hourly_bars(events: DataFrame) -> DataFrame:
    """Hourly bars per event type; open and close by (ts, event id, value)."""
    ev = events.where(F.col("event_type").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull())
    order = F.struct("ts", "event_id", "value")
    hour = F.date_trunc("hour", F.col("ts").cast("timestamp"))
    return (ev.groupBy(F.col("event_type").alias("symbol"), hour.alias("hour"))
            .agg(F.min_by("value", order).alias("open"),
                 F.max("value").alias("high"),
                 F.min("value").alias("low"),
                 F.max_by("value", order).alias("close"),
                 F.count(F.lit(1)).cast("double").alias("volume"),
                 F.countDistinct("user_id").cast("double").alias("open_interest")))
