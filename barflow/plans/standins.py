"""Jobs over the stand-in panels built from orders, line items and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import indicators as ind
from barflow.operators import series
from barflow.sources import standins
from barflow.sources.tables import read_table

# The flagship view: a four-year range, 20- and 50-row averages, zoom of 168 days.
FLAGSHIP_START = "1997-01-01"
FLAGSHIP_END = "2000-12-31"


def orders_priority_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per order priority."""
    return standins.orders_priority_bars(
        read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_totalprice",
                                                      "o_orderdate", "o_orderpriority"))


def lineitem_supplier_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per supplier."""
    return standins.lineitem_supplier_bars(
        read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_suppkey",
                                                        "l_extendedprice", "l_shipdate"))


def events_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars per event type."""
    return standins.events_hourly_bars(
        read_table(spark, data_dir, "events").select("event_id", "ts", "user_id", "event_type", "value"))


def flagship_sma_view(spark: SparkSession, data_dir: str, start: str = FLAGSHIP_START,
                      end: str = FLAGSHIP_END, days: int = 168) -> DataFrame:
    """Order bars in a date range with candles and 20/50-row averages, zoomed to
    the last ``days`` days of the range after the averages are computed."""
    bars = series.date_range(orders_priority_bars(spark, data_dir), start, end)
    bars = bars.select("symbol", "date", "open", "high", "low", "close", ind.direction().alias("direction"))
    out = ind.sma(bars, ("symbol",), "date", "close", (20, 50))
    return series.trailing_view(out, end, days).select(
        "symbol", "date", "open", "high", "low", "close", "direction", "sma_20", "sma_50")


def lineitem_many_series_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder 20/50-row averages for every supplier series at once."""
    bars = lineitem_supplier_bars(spark, data_dir).select("symbol", "date", "close")
    return ind.recursive_averages(bars, ("symbol",), "date", "close", ns=(20, 50), kinds=("ema",))
