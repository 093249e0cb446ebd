"""Indicator jobs over the clean bar table, every contract at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import indicators as ind
from barflow.operators import series
from barflow.plans.bars import clean_bars

KEYS = ("contract_id",)
TIME = "date"

# Default explore and technical-analysis range, and the zoom of the average charts.
VIEW_START = "2021-07-01"
VIEW_END = "2021-12-31"
ZOOM_DAYS = 168


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction, body and wick bounds of every clean bar."""
    b = clean_bars(spark, data_dir)
    return ind.candles(b).select("contract_id", "date", "direction", "body_lo", "body_hi", "wick_lo", "wick_hi")


def sma_20_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """20- and 50-row simple averages of close over each contract's full history."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "close")
    return ind.sma(b, KEYS, TIME, "close", (20, 50))


def wilder_ema_20_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """20- and 50-row Wilder exponential averages of close."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "close")
    return ind.recursive_averages(b, KEYS, TIME, "close", ns=(20, 50), kinds=("ema",))


def dema_20_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """20- and 50-row double exponential averages of close, Wilder weighting."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "close")
    return ind.recursive_averages(b, KEYS, TIME, "close", ns=(20, 50), kinds=("dema",))


def evwma_20_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """20- and 50-row elastic volume-weighted averages of close."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "close", "volume")
    out = ind.recursive_averages(b, KEYS, TIME, "close", "volume", ns=(20, 50), kinds=("evwma",))
    return out.select("contract_id", "date", "close", "evwma_20", "evwma_50")


def bollinger_20_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row Bollinger bands two population deviations around the typical price."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "high", "low", "close")
    out = ind.bollinger(b, KEYS, TIME, 20, 2.0)
    return out.select("contract_id", "date", F.col("bb_lower").alias("lower"),
                      F.col("bb_mid").alias("mid"), F.col("bb_upper").alias("upper"))


def all_indicators_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator for every clean bar in one wide panel.

    Frame indicators share one window sort; the recursive ones share one
    grouped pass.  Both are keyed on contract_id, so the grouped pass reuses
    the window stage's partitioning.
    """
    b = clean_bars(spark, data_dir).select("contract_id", "symbol", "date", "open", "high", "low", "close", "volume")
    framed = ind.bollinger(ind.sma(b, KEYS, TIME, "close", (20, 50)), KEYS, TIME, 20, 2.0)
    framed = framed.withColumn("direction", ind.direction())
    rec = ind.recursive_averages(framed, KEYS, TIME, "close", "volume", ns=(20, 50))
    return rec.select("contract_id", "symbol", "date", "close", "volume", "direction",
                      "sma_20", "sma_50", "ema_20", "ema_50", "dema_20", "dema_50",
                      "evwma_20", "evwma_50", "bb_lower", "bb_mid", "bb_upper")


def ma_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close crossing its 20-row average, and the 20-row average crossing the 50-row one."""
    s = sma_20_50(spark, data_dir)
    return ind.crossovers(s, KEYS, TIME, [("close_sma20", "close", "sma_20"), ("sma20_sma50", "sma_20", "sma_50")])


def bollinger_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """%B and bandwidth of every clean bar."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "high", "low", "close")
    bands = ind.bollinger(b, KEYS, TIME, 20, 2.0).select(
        "contract_id", "date", "close", F.col("bb_lower").alias("lower"), F.col("bb_mid").alias("mid"),
        F.col("bb_upper").alias("upper"))
    return ind.band_position(bands)


def candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hammer and three-white-soldiers flags per contract and date."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "open", "high", "low", "close")
    return ind.candle_patterns(b, KEYS, TIME)


def trailing_view_168(spark: SparkSession, data_dir: str, end: str = VIEW_END, days: int = ZOOM_DAYS) -> DataFrame:
    """Averages over the full history, shown for the ``days`` days up to ``end``."""
    return series.trailing_view(sma_20_50(spark, data_dir), end, days)


CHARTS = ("candlestick", "sma", "ema", "dema", "evwma", "bollinger")


def technical_analysis_view(spark: SparkSession, data_dir: str, start: str = VIEW_START, end: str = VIEW_END,
                            chart: str = "candlestick", symbols: tuple[str, ...] = ()) -> DataFrame:
    """Candles plus one chosen indicator over a date range, for every contract or those of ``symbols``.

    Indicators use only the rows in range, so their warm-up falls inside it.
    The four average charts are then zoomed to the last 168 days.
    """
    if chart not in CHARTS:
        raise ValueError(f"chart must be one of {CHARTS}")
    b = series.date_range(clean_bars(spark, data_dir, *symbols), start, end).select(
        "contract_id", "symbol", "date", "open", "high", "low", "close", "volume")
    b = b.withColumn("direction", ind.direction())
    null = F.lit(None).cast("double")
    if chart == "candlestick":
        out = b.select("*", null.alias("ind_20"), null.alias("ind_50"), null.alias("lower"), null.alias("upper"))
    elif chart == "bollinger":
        out = ind.bollinger(b, KEYS, TIME, 20, 2.0).select(
            *b.columns, F.col("bb_mid").alias("ind_20"), null.alias("ind_50"),
            F.col("bb_lower").alias("lower"), F.col("bb_upper").alias("upper"))
    elif chart == "sma":
        out = ind.sma(b, KEYS, TIME, "close", (20, 50), prefix="ind")
    else:
        out = ind.recursive_averages(b, KEYS, TIME, "close", "volume", ns=(20, 50), kinds=(chart,))
        out = out.withColumnRenamed(f"{chart}_20", "ind_20").withColumnRenamed(f"{chart}_50", "ind_50")
    if chart not in ("candlestick", "bollinger"):
        out = out.select("*", null.alias("lower"), null.alias("upper"))
        out = series.trailing_view(out, end, ZOOM_DAYS)
    return out.select("contract_id", "symbol", "date", "open", "high", "low", "close", "volume", "direction",
                      "ind_20", "ind_50", "lower", "upper")
