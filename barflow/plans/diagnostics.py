"""Calendar, distribution, smoothing and trend jobs over the clean bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import boxstats, calendar, periods, regression, series, smoothing
from barflow.plans.bars import clean_bars
from barflow.session import materialize

# Default explore range, inclusive.
EXPLORE_START = "2021-07-01"
EXPLORE_END = "2021-12-31"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar terms and log close for every clean bar."""
    return calendar.calendar_features(clean_bars(spark, data_dir).select("contract_id", "date", "close"))


def calendar_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend and ordered-factor contrasts of weekday and month for every clean bar."""
    return calendar.design_matrix(clean_bars(spark, data_dir).select("contract_id", "date"))


def period_box_stats_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of close per contract and calendar year."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "close")
    return boxstats.period_box_stats(b, ("contract_id",), "date", "close", "year")


def seasonal_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of the open per weekday, week, month, quarter and year."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "open")
    return boxstats.seasonal_box_stats(b, ("contract_id",), "date", "open")


def approx_period_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate yearly quartiles with exact counts and means."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "close")
    return boxstats.approx_period_box_stats(b, ("contract_id",), "date", "close")


def explore_bars(spark: SparkSession, data_dir: str, start: str = EXPLORE_START, end: str = EXPLORE_END,
                 symbols: tuple[str, ...] = ()) -> DataFrame:
    """Clean bars inside the explore range, of every series or those of ``symbols``."""
    return series.date_range(clean_bars(spark, data_dir, *symbols), start, end)


def loess_close_smoother(spark: SparkSession, data_dir: str, start: str = EXPLORE_START,
                         end: str = EXPLORE_END, symbols: tuple[str, ...] = ()) -> DataFrame:
    """LOESS smooth of close at every bar of the explore range (span 0.75)."""
    b = explore_bars(spark, data_dir, start, end, symbols).select("contract_id", "date", "close")
    return smoothing.loess_rows(b, ("contract_id",), "date", "close", 0.75)


def loess_volume_curve(spark: SparkSession, data_dir: str, start: str = EXPLORE_START,
                       end: str = EXPLORE_END, symbols: tuple[str, ...] = ()) -> DataFrame:
    """LOESS curve of daily volume on an 80-point grid over the explore range."""
    b = explore_bars(spark, data_dir, start, end, symbols).select("contract_id", "date", "volume")
    return smoothing.loess_grid(b, ("contract_id",), "date", "volume", 0.75, 80)


def explore_price_line(spark: SparkSession, data_dir: str, start: str = EXPLORE_START,
                       end: str = EXPLORE_END, symbols: tuple[str, ...] = ()) -> DataFrame:
    """Close, volume and LOESS overlay per bar of the explore range."""
    b = explore_bars(spark, data_dir, start, end, symbols).select("contract_id", "symbol", "date", "close", "volume")
    return smoothing.loess_rows(b, ("contract_id",), "date", "close", 0.75)


def infer_periods(spark: SparkSession, data_dir: str, start: str = EXPLORE_START, end: str = EXPLORE_END) -> DataFrame:
    """Seasonal frequency and trend window per contract over the explore range."""
    return periods.infer_periods(explore_bars(spark, data_dir, start, end).select("contract_id", "date"))


def trend_regression_log_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log close on a day trend and month per contract, fitted at every bar."""
    b = clean_bars(spark, data_dir).select("contract_id", "date", "close")
    return regression.trend_with_month(b, "contract_id", "date", "close", log=True)


def stl_decompose(spark: SparkSession, data_dir: str, start: str = EXPLORE_START, end: str = EXPLORE_END,
                  symbols: tuple[str, ...] = ()) -> DataFrame:
    """Robust STL of close per contract over the explore range, with the
    frequency and trend window inferred from each contract's calendar."""
    from barflow.operators import decomposition

    b = explore_bars(spark, data_dir, start, end, symbols).select("contract_id", "date", "close")
    return decomposition.decompose(b, periods.infer_periods(b.select("contract_id", "date")))


def anomaly_flags(spark: SparkSession, data_dir: str, start: str = EXPLORE_START, end: str = EXPLORE_END,
                  symbols: tuple[str, ...] = ()) -> DataFrame:
    """Anomalous closes from STL remainders with interquartile fences (alpha 0.05),
    at most 20% of rows per contract, with the normal band."""
    from barflow.operators import decomposition

    # Fences and flags both read the decomposition.
    return decomposition.anomalies(materialize(stl_decompose(spark, data_dir, start, end, symbols), "decomposition"))


def explore_symbol_views(spark: SparkSession, data_dir: str, start: str = EXPLORE_START,
                         end: str = EXPLORE_END, symbols: tuple[str, ...] = ()) -> DataFrame:
    """The explore tab for every contract, or those of ``symbols``, in one long table.

    ``view`` is 'price' (close with its LOESS smooth), 'volume' (the
    80-point LOESS volume curve), 'stl' (season, trend, remainder) or
    'anomaly' (flag and band); unused columns are null.
    """
    from pyspark.sql import functions as F

    price = explore_price_line(spark, data_dir, start, end, symbols).select(
        "contract_id", F.lit("price").alias("view"), "date", F.lit(None).cast("int").alias("k"),
        F.col("close").alias("value"), F.col("smooth").alias("fit"))
    volume = loess_volume_curve(spark, data_dir, start, end, symbols).select(
        "contract_id", F.lit("volume").alias("view"), F.date_from_unix_date(F.round("x").cast("int")).alias("date"),
        "k", F.col("x").alias("value"), F.col("volume_fit").alias("fit"))
    anom = materialize(anomaly_flags(spark, data_dir, start, end, symbols), "anomalies")
    stl_rows = anom.select("contract_id", F.lit("stl").alias("view"), "date", F.lit(None).cast("int").alias("k"),
                           F.col("observed").alias("value"), F.col("trend").alias("fit"), "season", "remainder")
    flags = anom.select("contract_id", F.lit("anomaly").alias("view"), "date", F.lit(None).cast("int").alias("k"),
                        F.col("observed").alias("value"), F.lit(None).cast("double").alias("fit"),
                        "anomaly", "recomposed_lo", "recomposed_hi")
    return (price.unionByName(volume, allowMissingColumns=True).unionByName(stl_rows, allowMissingColumns=True)
            .unionByName(flags, allowMissingColumns=True))
