"""barflow: price and volume time-series analytics on Spark.

Raw vendor bar feeds and trade message logs become clean OHLCV tables; on
top of them sit technical indicators, calendar diagnostics, smoothing and
decomposition, and multi-model forecasts.  Every operator takes and returns
Spark DataFrames and works on any number of series at once.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
