"""Jobs that compare contracts and test forecasts and trading rules on their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import backtest, futures
from barflow.operators.series import date_range
from barflow.plans.bars import clean_bars
from barflow.plans.forecast import LASSO_PENALTY
from barflow.plans.indicators import VIEW_END, VIEW_START, ma_crossover_signals
from barflow.session import materialize
from barflow.sources.tables import read_table


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bars, parsed once for jobs that read them several times."""
    return materialize(clean_bars(spark, data_dir).select("contract_id", "symbol", "date", "open", "close"), "clean-bars")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the calendar lasso and of the last close, for every month of every contract."""
    return backtest.walk_forward_lasso(stored_bars(spark, data_dir), penalty=LASSO_PENALTY)


def front_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A continuous front-month series per market, adjusted at each roll."""
    return futures.front_month(stored_bars(spark, data_dir), read_table(spark, data_dir, "contracts"))


def futures_performance_comparison(spark: SparkSession, data_dir: str, start: str = VIEW_START, end: str = VIEW_END) -> DataFrame:
    """All contracts ranked by their return between two dates, both included."""
    rows = date_range(clean_bars(spark, data_dir), start, end).select("contract_id", "symbol", "date", "close")
    return futures.performance(rows, ["contract_id", "symbol"])


def crossover_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that follow the close across its 20-row average, with their profit per contract."""
    signals = ma_crossover_signals(spark, data_dir).where(F.col("pair") == "close_sma20")
    trades = backtest.crossover_trades(signals, clean_bars(spark, data_dir).select("contract_id", "date", "open"))
    terms = read_table(spark, data_dir, "contracts").select("contract_id", "symbol", "multiplier")
    profit = (F.col("exit_price") - F.col("entry_price")) * F.col("multiplier")
    return trades.join(terms, "contract_id").select("contract_id", "symbol", "entry_date", "entry_price", "exit_date", "exit_price",
                                                    profit.alias("profit"))
