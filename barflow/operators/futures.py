"""Series and figures across the dated contracts of a market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARKET = ["exchange", "commodity"]


def front_contracts(bars: DataFrame, contracts: DataFrame) -> DataFrame:
    """The live contract with the earliest expiry per market and date, ties to the smaller id.

    A contract is live from its first to its last bar, but not after expiry.
    Every contract is spread over its live days, which the calendar bounds, so
    the choice is one map-side minimum per market and date.
    """
    lives = bars.groupBy("contract_id").agg(F.min("date").alias("first"), F.max("date").alias("last")).join(
        contracts.where(F.col("expiry").isNotNull()).select(*MARKET, "contract_id", "expiry"), "contract_id")
    end = F.least("last", "expiry")
    days = lives.where(F.col("first") <= end).select(*MARKET, "contract_id", "expiry", F.explode(F.sequence("first", end)).alias("date"))
    front = days.groupBy(*MARKET, "date").agg(F.min(F.struct("expiry", "contract_id")).alias("front"))
    return front.select(*MARKET, "date", F.col("front.contract_id").alias("contract_id"))


def front_month(bars: DataFrame, contracts: DataFrame) -> DataFrame:
    """One continuous series per market from the closes of its front contracts.

    At a roll the earlier closes are multiplied by the new contract's close over
    the old one's, both on the day before the roll; by 1 if the new contract has
    no bar there or one of the two closes isn't above 0.  ``adj_close`` has the
    ratios of all later rolls; closes from the last roll on stay as they are.
    """
    closes = bars.select("contract_id", "date", "close")
    order = Window.partitionBy(*MARKET).orderBy("date")
    rows = front_contracts(bars, contracts).join(closes, ["contract_id", "date"]).select(
        "*", *[F.lag(c).over(order).alias(f"old_{c}") for c in ("contract_id", "date", "close")])
    is_roll = F.coalesce(F.col("old_contract_id") != F.col("contract_id"), F.lit(False))
    # Only a roll looks up the new contract on the day before; other rows have no date to match.
    before = closes.select("contract_id", F.col("date").alias("roll_date"), F.col("close").alias("new_close"))
    rows = rows.withColumn("is_roll", is_roll).withColumn("roll_date", F.when(F.col("is_roll"), F.col("old_date"))).join(
        before, ["contract_id", "roll_date"], "left")
    ratio = F.when((F.col("new_close") > 0) & (F.col("old_close") > 0), F.col("new_close") / F.col("old_close")).otherwise(1.0)
    later = Window.partitionBy(*MARKET).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("ratio", ratio).select(
        *MARKET, "date", "contract_id", "close", "is_roll",
        (F.col("close") * F.coalesce(F.product("ratio").over(later), F.lit(1.0))).alias("adj_close"))


def performance(bars: DataFrame, keys: list[str], time: str = "date", price: str = "close") -> DataFrame:
    """Return, volatility and worst fall of every series over the rows given, ranked by return.

    Prices of 0 or less are left out.  ``volatility`` is the sample deviation of
    log changes, null with fewer than two of them; ``max_drawdown`` is the
    largest fall from an earlier price, as a share of it.
    """
    order = Window.partitionBy(*keys).orderBy(time)
    p = F.col(price)
    rows = bars.where(p > 0).select(*keys, time, price, F.log(p / F.lag(price).over(order)).alias("change"),
                                    (1 - p / F.max(price).over(order)).alias("fall"))
    out = rows.groupBy(*keys).agg(
        F.min(time).alias("first_date"), F.max(time).alias("last_date"), F.count(F.lit(1)).alias("n_bars"),
        (F.max_by(price, time) / F.min_by(price, time) - 1).alias("total_return"),
        F.when(F.count("change") > 1, F.stddev_samp("change")).alias("volatility"), F.max("fall").alias("max_drawdown"))
    return out.withColumn("return_rank", F.row_number().over(Window.orderBy(F.desc("total_return"), *keys)))
