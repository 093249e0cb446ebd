"""Side tables of the price study: multi-commodity prices, sugar supply
balances and macro indicators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.numbers import strip
from barflow.session import ship_package

# Price columns of the compiled commodity sheet, in sheet order.
COMMODITIES = ["raw_sugar", "white_sugar", "ethanol", "corn", "soybean", "wheat", "coffee", "cotton", "brent",
               "usd_brl"]

# Energy markets paired with raw sugar for scatter analysis.
ENERGY = ["brent", "ethanol"]

# Attributes whose share of total distribution is reported.
DISTRIBUTION_PARTS = ["exports", "human_consumption", "other_consumption", "ending_stocks"]


def unpivot_prices(sheet: DataFrame, columns=COMMODITIES) -> DataFrame:
    """Long rows (price_date, commodity, price), one per distinct non-null price."""
    long = sheet.unpivot("price_date", list(columns), "commodity", "price")
    return (long.where(F.col("price").isNotNull())
            .select("price_date", F.lower("commodity").alias("commodity"), "price").distinct())


def daily_price_panel(long: DataFrame, columns=COMMODITIES) -> DataFrame:
    """One row per date with the mean price of each commodity as a column."""
    return long.groupBy("price_date").pivot("commodity", list(columns)).agg(F.avg("price"))


def correlation_matrix(panel: DataFrame, columns=COMMODITIES) -> DataFrame:
    """Pearson correlation of price levels for every unordered pair of columns.

    Each date row is expanded into its (fixed, 45 for ten columns) pairs
    with both prices present, then one narrow aggregation per pair runs
    with a map-side partial step.  Null with fewer than two shared dates or
    when either side is constant.
    """
    names = sorted(columns)
    pairs = F.array(*[F.struct(F.lit(a).alias("commodity_a"), F.lit(b).alias("commodity_b"),
                               F.col(a).alias("pa"), F.col(b).alias("pb"))
                      for a, b in combinations(names, 2)])
    long = panel.select(F.inline(pairs)).where(F.col("pa").isNotNull() & F.col("pb").isNotNull())
    agg = long.groupBy("commodity_a", "commodity_b").agg(
        F.count(F.lit(1)).alias("n_days"), F.covar_pop("pa", "pb").alias("_c"),
        F.var_pop("pa").alias("_va"), F.var_pop("pb").alias("_vb"))
    all_pairs = panel.sparkSession.createDataFrame(list(combinations(names, 2)), "commodity_a string, commodity_b string")
    out = all_pairs.join(agg, ["commodity_a", "commodity_b"], "left")
    n = F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint")
    corr = F.when((n >= 2) & (F.col("_va") > 0) & (F.col("_vb") > 0), F.col("_c") / F.sqrt(F.col("_va") * F.col("_vb")))
    return out.select("commodity_a", "commodity_b", n.alias("n_days"), corr.alias("corr"))


def energy_pairs(panel: DataFrame, sugar: str = "raw_sugar", energy=ENERGY) -> DataFrame:
    """Same-day (sugar, energy) price pairs where both prices exist."""
    pairs = F.array(*[F.struct(F.lit(e).alias("energy"), F.col(e).alias("energy_price")) for e in energy])
    return (panel.select("price_date", F.col(sugar).alias("sugar"), F.inline(pairs))
            .where(F.col("sugar").isNotNull() & F.col("energy_price").isNotNull())
            .select("price_date", "energy", "sugar", "energy_price"))


def clean_supply(balance: DataFrame) -> DataFrame:
    """Trim country names, count repeated rows once and average conflicting
    non-null values per country, market year and attribute."""
    trimmed = balance.select(strip(F.col("country")).alias("country"), "market_year", "attribute", "unit", "value")
    return (trimmed.distinct().groupBy("country", "market_year", "attribute")
            .agg(F.avg("value").alias("value")))


def _wide_supply(clean: DataFrame, attributes) -> DataFrame:
    return clean.groupBy("country", "market_year").pivot("attribute", list(attributes)).agg(F.first("value"))


def world_balance(clean: DataFrame) -> DataFrame:
    """World production, consumption, trade and stocks per market year."""
    wide = _wide_supply(clean, ["total_production", "total_consumption", "imports", "exports", "ending_stocks"])
    agg = wide.groupBy("market_year").agg(
        F.countDistinct("country").alias("n_countries"),
        F.sum("total_production").alias("production"), F.sum("total_consumption").alias("consumption"),
        F.sum("imports").alias("imports"), F.sum("exports").alias("exports"),
        F.sum("ending_stocks").alias("ending_stocks"))
    cons = F.col("consumption")
    return agg.select("market_year", "n_countries", "production", "consumption", "imports", "exports",
                      "ending_stocks", (F.col("production") - cons).alias("surplus"),
                      F.when(cons != 0, F.col("ending_stocks") / cons).alias("stock_to_use"))


def stock_to_use(clean: DataFrame) -> DataFrame:
    """Stock-to-use ratio and production surplus per country and market year."""
    wide = _wide_supply(clean, ["ending_stocks", "total_consumption", "total_production"])
    cons = F.col("total_consumption")
    return wide.select("country", "market_year",
                       F.when(cons != 0, F.col("ending_stocks") / cons).alias("stock_to_use"),
                       (F.col("total_production") - cons).alias("surplus"))


def distribution_shares(clean: DataFrame, parts=DISTRIBUTION_PARTS) -> DataFrame:
    """Shares of exports, consumption and ending stocks in total distribution."""
    wide = _wide_supply(clean, ["total_distribution", *parts])
    total = F.col("total_distribution")
    rows = F.array(*[F.struct(F.lit(p).alias("attribute"), F.col(p).alias("value")) for p in parts])
    return (wide.where(total.isNotNull() & (total != 0))
            .select("country", "market_year", total.alias("_total"), F.inline(rows))
            .where(F.col("value").isNotNull())
            .select("country", "market_year", "attribute", "value", (F.col("value") / F.col("_total")).alias("share")))


def macro_growth(macro: DataFrame) -> DataFrame:
    """Yearly GDP and population growth per country.

    Repeated rows count once and several values for a year are averaged; a
    rate needs the previous calendar year with a non-zero value.
    """
    yearly = (macro.select("country", "year", "gdp", "population").distinct()
              .groupBy("country", "year").agg(F.avg("gdp").alias("gdp"), F.avg("population").alias("population")))
    w = Window.partitionBy("country").orderBy("year")
    prev_year = F.lag("year").over(w)

    def growth(c):
        prev = F.lag(c).over(w)
        return F.when((prev_year == F.col("year") - 1) & prev.isNotNull() & (prev != 0) & F.col(c).isNotNull(),
                      F.col(c) / prev - 1)

    return yearly.select("country", "year", "gdp", "population", growth("gdp").alias("gdp_growth"),
                         growth("population").alias("population_growth"))


def monthly_price_rows(monthly: DataFrame) -> DataFrame:
    """Long rows (price_date, commodity, price) of the monthly averages, one per distinct non-null price."""
    return monthly.where(F.col("price").isNotNull()).select(F.col("month").alias("price_date"), "commodity", "price").distinct()


def annual_price_drivers(long_prices: DataFrame, world: DataFrame, growth: DataFrame) -> DataFrame:
    """One row per year: mean raw sugar price and its candidate drivers.

    Prices are yearly means of the rows given; supply terms come from the
    world balance of the same market year; growth rates are averaged over
    countries (GDP is in local currencies, so levels are not summed).
    """
    yearly = (long_prices.groupBy(F.year("price_date").alias("year"))
              .pivot("commodity", ["raw_sugar", "brent", "ethanol", "usd_brl"]).agg(F.avg("price")))
    macro = growth.groupBy("year").agg(F.avg("gdp_growth").alias("gdp_growth"),
                                       F.avg("population_growth").alias("population_growth"))
    supply = world.select(F.col("market_year").alias("year"), "surplus", "stock_to_use")
    return (yearly.join(supply, "year", "left").join(macro, "year", "left")
            .select("year", F.col("raw_sugar").alias("sugar_price"), "surplus", "stock_to_use", "brent", "ethanol",
                    "usd_brl", "gdp_growth", "population_growth"))


PRICE_DRIVERS = ["surplus", "stock_to_use", "brent", "ethanol", "usd_brl", "gdp_growth", "population_growth"]


def price_driver_regression(drivers: DataFrame, features=PRICE_DRIVERS) -> DataFrame:
    """Least squares of the annual sugar price on its drivers.

    Uses ``pyspark.ml`` linear regression (normal-equation solver, so the
    fit is distributed over the rows) on years where every term is known.
    Returns one row per term with its coefficient and standard error, plus
    the fit's R-squared and row count.  With too few years for a fit these are
    null beside the count.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    complete = drivers.na.drop(subset=["sugar_price", *features])
    spark = drivers.sparkSession
    schema = "term string, coefficient double, std_error double, r2 double, n_years bigint"
    n = complete.count()
    if n <= len(features) + 1:
        return spark.createDataFrame([(term, None, None, None, n) for term in [*features, "intercept"]], schema)
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(complete)
    model = LinearRegression(featuresCol="features", labelCol="sugar_price", solver="normal").fit(assembled)
    summary = model.summary
    errors = list(summary.coefficientStandardErrors)
    rows = [(f, float(c), float(e), float(summary.r2), n) for f, c, e in zip(features, model.coefficients, errors)]
    rows.append(("intercept", float(model.intercept), float(errors[-1]), float(summary.r2), n))
    return spark.createDataFrame(rows, schema)


def best_subsets(years: pd.DataFrame, features: Sequence[str], price: str, at: dict[str, float]) -> pd.DataFrame:
    """Least squares of ``price`` on every non-empty set of ``features``.

    One moment matrix of the standardised columns serves all fits.  The error
    of a year left out follows from its residual and its leverage, so no fit is
    repeated: ``e / (1 - h)``, which exists unless the year alone fixes a term.
    """
    x, y = years[list(features)].to_numpy("float64"), years[price].to_numpy("float64")
    n, out = len(y), []
    if n:
        entered = np.array([at.get(f, last) for f, last in zip(features, x[-1])])
        centre, spread = x.mean(0), x.std(0)
        spread[spread <= 1e-12 * np.abs(centre)] = np.inf  # a constant driver can't be told from the intercept
        x, entered = np.c_[np.ones(n), (x - centre) / spread], np.r_[1.0, (entered - centre) / spread]
        moments, towards = x.T @ x, x.T @ y
    for size in range(1, len(features) + 1):
        for chosen in combinations(range(len(features)), size):
            loo = predicted = None
            on = [0, *(i + 1 for i in chosen)]
            if n > size and np.linalg.matrix_rank(own := moments[np.ix_(on, on)], hermitian=True, tol=1e-10 * n) == size + 1:
                inverse = np.linalg.inv(own)
                fit = inverse @ towards[on]
                predicted = float(entered[on] @ fit)
                left = 1 - np.einsum("ij,jk,ik->i", x[:, on], inverse, x[:, on])
                if (left > 1e-9).all():
                    loo = float(np.sqrt(np.mean(((y - x[:, on] @ fit) / left) ** 2)))
            out.append(("+".join(sorted(features[i] for i in chosen)), n, loo, predicted))
    out.sort(key=lambda r: (r[2] is None, r[2] or 0.0, r[0].encode()))
    return pd.DataFrame([(d, n, loo, rank + 1, p) for rank, (d, n, loo, p) in enumerate(out)],
                        columns=["drivers", "n_years", "loo_rmse", "price_rank", "predicted_price"])


def price_driver_models(drivers: DataFrame, at: dict[str, float] | None = None, features=PRICE_DRIVERS) -> DataFrame:
    """Every combination of price drivers, ranked by its error on years left out, with a forecast.

    ``at`` holds the driver values to forecast for; drivers that it lacks take
    those of the latest complete year.  The yearly rows fit in one task: there is
    one for each year.
    """
    def run(own: pd.DataFrame) -> pd.DataFrame:
        return best_subsets(own.drop(columns="all").dropna().sort_values("year"), features, "sugar_price", at or {})

    rows = drivers.select("year", "sugar_price", *features)
    none = drivers.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields])
    ship_package(drivers.sparkSession)
    # The empty row keeps the group where no year is known.
    return rows.unionByName(none).withColumn("all", F.lit(1)).groupBy("all").applyInPandas(
        run, "drivers string, n_years long, loo_rmse double, price_rank int, predicted_price double")
