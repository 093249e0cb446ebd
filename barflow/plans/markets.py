"""Jobs over the commodity price sheet, the supply balance and macro tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import markets as mk
from barflow.sources.tables import read_table


def unpivot_commodity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide price sheet as long (date, commodity, price) rows."""
    return mk.unpivot_prices(read_table(spark, data_dir, "commodity_prices"))


def commodity_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlation of daily price levels among the ten markets."""
    return mk.correlation_matrix(mk.daily_price_panel(unpivot_commodity_prices(spark, data_dir)))


def sugar_energy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day raw sugar prices paired with brent and with ethanol."""
    return mk.energy_pairs(mk.daily_price_panel(unpivot_commodity_prices(spark, data_dir)))


def clean_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.clean_supply(read_table(spark, data_dir, "supply_balance"))


def supply_balance_world_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """World sugar balance per market year with surplus and stock-to-use."""
    return mk.world_balance(clean_supply(spark, data_dir))


def stock_to_use_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-to-use and surplus per country and market year."""
    return mk.stock_to_use(clean_supply(spark, data_dir))


def country_attribute_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of each country's total distribution by destination."""
    return mk.distribution_shares(clean_supply(spark, data_dir))


def macro_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDP and population growth per country and year."""
    return mk.macro_growth(read_table(spark, data_dir, "macro_indicators"))


def yearly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sugar price and its drivers per year, prices from the monthly averages with their longer history."""
    return mk.annual_price_drivers(mk.monthly_price_rows(read_table(spark, data_dir, "monthly_prices")),
                                   supply_balance_world_by_year(spark, data_dir), macro_growth_rates(spark, data_dir))


def sugar_price_macro_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual raw sugar price explained by supply surplus, stock-to-use, energy
    prices, USD/BRL and GDP and population growth."""
    return mk.price_driver_regression(yearly_drivers(spark, data_dir))


def sugar_price_driver_forecast(spark: SparkSession, data_dir: str, at: dict[str, float] | None = None) -> DataFrame:
    """All combinations of the price drivers by out-of-sample error, with the price forecast for ``at``."""
    return mk.price_driver_models(yearly_drivers(spark, data_dir), at)
