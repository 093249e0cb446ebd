"""Calendar features and regressors for bar panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.contrasts import calendar_design
from barflow.functions.dates import calendar_columns, log_value


def calendar_features(bars: DataFrame, keys=("contract_id",), time: str = "date",
                      value: str = "close") -> DataFrame:
    """Epoch day, year, quarter, month and weekday (with labels), week of year
    and the log of ``value`` for every bar."""
    return bars.select(*keys, time, *calendar_columns(time), log_value(F.col(value)).alias(f"log_{value}"))


def design_matrix(bars: DataFrame, keys=("contract_id",), time: str = "date") -> DataFrame:
    """Day trend plus ordered-factor contrasts of weekday and month per bar."""
    return bars.select(*keys, time, *calendar_design(F.col(time)))
