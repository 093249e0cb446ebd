"""Checks and casts for numeric text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point with digits after it.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def plain_decimal(text: Column) -> Column:
    """The field as a double, or null when empty, NA or not a plain decimal number."""
    return F.when(F.regexp_like(text, F.lit(PLAIN_DECIMAL)), text.cast("double"))


# White space removed around names and fields: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def strip(text: Column) -> Column:
    """Remove white space at both ends."""
    return F.btrim(text, F.lit(WHITESPACE))
