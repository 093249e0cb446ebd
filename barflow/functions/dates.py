"""Date parsing and calendar terms as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month, day and year separated by '/' or '-'; the year has two or four digits.
MDY_PATTERN = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})$"

# English three-letter month and weekday labels (weekday 1 is Sunday).
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# Two-digit years from 69 up are 19yy, below 69 they are 20yy.
TWO_DIGIT_PIVOT = 69


def parse_mdy(text: Column) -> Column:
    """Parse month-day-year text such as 7/1/2021, 07/01/2021, 7-1-2021 or 7/1/21.

    Surrounding white space is ignored.  Anything else, and impossible
    calendar dates such as 2/30/2021, give null.
    """
    s = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    parts = F.split(s, "[/-]", -1)
    month, day, year = parts[0], parts[1], parts[2]
    yy = year.cast("int")
    full_year = (F.when(F.length(year) == 4, yy)
                 .when(yy >= TWO_DIGIT_PIVOT, yy + 1900)
                 .otherwise(yy + 2000))
    iso = F.format_string("%04d-%02d-%02d", full_year, month.cast("int"), day.cast("int"))
    return F.when(F.regexp_like(s, F.lit(MDY_PATTERN)), F.try_to_date(iso, "yyyy-MM-dd"))


def as_date(col: Column, fmt: str | None = None) -> Column:
    """ISO or explicit-format conversion to a date; null when it does not parse."""
    return F.try_to_date(col) if fmt is None else F.try_to_date(col, fmt)


def shift_date(col: Column, days: int = 0, weeks: int = 0) -> Column:
    """The date moved back by ``days`` plus ``weeks`` weeks."""
    return F.date_sub(col, days + 7 * weeks)


def epoch_days(col: Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(col.cast("date"))


def month_label(col: Column) -> Column:
    """'Jan' ... 'Dec'."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), F.month(col))


def weekday_number(col: Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(col)


def weekday_label(col: Column) -> Column:
    """'Sun' ... 'Sat'."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_LABELS]), F.dayofweek(col))


def week_number(col: Column) -> Column:
    """Seven-day blocks counted from 1 January: 1 January is week 1, 31 December week 53.

    This is not the ISO week (``weekofyear``), under which 2021-01-01 is week 53.
    """
    return (F.floor((F.dayofyear(col) - 1) / 7) + 1).cast("int")


def log_value(col: Column) -> Column:
    """Natural log, null for values of zero or less."""
    return F.when(col > 0, F.log(col))


def calendar_columns(date_col: str = "date") -> list[Column]:
    """Calendar terms for a date column, as used by regressions and seasonal views."""
    d = F.col(date_col)
    return [
        epoch_days(d).alias("epoch_day"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_label(d).alias("month_label"),
        weekday_number(d).alias("weekday"),
        weekday_label(d).alias("weekday_label"),
        week_number(d).alias("week"),
    ]


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0-23) of a timestamp, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR), F.lit(24)).cast("int")
