"""Consistency checks and coverage summaries for clean bar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.sources.feeds import VALUE_COLUMNS


def integrity_violations(bars: DataFrame, keys: tuple[str, ...] = ("contract_id",),
                         time: str = "date") -> DataFrame:
    """One row per bar and broken rule; bars breaking none are absent.

    Rules: ``high_below_low``, ``open_outside``, ``close_outside``,
    ``nonpositive_price`` and ``negative_count``.  A narrow projection
    followed by an explode: no shuffle.
    """
    o, h, l, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    rules = [
        ("high_below_low", h < l),
        ("open_outside", (o < l) | (o > h)),
        ("close_outside", (c < l) | (c > h)),
        ("nonpositive_price", (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0)),
        ("negative_count", (F.col("volume") < 0) | (F.col("open_interest") < 0)),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    return (bars.select(*keys, time, F.explode(broken).alias("rule")))


def delivery_conflicts(kept: DataFrame) -> DataFrame:
    """Contract-days whose delivered rows disagree, with the file whose values win.

    ``n_files`` counts files holding the day, ``n_versions`` distinct value
    tuples; the winner follows the clean-bar rule (latest delivery, then
    larger file id, then larger line number).  One aggregation with a
    map-side partial step.
    """
    values = F.struct(*VALUE_COLUMNS)
    winner = F.struct("delivered_at", "file_id", "line_no")
    grouped = kept.groupBy("contract_id", "date").agg(
        F.countDistinct("file_id").alias("n_files"),
        F.countDistinct(values).alias("n_versions"),
        F.max(winner).alias("w"),
    )
    return (grouped.where(F.col("n_versions") > 1)
            .select("contract_id", "date", "n_files", "n_versions",
                    F.col("w.file_id").alias("winning_file_id")))


def coverage_summary(bars: DataFrame, key: str = "contract_id", time: str = "date") -> DataFrame:
    """First and last bar, bar count and weekdays with no bar per series.

    Weekdays between two dates are counted in closed form, so nothing is
    exploded over the calendar: missing = weekdays(first..last) - weekday bars.
    """
    d = F.col(time)
    is_weekday = F.dayofweek(d).between(2, 6)
    agg = bars.groupBy(key).agg(
        F.max("symbol").alias("symbol"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        F.sum(F.when(is_weekday, 1).otherwise(0)).alias("weekday_bars"),
    )
    return agg.select(key, "symbol", "first_date", "last_date", "n_bars",
                      (weekdays_between(F.col("first_date"), F.col("last_date")) - F.col("weekday_bars"))
                      .cast("bigint").alias("missing_weekdays"))


def weekdays_between(start, end):
    """Number of Monday-to-Friday dates from ``start`` to ``end`` inclusive."""
    # Days since a Monday: 1970-01-05 was a Monday.
    s = F.unix_date(start) - 4
    e = F.unix_date(end) - 4

    def upto(x):
        # Weekdays in Monday-based days 0..x, counting full weeks then the rest.
        weeks = F.floor((x + 1) / 7)
        rest = (x + 1) - weeks * 7
        return weeks * 5 + F.least(rest, F.lit(5))

    return upto(e) - upto(s - 1)


def bar_versions(kept: DataFrame) -> DataFrame:
    """Each contract and date's successive values, with the time from and until which they held.

    A file gives one bar per date, from its largest line number.  Of files
    delivered at the same time the one with the largest id counts.  Deliveries
    that repeat the values before them continue a version; values that return
    after a change are a new one.
    """
    day = ["contract_id", "date"]
    values = F.struct(*VALUE_COLUMNS)
    last = kept.groupBy(*day, "delivered_at").agg(F.max(F.struct("file_id", "line_no", values.alias("bar"))).alias("w"))
    order = Window.partitionBy(*day).orderBy("delivered_at")
    changed = last.withColumn("before", F.lag("w.bar").over(order)).where(~F.col("before").eqNullSafe(F.col("w.bar")))
    return changed.select(*day, F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(order).alias("valid_to"),
                          F.col("w.file_id").alias("file_id"), "w.bar.*")
