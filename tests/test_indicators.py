"""Indicator worked vectors and invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.operators import indicators as ind

ROWS = [  # open, high, low, close, volume
    (10, 12, 10, 11, 100), (11, 13, 11, 12, 200), (12, 13, 9, 11, 100), (11, 14, 9, 13, 300),
    (13, 15, 11, 13, 200), (13, 14, 10, 12, 100), (12, 15, 12, 15, 400), (14, 17, 13, 15, 200),
]
EXPECTED = {  # row: (sma, ema, dema, evwma, lower, mid, upper)
    3: (11.333333, 11.333333, None, 11.0, 10.390524, 11.333333, 12.276142),
    4: (12.0, 11.888889, None, 12.0, 10.723858, 11.666667, 12.609476),
    5: (12.333333, 12.259259, 12.691358, 12.333333, 10.367007, 12.0, 13.632993),
    6: (12.666667, 12.172840, 12.403292, 12.277778, 11.390524, 12.333333, 13.276142),
    7: (13.333333, 13.115226, 13.897119, 13.833333, 11.367007, 13.0, 14.632993),
    8: (14.0, 13.743484, 14.683585, 14.166667, 11.172228, 13.666667, 16.161105),
}


def panel(spark, symbol="A", rows=ROWS, start=dt.date(2021, 1, 4)):
    data = [(symbol, start + dt.timedelta(days=i), *map(float, r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "symbol string, date date, open double, high double, low double, "
                                       "close double, volume double")


def compute(df):
    out = ind.bollinger(ind.sma(df, ("symbol",), "date", "close", (3,)), ("symbol",), "date", 3, 2.0)
    out = ind.recursive_averages(out, ("symbol",), "date", "close", "volume", ns=(3,))
    return out.withColumn("direction", ind.direction())


def test_worked_vector(spark):
    rows = compute(panel(spark)).orderBy("date").collect()
    for i, r in enumerate(rows, start=1):
        got = (r["sma_3"], r["ema_3"], r["dema_3"], r["evwma_3"], r["bb_lower"], r["bb_mid"], r["bb_upper"])
        want = EXPECTED.get(i, (None,) * 7)
        for g, w in zip(got, want):
            if w is None:
                assert g is None or g != g
            else:
                assert g == pytest.approx(w, abs=1e-6)
    assert [r["direction"] for r in rows] == ["up", "up", "down", "up", "down", "down", "up", "up"]


def test_series_do_not_interact_and_order_does_not_matter(spark):
    one = compute(panel(spark)).where("symbol = 'A'").orderBy("date").collect()
    other_rows = [(r[3], r[1] + 3, r[2] - 1, r[0], r[4] * 2) for r in ROWS]
    both = panel(spark).unionByName(panel(spark, "B", other_rows)).repartition(5).orderBy(F.rand(7))
    mixed = compute(both).where("symbol = 'A'").orderBy("date").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in mixed]


def test_future_rows_do_not_change_past(spark):
    short = compute(panel(spark, rows=ROWS[:6])).orderBy("date").collect()
    full = compute(panel(spark)).orderBy("date").collect()[:6]
    assert [tuple(r) for r in short] == [tuple(r) for r in full]


def test_short_series_gives_nulls(spark):
    rows = compute(panel(spark, rows=ROWS[:2])).collect()
    assert all(r["sma_3"] is None and r["ema_3"] != r["ema_3"] or r["ema_3"] is None for r in rows)


def test_evwma_carries_value_through_zero_volume(spark):
    rows = [(10, 11, 9, 10, 0), (10, 11, 9, 11, 0), (10, 11, 9, 12, 0), (10, 11, 9, 13, 0), (10, 11, 9, 14, 5)]
    out = ind.recursive_averages(panel(spark, rows=rows), ("symbol",), "date", "close", "volume", ns=(3,),
                                 kinds=("evwma",)).orderBy("date").collect()
    assert [r["evwma_3"] for r in out][2:] == [12.0, 12.0, 14.0]


def test_candle_patterns(spark):
    rows = [(10, 10.5, 7, 10.4, 1),   # hammer: body 0.4, lower wick 3, upper wick 0.1
            (10, 11, 9.5, 11, 1), (10.5, 12, 10, 12, 1), (11, 13, 10.8, 13, 1)]  # soldiers end on row 4
    out = ind.candle_patterns(panel(spark, rows=rows), ("symbol",), "date").collect()
    got = sorted((r["date"].day, r["pattern"]) for r in out)
    assert (4, "hammer") in got and (7, "three_white_soldiers") in got


def test_crossovers(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2021, 1, d), a, b) for d, a, b in [(1, 1.0, 2.0), (2, 3.0, 2.0), (3, 2.0, 2.0), (4, 1.0, 2.0),
                                                          (5, 2.0, 2.0)]],
        "symbol string, date date, a double, b double")
    out = ind.crossovers(df, ("symbol",), "date", [("ab", "a", "b")]).orderBy("date").collect()
    assert [(r["date"].day, r["direction"]) for r in out] == [(2, "up"), (4, "down")]
