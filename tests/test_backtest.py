"""Walk-forward fits and crossover trades on small made-up series."""

import datetime as dt
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators import backtest, forecasting, futures

D = dt.date


def test_each_month_equals_a_fit_on_the_rows_before_it(spark):
    rng = np.random.default_rng(3)
    days = [D(2020, 1, 1) + dt.timedelta(days=i) for i in range(800)]
    rows = [(1, d, 100 + 0.02 * i + 5 * np.sin(d.month) + d.weekday() + rng.standard_normal()) for i, d in enumerate(days) if d.weekday() < 5]
    rows += [(2, d, 7.0) for d in days[:420]] + [(3, D(2021, 5, 1), 1.0)]
    rows += [(1, D(2022, 3, 12), 90.0)]  # the series' first Saturday: its month isn't judged
    bars = spark.createDataFrame([(k, d, float(v)) for k, d, v in rows], "contract_id long, date date, close double").cache()
    found = {(r["contract_id"], r["month"]): r for r in backtest.walk_forward_lasso(bars).collect()}
    months = {(k, d.replace(day=1)) for k, d, _ in rows}
    assert {m for k, m in found if k == 1} == {m for k, m in months if k == 1 and D(2021, 1, 1) <= m < D(2022, 3, 1)}
    assert {m for k, m in found if k == 2} == {D(2021, 1, 1), D(2021, 2, 1)} and 3 not in {k for k, _ in found}
    for key in [(1, D(2021, 1, 1)), (1, D(2021, 8, 1)), (1, D(2022, 2, 1)), (2, D(2021, 2, 1))]:
        own = bars.where(F.col("contract_id") == key[0])
        train, test = own.where(F.col("date") < key[1]), own.where(F.trunc("date", "month") == key[1])
        predicted = forecasting.predict_lasso(test, forecasting.fit_lasso(train)).collect()
        last = max(train.collect(), key=lambda r: r["date"])["close"]
        r = found[key]
        assert (r["n_train"], r["n_test"]) == (train.count(), len(predicted))
        assert r["mae_lasso"] == pytest.approx(mean(abs(p["close"] - p["prediction"]) for p in predicted), rel=1e-7, abs=1e-9)
        assert r["mae_naive"] == pytest.approx(mean(abs(p["close"] - last) for p in predicted))


def test_signals_pair_into_trades(spark):
    bars = [(k, D(2021, 1, d), 10.0 * d) for k in (1, 2, 3, 4) for d in range(1, 9)]
    signals = [(1, 1, "down"), (1, 2, "up"), (1, 3, "up"), (1, 5, "down"), (1, 6, "down"), (1, 7, "up"),  # the last stays open
               (2, 2, "up"), (2, 8, "down"),  # can't be sold any more
               (3, 8, "up"),  # can't be bought any more
               (4, 1, "up"), (4, 4, "down"), (4, 4 + 1, "up"), (4, 6, "down")]
    found = backtest.crossover_trades(
        spark.createDataFrame([(k, D(2021, 1, d), s) for k, d, s in signals], "contract_id long, date date, direction string"),
        spark.createDataFrame(bars, "contract_id long, date date, open double"))
    assert sorted((r[0], r[1].day, r[2], r[3] and r[3].day, r[4]) for r in found.collect()) == [
        (1, 3, 30.0, 6, 60.0), (1, 8, 80.0, None, None), (2, 3, 30.0, None, None), (4, 2, 20.0, 5, 50.0), (4, 6, 60.0, 7, 70.0)]


def test_rolls_adjust_earlier_closes(spark):
    contracts = spark.createDataFrame(
        [(1, "X", "oil", D(2021, 1, 4)), (2, "X", "oil", D(2021, 1, 6)), (3, "X", "oil", D(2021, 1, 6)), (4, "X", "oil", None),
         (5, "Y", "oil", D(2021, 1, 9))], "contract_id long, exchange string, commodity string, expiry date")
    closes = {1: {1: 10, 2: 11, 3: 12, 5: 99}, 2: {3: 24, 4: 25, 6: 26}, 3: {2: 1, 6: 30, 7: 31}, 4: {1: 5}, 5: {1: 7, 3: 0, 4: 8}}
    bars = spark.createDataFrame([(k, D(2021, 1, d), float(c)) for k, own in closes.items() for d, c in own.items()],
                                 "contract_id long, date date, close double")
    found = sorted((r["exchange"], r["date"].day, r["contract_id"], r["is_roll"], r["adj_close"]) for r in
                   futures.front_month(bars, contracts).collect())
    # Contract 1 ends on day 4, where it has no bar; at the roll to 2 on day 6 the latter has none on day 3 but 24.
    assert found == [("X", 1, 1, False, 20.0), ("X", 2, 1, False, 22.0), ("X", 3, 1, False, 24.0), ("X", 6, 2, True, 26.0),
                     ("Y", 1, 5, False, 7.0), ("Y", 3, 5, False, 0.0), ("Y", 4, 5, False, 8.0)]


def test_series_are_fitted_by_every_core(spark):
    """Monthly statistics are small, so without a set number Spark would put all series into one task."""
    bars = spark.sql("select id % 40 as contract_id, date_add(date'2019-01-01', cast(id div 40 as int)) as date, id * 1.0 as close from range(40)")
    plan = backtest.walk_forward_lasso(bars)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [contract_id" in plan and f", {spark.sparkContext.defaultParallelism}" in plan
