"""The composite views agree with the jobs they are built from."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.functions.contrasts import poly_contrasts
from barflow.operators import indicators as ind
from barflow.operators import series
from barflow.plans import bars, diagnostics, indicators

START, END = "2021-07-01", "2021-12-31"


@pytest.mark.parametrize("chart", ["ema", "dema", "evwma"])
def test_average_charts_use_only_the_range(spark, sf001, chart):
    view = indicators.technical_analysis_view(spark, sf001, START, END, chart).select("contract_id", "date", "ind_20",
                                                                                     "ind_50")
    b = series.date_range(bars.clean_bars(spark, sf001), START, END).select("contract_id", "date", "close", "volume")
    want = ind.recursive_averages(b, ("contract_id",), "date", "close", "volume", ns=(20, 50), kinds=(chart,))
    want = series.trailing_view(want, END, 168).select("contract_id", "date", F.col(f"{chart}_20").alias("w20"),
                                                       F.col(f"{chart}_50").alias("w50"))
    joined = view.join(want, ["contract_id", "date"], "full").collect()
    assert joined
    for r in joined:
        for a, b_ in ((r["ind_20"], r["w20"]), (r["ind_50"], r["w50"])):
            assert (a is None and (b_ is None or b_ != b_)) or a == pytest.approx(b_, rel=1e-12)


def test_bollinger_chart_keeps_the_whole_range(spark, sf001):
    view = indicators.technical_analysis_view(spark, sf001, START, END, "bollinger")
    n = series.date_range(bars.clean_bars(spark, sf001), START, END).count()
    assert view.count() == n
    assert view.where("lower IS NOT NULL AND ind_20 IS NOT NULL AND upper IS NOT NULL").count() > 0


def test_design_matrix_rows(spark, sf001):
    out = diagnostics.calendar_design_matrix(spark, sf001).where("date = '2021-01-01'").limit(1).collect()
    if not out:
        pytest.skip("no bar on 2021-01-01 in this folder")
    r = out[0]
    assert r["trend"] == 18628.0
    assert np.allclose(r["wday_poly"], poly_contrasts(7)[5]) and np.allclose(r["month_poly"], poly_contrasts(12)[0])


def test_calendar_features_example(spark):
    df = spark.createDataFrame([(1, dt.date(2021, 1, 1), 2.0), (1, dt.date(2021, 12, 31), 0.0)],
                               "contract_id long, date date, close double")
    from barflow.operators.calendar import calendar_features

    rows = {r["date"]: r for r in calendar_features(df).collect()}
    a, b = rows[dt.date(2021, 1, 1)], rows[dt.date(2021, 12, 31)]
    assert (a["epoch_day"], a["week"], a["weekday"], a["weekday_label"], a["month_label"]) == (18628, 1, 6, "Fri", "Jan")
    assert b["week"] == 53 and b["log_close"] is None


def test_views_of_one_symbol_equal_their_part_of_all(spark, sf0001):
    from barflow.plans import diagnostics, indicators

    for view in (diagnostics.explore_symbol_views, indicators.technical_analysis_view):
        own = view(spark, sf0001, symbols=("SB",)).collect()
        contracts = {r["contract_id"] for r in own}
        same = [r for r in view(spark, sf0001).collect() if r["contract_id"] in contracts]
        assert own and sorted(map(str, own)) == sorted(map(str, same))
