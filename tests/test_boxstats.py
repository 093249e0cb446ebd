"""Box statistics worked example."""

import datetime as dt

from barflow.operators import boxstats


def test_worked_example(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 15, 40]
    df = spark.createDataFrame([(1, dt.date(2021, 1, 1 + i), float(v)) for i, v in enumerate(values)],
                               "contract_id long, date date, close double")
    r = boxstats.period_box_stats(df).collect()[0]
    assert (r["n"], r["q1"], r["median"], r["q3"], r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == \
        (9, 3.0, 5.0, 7.0, 1.0, 7.0, 2)


def test_seasonal_features_and_approx(spark):
    df = spark.createDataFrame([(1, dt.date(2021, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(400)],
                               "contract_id long, date date, open double")
    out = boxstats.seasonal_box_stats(df, value="open")
    feats = {r["feature"] for r in out.select("feature").distinct().collect()}
    assert feats == {"weekday", "week", "month", "quarter", "year"}
    week = {r["bucket"] for r in out.where("feature = 'week'").collect()}
    assert min(week) == 1 and max(week) == 53
    approx = boxstats.approx_period_box_stats(df.withColumnRenamed("open", "close")).orderBy("year").collect()
    assert approx[0]["n"] == 365 and approx[0]["q1"] <= approx[0]["median"] <= approx[0]["q3"]
