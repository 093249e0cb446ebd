"""Driver models against refitting without each year, on made-up years."""

from itertools import combinations

import numpy as np
import pytest

from barflow.operators import markets

COLUMNS = ["year", "sugar_price", *markets.PRICE_DRIVERS]
SCHEMA = "year int, " + ", ".join(f"{c} double" for c in COLUMNS[1:])


def years(n, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, 7)) * [1e4, 0.1, 20, 1, 2, 0.03, 0.01] + [0, 0.4, 70, 2, 4, 0.05, 0.01]
    price = 15 + x[:, 2] * 0.1 - x[:, 1] * 20 + rng.standard_normal(n)
    return [(2000 + i, float(p), *map(float, row)) for i, (p, row) in enumerate(zip(price, x))]


def fit(x, y):
    x = np.c_[np.ones(len(x)), x]
    scale = np.abs(x).max(0)
    return np.linalg.lstsq(x / scale, y, rcond=None)[0] / scale


def test_errors_equal_refitting_without_each_year(spark):
    rows = years(14)
    known = spark.createDataFrame([*rows, (2020, None, *rows[0][2:]), (2021, 1.0, None, *rows[0][3:])], SCHEMA)
    found = {r["drivers"]: r for r in markets.price_driver_models(known, {"brent": 90.0}).collect()}
    assert len(found) == 127 and sorted(r["price_rank"] for r in found.values()) == list(range(1, 128))
    data = np.array([r[1:] for r in rows])
    for size in (1, 3, 7):
        for chosen in list(combinations(range(7), size))[:6]:
            r = found["+".join(sorted(markets.PRICE_DRIVERS[i] for i in chosen))]
            x, y = data[:, [i + 1 for i in chosen]], data[:, 0]
            errors = []
            for i in range(len(y)):
                b = fit(np.delete(x, i, 0), np.delete(y, i))
                errors.append(y[i] - b[0] - x[i] @ b[1:])
            at = [90.0 if markets.PRICE_DRIVERS[i] == "brent" else data[-1, i + 1] for i in chosen]
            b = fit(x, y)
            assert r["n_years"] == 14 and r["loo_rmse"] == pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-6)
            assert r["predicted_price"] == pytest.approx(b[0] + at @ b[1:], rel=1e-6)
    ranked = sorted(found.values(), key=lambda r: r["price_rank"])
    assert [r["loo_rmse"] for r in ranked] == sorted(r["loo_rmse"] for r in ranked)


def test_fits_that_are_not_unique_are_null(spark):
    rows = [(y, p, s, 1.0, *rest) for y, p, s, _, *rest in years(5)]  # a constant driver, and few years
    found = {r["drivers"]: r for r in markets.price_driver_models(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["stock_to_use"]["predicted_price"] is None and found["brent+stock_to_use"]["loo_rmse"] is None
    assert found["brent"]["loo_rmse"] is not None
    four = found["brent+ethanol+surplus+usd_brl"]  # five years fix five terms: none can be left out
    assert four["loo_rmse"] is None and four["predicted_price"] is not None
    assert found["brent+ethanol+gdp_growth+surplus+usd_brl"]["predicted_price"] is None
    none = markets.price_driver_models(spark.createDataFrame([], SCHEMA)).collect()
    assert len(none) == 127 and {(r["n_years"], r["loo_rmse"]) for r in none} == {(0, None)}
    assert [r["drivers"] for r in none if r["price_rank"] == 1] == ["brent"]


def test_regression_with_few_years_names_its_terms(spark):
    found = markets.price_driver_regression(spark.createDataFrame(years(6), SCHEMA)).collect()
    assert len(found) == 8 and {(r["coefficient"], r["n_years"]) for r in found} == {(None, 6)}
    assert all(r["coefficient"] is not None for r in markets.price_driver_regression(spark.createDataFrame(years(20), SCHEMA)).collect())
