"""The forecast jobs agree with each other on one table."""

import statistics
from collections import defaultdict

import pytest

from barflow.plans import forecast

SYMBOL = "SB"


def near(x):
    return pytest.approx(x, rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def tested(spark, sf0001):
    return {(r["contract_id"], r["date"]): r for r in forecast.calibrate_lasso(spark, sf0001).collect()}


@pytest.fixture(scope="module")
def refitted(spark, sf0001):
    return forecast.refit_forecast_lasso(spark, sf0001).collect()


def test_lasso_is_tested_on_the_rows_after_training(spark, sf0001, tested):
    split = forecast.time_split(spark, sf0001).collect()
    assert {(r["contract_id"], r["date"]) for r in split if r["split"] == "test"} == set(tested)
    assert all(r["residual"] == near(r["actual"] - r["prediction"]) for r in tested.values())


def test_stacks_hold_actuals_and_bands_from_test_residuals(spark, sf0001, tested, refitted):
    residuals = defaultdict(list)
    for (contract, _), r in tested.items():
        residuals[contract].append(r["residual"])
    width = {c: 1.959963985 * (2 * sum(e * e for e in own) / (2 * len(own) - 1)) ** 0.5 for c, own in residuals.items()}
    actual = {(r["contract_id"], r["date"]): r["close"] for r in forecast.time_split(spark, sf0001).collect()}
    stack = forecast.holdout_forecast_stack(spark, sf0001).collect()
    for rows, kind in ((stack, "prediction"), (refitted, "forecast")):
        assert {(r["contract_id"], r["date"]): r["value"] for r in rows if r["kind"] == "actual"} == actual
        banded = [r for r in rows if r["kind"] == kind]
        assert banded and all(r["conf_hi"] - r["value"] == pytest.approx(width[r["contract_id"]], rel=1e-6) for r in banded)
    assert {(r["contract_id"], r["date"]): r["value"] for r in stack if r["kind"] == "prediction"} == {
        k: near(r["prediction"]) for k, r in tested.items()}


def test_report_of_one_symbol(spark, sf0001, tested, refitted):
    rows = forecast.symbol_forecast_report(spark, sf0001, SYMBOL).collect()
    contracts = {r["contract_id"] for r in rows}
    assert rows and {r["symbol"] for r in rows} == {SYMBOL} and {r["model_id"] for r in rows} == {1, 2, 3, 4}
    assert len({(r["contract_id"], r["model_id"], r["date"]) for r in rows}) == len(rows)
    lasso = [r for r in rows if r["model_id"] == 4]
    assert {(r["contract_id"], r["date"]): r["value"] for r in lasso if r["kind"] == "test"} == {
        k: near(r["prediction"]) for k, r in tested.items() if k[0] in contracts}
    assert {(r["contract_id"], r["date"]): (r["value"], r["conf_lo"]) for r in lasso if r["kind"] == "forecast"} == {
        (r["contract_id"], r["date"]): (near(r["value"]), near(r["conf_lo"])) for r in refitted
        if r["kind"] == "forecast" and r["contract_id"] in contracts}
    errors = defaultdict(list)
    for r in rows:
        if r["kind"] == "test":
            errors[r["contract_id"], r["model_id"]].append(abs(r["actual"] - r["value"]))
    for contract in contracts:
        order = sorted((statistics.mean(e), m) for (c, m), e in errors.items() if c == contract)
        ranks = {r["model_id"]: (r["mae_rank"], r["mae"]) for r in rows if r["contract_id"] == contract}
        assert ranks == {m: (i + 1, near(e)) for i, (e, m) in enumerate(order)}


def test_report_takes_range_share_and_horizon(spark, sf0001):
    rows = forecast.symbol_forecast_report(spark, sf0001, SYMBOL, "2021-06-01", "2021-06-20", 0.8, 5).collect()
    dates = {(r["kind"], r["date"].isoformat()) for r in rows}
    assert sum(k == "forecast" for k, _ in dates) == 5 and all("2021-06-01" < d < "2021-06-20" for k, d in dates if k == "test")
    # With a dozen rows some models may fail; they keep their rows without values.
    assert len(rows) == 4 * len(dates)
    assert forecast.symbol_forecast_report(spark, sf0001, "no such symbol").count() == 0


def test_models_and_ranking_of_all_contracts(spark, sf0001, tested):
    models = forecast.model_table(spark, sf0001).collect()
    ranked = forecast.model_accuracy_ranking(spark, sf0001).collect()
    contracts = {k for k, _ in tested}
    assert {(r["contract_id"], r["model_id"]) for r in models} == {(c, m) for c in contracts for m in (1, 2, 3, 4)}
    worked = {(r["contract_id"], r["model_id"]) for r in models if r["status"] == "ok"}
    assert {(r["contract_id"], r["model_id"]) for r in ranked} == worked
    stack = forecast.forecast_workflow(spark, sf0001).collect()
    rank = {(r["contract_id"], r["model_id"]): r["mae_rank"] for r in stack if r["kind"] == "forecast" and r["value"] is not None}
    assert rank == {(r["contract_id"], r["model_id"]): r["mae_rank"] for r in ranked}
