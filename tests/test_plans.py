"""Physical plan shape: native operators stay in the JVM, scans are pruned,
and aggregations combine map-side before their shuffle."""
from barflow.plans import bars, indicators, standins


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_sma_is_native(spark, sf0001):
    p = plan(indicators.sma_20_50(spark, sf0001))
    assert not any(n in p for n in PYTHON_NODES)
    # Lines shuffle on (contract, date) after a map-side combine; bars then on the contract.
    assert p.count("Exchange hashpartitioning") == 2
    assert "partial_max" in p


def test_panel_reuses_series_partitioning(spark, sf0001):
    p = plan(indicators.all_indicators_panel(spark, sf0001))
    assert "FlatMapGroupsInPandas" in p
    assert p.count("Exchange hashpartitioning") == 2


def test_flagship_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(standins.flagship_sma_view(spark, sf0001))
    assert "o_orderstatus" not in p
    assert not any(n in p for n in PYTHON_NODES)


def test_bar_scan_prunes_file_name(spark, sf0001):
    p = plan(bars.clean_bars(spark, sf0001))
    assert "file_name" not in p
