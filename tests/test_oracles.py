"""Each job against an independent DuckDB statement of its result."""

import pytest

from barflow.plans import bars
from barflow.plans.sql import statement
from compare import compare, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os
    return os.path.join(data_root, request.param)


FORECAST_CASES = [
    ("time_split", "forecast_split"),
    ("future_frame_30d", "forecast_future_dates"),
]


@pytest.mark.parametrize("job,sql", FORECAST_CASES, ids=[s for _, s in FORECAST_CASES])
def test_forecast_frames_match_sql(spark, folder, job, sql):
    from barflow.plans import forecast

    ok, msg = compare(getattr(forecast, job)(spark, folder), duck(folder), statement(sql))
    assert ok, msg
