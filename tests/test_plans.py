"""Compare each plan's output with the DuckDB reference query of the same name, if one exists."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugeline.plans.index import all_plans
from tests.support import assert_same_rows, connect_duckdb, run_sql

ORDERED_PLANS = {
    "alert_feed",
    "asset_hourly_means",
    "asset_summary_head",
    "counts_by_sensor_type",
    "latest_anomalies",
    "latest_in_24h",
    "latest_per_sensor",
    "latest_readings",
    "monitor_series",
    "moving_average",
    "ordered_series",
    "readings_between",
    "readings_near_end",
    "sensor_catalog",
    "top_vibration_assets",
}


def plans_with_sql():
    for name, plan in all_plans().items():
        sql = getattr(
            importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
        if sql:
            yield pytest.param(plan, sql, id=name)


@pytest.fixture(scope="module")
def results(spark, request, dataset):
    """Yield a result future per selected plan. The jobs are small, so they run concurrently."""
    data_dir = request.getfixturevalue(dataset)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            case["plan"]: pool.submit(
                lambda plan: plan(spark, data_dir).toArrow(), case["plan"]
            )
            for case in reversed(cases)
            if case["dataset"] == dataset
        }


@pytest.mark.parametrize(("plan", "sql"), list(plans_with_sql()))
@pytest.mark.parametrize("dataset", ["small_dir", "awkward_dir"], scope="module")
def test_plan_matches_reference_sql(request, results, plan, sql, dataset):
    expected = run_sql(connect_duckdb(request.getfixturevalue(dataset)), sql)
    assert_same_rows(
        results[plan].result(), expected, ordered=plan.__name__ in ORDERED_PLANS
    )
    assert (
        expected.num_rows or dataset == "small_dir"
    ), "the awkward rows should reach every plan"
