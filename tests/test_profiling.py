from __future__ import annotations

import numpy as np
import pytest

from gaugeline.operators import profiling
from gaugeline.operators.maintenance import pre_failure_conditions
from gaugeline.plans import health, health_sql, reports_sql
from gaugeline.schemas import MAINTENANCE_EVENTS, READINGS, SENSORS
from gaugeline.sources.dataset import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    time_at,
    connect_duckdb,
    make_df,
    run_sql,
    values,
)


@pytest.mark.parametrize("dataset", ["medium_dir", "awkward_dir"])
def test_approx_quantiles_are_within_rank_error(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    readings_pdf = run_sql(
        connect_duckdb(data_dir), reports_sql.ENRICH_READINGS
    ).to_pandas()
    groups = dict(list(readings_pdf.groupby(["plant_id", "sensor_type"])["value"]))
    estimates = health.approx_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row.plant_id, row.sensor_type]
        assert row.n_readings == len(group)
        for name, probability in profiling.QUANTILES.items():
            assert np.mean(group < row[name]) <= probability + 0.005
            assert np.mean(group <= row[name]) >= probability - 0.005


def test_clipping_matches_reference_sql_when_sensor_exceeds_max_array(
    spark, awkward_dir
):
    limits_df = profiling.suggest_limits(
        read_table(spark, awkward_dir, READINGS), max_array=20
    )
    assert_matches_sql(limits_df, awkward_dir, health_sql.SUGGEST_SENSOR_LIMITS)


@pytest.mark.parametrize("max_array", [0, 1000])
def test_clipping_stops_after_max_passes(spark, max_array):
    measurements = [0.0] * 40 + [0.01, 0.1, 1.0, 10.0, 100.0]
    readings_df = make_df(
        spark,
        READINGS,
        [(i, 1, time_at(i), value) for i, value in enumerate(measurements)],
    )
    limits_df = profiling.suggest_limits(readings_df, max_passes=3, max_array=max_array)
    assert values(limits_df) == [(1, 45, 42, 3, 0.0, 0.1)]


def test_pre_failure_conditions_with_custom_lookback(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, MAINTENANCE_EVENTS, SENSORS, READINGS)
    sql = health_sql.PRE_FAILURE_CONDITIONS.replace("24 HOUR", "3 HOUR")
    assert_matches_sql(pre_failure_conditions(*tables, hours=3), awkward_dir, sql)
