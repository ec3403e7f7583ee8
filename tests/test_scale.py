"""Tests for physical plan properties that matter on large, skewed data."""

from __future__ import annotations

import re

import pytest
from gaugeline.operators.alerts import stuck_periods
from gaugeline.operators.selection import compute_id_ranges, in_ranges
from gaugeline.operators.series import unpivot_pairs
from gaugeline.plans import health, monitoring, reports
from gaugeline.runtime import session_settings
from gaugeline.schemas import (
    ASSETS,
    MAINTENANCE_EVENTS,
    PLANTS,
    READINGS,
    SENSOR_PAIRS,
    SENSORS,
)
from gaugeline.sources.dataset import Dataset
from tests.support import time_at, make_df, values, write_dataset

# Simulate a default cluster session at small scale: no auto-broadcast, and a 4 KB skew threshold.
NO_BROADCAST = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def get_final_plan(df, capsys) -> str:
    df.toArrow()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


@pytest.fixture(scope="module")
def hot_sensor_dir(tmp_path_factory):
    tables = {
        PLANTS: [(1, "North")],
        ASSETS: [(n, 1, "Press", "PRESS") for n in range(64)],
        SENSORS: [(n, n, "VIBRACAO", "MM_S", 1.0, 2.0) for n in range(64)],
        READINGS: [
            (n, n % 64 if n % 3 == 0 else 1, time_at(n / 7), n / 9973)
            for n in range(30_000)
        ],
        MAINTENANCE_EVENTS: [(n, n, time_at(2000), "FALHA") for n in range(64)],
        SENSOR_PAIRS: [(n, n, 1) for n in range(64)],
    }
    return write_dataset(tmp_path_factory.mktemp("hot"), tables)


@pytest.mark.parametrize(
    "plan",
    [
        reports.anomalies,
        reports.enrich_readings,
        reports.asset_summary_view,
        reports.plant_anomaly_rollup,
        monitoring.select_sensors,
        health.approx_value_quantiles,
    ],
)
def test_uses_skew_join_when_lookup_cannot_be_broadcast(
    spark, hot_sensor_dir, capsys, plan
):
    with session_settings(spark, NO_BROADCAST):
        plan_text = get_final_plan(plan(spark, hot_sensor_dir), capsys)
    assert "skew=true" in plan_text and "Broadcast" not in plan_text


def test_pre_failure_conditions_never_partitions_by_sensor_alone(
    spark, hot_sensor_dir, capsys
):
    with session_settings(spark, NO_BROADCAST):
        plan_text = get_final_plan(
            health.pre_failure_conditions(spark, hot_sensor_dir), capsys
        )
    assert (
        re.search(r"hashpartitioning\(sensor_id#\d+L, hour_no", plan_text)
        and "Broadcast" not in plan_text
    )
    assert not re.search(r"hashpartitioning\(sensor_id#\d+L, \d", plan_text)


def test_moving_average_shuffles_readings_once_by_block(spark, hot_sensor_dir, capsys):
    plan_text = get_final_plan(reports.moving_average(spark, hot_sensor_dir), capsys)
    assert (
        len(re.findall(r"Exchange rangepartitioning\(sensor_id[^)]*block", plan_text))
        == 1
    )
    assert (
        len(re.findall(r"\bExchange ", plan_text)) == 3
        and "row_number(), 4, Partial" in plan_text
    )


def test_sensor_pair_filter_is_pushed_down(spark, hot_sensor_dir, capsys):
    sensors_df = unpivot_pairs(make_df(spark, SENSOR_PAIRS, [(1, 7, 40)]))
    plan_text = get_final_plan(
        Dataset(spark, hot_sensor_dir).histories(sensors_df), capsys
    )
    assert "Or(EqualTo(sensor_id,7),EqualTo(sensor_id,40))" in plan_text


def test_bounded_number_of_ranges_covers_all_ids(spark):
    ids = [*range(0, 15_000, 3), *range(10**6, 10**6 + 50), -(2**63), 2**63 - 1]
    ranges = compute_id_ranges(
        make_df(spark, "id bigint", [(n,) for n in (*ids, None)]), "id"
    )
    assert len(ranges) <= 16 and sum(high - low for low, high in ranges) < 15_050
    assert (
        make_df(spark, "id bigint", [(n,) for n in ids])
        .where(~in_ranges("id", ranges))
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (reports.anomalies, 0),
        (reports.enrich_readings, 0),
        (reports.latest_in_24h, 0),
        (reports.readings_near_end, 0),
        (monitoring.minute_means, 1),
        (monitoring.align_nearest, 2),
        (monitoring.temperature_histogram, 2),
        (monitoring.alert_threshold_sweep, 2),
        # In these two plans, the third shuffle only moves rows at day boundaries.
        (health.alert_episodes, 3),
        (health.reporting_gaps, 3),
    ],
)
def test_plan_scans_readings_once_and_stays_within_shuffle_limit(
    spark, hot_sensor_dir, capsys, plan, shuffles
):
    plan_text = get_final_plan(plan(spark, hot_sensor_dir), capsys)
    assert len(re.findall(r"\bExchange ", plan_text)) <= shuffles
    assert len(re.findall(r"FileScan parquet \[[^]]*\bts#", plan_text)) <= 1
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    "plan",
    [
        reports.moving_average,
        health.stuck_sensor_periods,
    ],
)
def test_windows_over_raw_rows_are_partitioned_by_block(
    spark, awkward_dir, capsys, plan
):
    plan_text = get_final_plan(plan(spark, awkward_dir), capsys)
    window_specs = re.findall(
        r"windowspecdefinition\(([^()]*)(?:line_no|reading_id)#\d+L ASC", plan_text
    )
    assert window_specs and all("block" in spec for spec in window_specs)


@pytest.mark.parametrize(
    "plan",
    [
        monitoring.align_nearest,
        monitoring.pair_input_status,
        health.alert_episodes,
        health.adaptive_alerts,
        health.alerts_before_failures,
    ],
)
def test_time_ordered_windows_are_partitioned_by_block_or_day(
    spark, awkward_dir, capsys, plan
):
    plan_text = get_final_plan(plan(spark, awkward_dir), capsys)
    window_specs = re.findall(
        r"windowspecdefinition\(([^()]*) (?:minute|minute_no|ts)#", plan_text
    )
    assert window_specs and all(re.search("block|day", spec) for spec in window_specs)


def test_time_filters_and_projections_are_pushed_down(spark, awkward_dir, capsys):
    plan_text = get_final_plan(monitoring.alert_feed(spark, awkward_dir), capsys)
    assert "GreaterThanOrEqual(ts,2025-07-06T15:00)" in plan_text
    assert "reading_id" not in plan_text


def test_stuck_periods_partition_count_scales_with_input_size(spark, capsys):
    rows = [(n, n // 100, time_at(n), float(max(n % 25, 11))) for n in range(400)]
    df = make_df(spark, READINGS, rows)
    periods_df = stuck_periods(df, rows_per_task=4)
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\)", get_final_plan(periods_df, capsys))
        == ["100"] * 2
    )
    assert values(periods_df, "value", "n_readings") == [(11.0, 12)] * 16
    assert stuck_periods(df, min_times=1).count() == 16 * 14
