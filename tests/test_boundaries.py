"""Boundary tests for each rule, with hand-calculated expected values."""

from __future__ import annotations

import pytest

from gaugeline.operators import alerts, maintenance, profiling, reports, series
from gaugeline.schemas import (
    ASSETS,
    MAINTENANCE_EVENTS,
    PLANTS,
    READINGS,
    SENSOR_PAIRS,
    SENSORS,
)
from gaugeline.streaming import pairs
from gaugeline.streaming.backfill import backfill
from tests.support import time_at, make_df, sorted_values, values

MINUTES_PER_DAY = 1440
MICROSECOND_IN_MINUTES = 1 / 60_000_000


def readings(spark, *points):
    """Build readings with sequential IDs from ``(sensor_id, minute, value)`` tuples."""
    rows = [
        (n, sensor_id, time_at(minute), float(value))
        for n, (sensor_id, minute, value) in enumerate(points)
    ]
    return make_df(spark, READINGS, rows)


def make_events(spark, *events):
    """Build maintenance events for asset 1 from ``(minute, event_type, severity)`` tuples."""
    rows = [(n, 1, time_at(minute), *rest) for n, (minute, *rest) in enumerate(events)]
    return make_df(spark, MAINTENANCE_EVENTS, rows)


@pytest.fixture
def sensors(spark):
    rows = [(1, 1, "TEMPERATURA", "C", 10.0, 30.0), (2, 2, "TEMPERATURA", "C")]
    return make_df(spark, SENSORS, rows)


@pytest.fixture
def assets(spark):
    return make_df(spark, ASSETS, [(1, 1, "Press", "PRESS"), (2, 1, "Mill", "MILL")])


def test_adaptive_alert_requires_ten_minutes_of_data_in_three_hour_lookback(spark):
    baseline = [
        (sensor_id, minute, 20) for sensor_id in (1, 2, 3) for minute in range(10)
    ]
    means_df = series.minute_means(
        readings(spark, *baseline, (1, 180, 19), (2, 181, 19), (3, 10, 20))
    )
    assert values(alerts.adaptive_alerts(means_df)) == [
        (1, time_at(180), 19, 10, 20, "low")
    ]


def test_reporting_gaps_exceed_ten_minutes_and_ignore_future_readings(spark):
    df = readings(
        spark,
        (1, 0, 1),
        (1, 10, 1),
        (1, 20 + MICROSECOND_IN_MINUTES, 1),
        (2, 0, 1),
        (2, 31, 1),
    )
    assert sorted_values(alerts.reporting_gaps(df, now=time_at(30))) == [
        (1, time_at(10), time_at(20 + MICROSECOND_IN_MINUTES), 600.000001, False),
        (2, time_at(0), time_at(30), 1800, True),
    ]


def test_stuck_period_requires_ten_distinct_timestamps_and_ends_on_value_change(spark):
    across_days = [(1, 500 * n, 0.0 if n % 2 else -0.0) for n in range(10)] + [
        (1, 0, 0)
    ]
    duplicates = [(2, n, 5) for n in range(9)] * 2
    split_by_tie = (
        [(3, n, 5) for n in range(6)] + [(3, 5, 6)] + [(3, n, 5) for n in range(5, 12)]
    )
    within_hour = [
        (4, 0, 1),
        *((4, n, 7) for n in range(1, 11)),
        (4, 11, 1),
        (4, 60, 1),
    ]
    df = readings(spark, *across_days, *duplicates, *split_by_tie, *within_hour)
    assert sorted_values(alerts.stuck_periods(df)) == [
        (1, time_at(0), time_at(4500), 0, 11, True),
        (4, time_at(1), time_at(10), 7, 10, False),
    ]


def test_maintenance_summary_counts_simultaneous_repair_and_deduplicates_failures(
    spark, assets
):
    history = [
        (0, "FALHA", 2.0),
        (0, "FALHA", 4.0),
        (0, "REPARO"),
        (60, "FALHA"),
        (240, "REPARO"),
    ]
    summary_df = maintenance.maintenance_summary(
        assets, make_events(spark, *history, (600, "FALHA", 1.0))
    )
    assert sorted_values(summary_df) == [
        (1, 0, 2, 3, 2.5, 5, 1.5),
        (2, 0, 0, 0, None, None, None),
    ]


def test_pre_failure_window_includes_start_and_excludes_failure_time(spark, sensors):
    df = readings(
        spark,
        (1, 0.5 - MICROSECOND_IN_MINUTES, 99),
        (1, 0.5, 31),
        (1, MINUTES_PER_DAY + 0.5 - MICROSECOND_IN_MINUTES, 30),
    )
    df = df.union(readings(spark, (1, MINUTES_PER_DAY + 0.5, 99)))
    result_df = maintenance.pre_failure_conditions(
        make_events(spark, (MINUTES_PER_DAY + 0.5, "FALHA")), sensors, df
    )
    assert values(result_df) == [(0, 1, 1, "TEMPERATURA", 2, 30.5, 31, 1)]


def test_alert_matches_failures_within_one_day_after_its_minute_ends(
    spark, sensors, assets
):
    starts = [10 * MINUTES_PER_DAY * n for n in range(4)]
    means_df = series.minute_means(
        readings(spark, *((1, m, 29) for m in starts), (1, -5, 28))
    )
    delays = (
        1 - MICROSECOND_IN_MINUTES,
        1,
        MINUTES_PER_DAY + 1,
        MINUTES_PER_DAY + 1 + MICROSECOND_IN_MINUTES,
    )
    failures_df = make_events(
        spark, *((start + delay, "FALHA") for start, delay in zip(starts, delays))
    )
    result_df = maintenance.alerts_before_failures(
        assets, sensors, means_df, failures_df
    )
    assert sorted_values(result_df) == [(1, 4, 2, 4, 2), (2, 0, 0, 0, 0)]


def test_anomaly_rollup_weights_by_reading_count_and_treats_limits_as_inclusive(
    spark, sensors, assets
):
    df = readings(spark, (1, 0, 30), (1, 1, 31), (1, 2, 8), (2, 0, 99), (9, 0, 500))
    rollup_df = reports.anomaly_rollup(
        df, sensors, assets, make_df(spark, PLANTS, [(1, "North")])
    )
    assert sorted_values(rollup_df.drop("sensor_type")) == [
        ("asset", 1, 3, 23, 2),
        ("asset", 2, 1, 99, 0),
        ("fleet", 0, 4, 42, 2),
        ("plant", 1, 4, 42, 2),
    ]


def test_hourly_chart_points_preserve_min_and_max_of_minute_means(spark):
    df = readings(
        spark,
        (1, 0, 4),
        (1, 7, 0),
        (1, 7.5, 18),
        (1, 60 - MICROSECOND_IN_MINUTES, 2),
        (1, 60, 5),
    )
    assert sorted_values(series.hourly_chart_points(series.minute_means(df))) == [
        (1, time_at(0), 3, 4, 2, 2, 9),
        (1, time_at(60), 1, 5, 5, 5, 5),
    ]


def test_coverage_counts_distinct_sensor_minutes_per_calendar_day(
    spark, sensors, assets
):
    df = readings(
        spark,
        (1, 959, 1),
        (1, 960 - MICROSECOND_IN_MINUTES, 1),
        (1, 899, 1),
        (2, 959, 1),
        (1, 960, 1),
    )
    assert sorted_values(profiling.reporting_coverage(df, sensors, assets)) == [
        (1, time_at().date(), 4, 2, 3),
        (1, time_at(MINUTES_PER_DAY).date(), 1, 1, 1),
    ]


def test_sliding_windows_include_start_and_exclude_end(spark, store):
    pairs_df = make_df(spark, SENSOR_PAIRS, [(1, 1, 2)])
    views = [pairs.SlidingKpis()]
    batches = [readings(spark, (1, 179, 30), (2, 180, 5)), readings(spark, (1, 0, 28))]
    backfill(
        READINGS, batches, lambda df: pairs.start_pair_views(df, pairs_df, store, views)
    )
    assert sorted_values(store.read(pairs.SLIDING_KPIS).drop("pair_id")) == [
        (time_at(-120), 1, 28, None, 0),
        (time_at(-60), 1, 28, None, 0),
        (time_at(0), 2, 29, None, 1),
        (time_at(60), 2, 30, 5, 1),
        (time_at(120), 2, 30, 5, 1),
        (time_at(180), 1, None, 5, 0),
    ]


def test_asset_summary_head_filters_by_asset(spark, sensors, assets):
    df = readings(spark, (1, 0, 1), (2, 1, 3), (2, 0, 2))
    summary_df = reports.asset_summary(df, sensors, assets)
    assert values(
        reports.asset_summary_head(summary_df, 1, asset_id=2), "mean_value"
    ) == [(2,)]
