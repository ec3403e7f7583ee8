"""Tests for alignment, labels, train/test splits and dashboard metrics on hand-computed cases."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from gaugeline.forecasting.examples import build_train_test_examples
from gaugeline.operators import alerts, reports, series
from gaugeline.schemas import ASSETS, READINGS, SENSOR_PAIRS, SENSORS
from tests.support import time_at, make_df, sorted_values, values


def tables(spark, *cases):
    """Build the readings and sensor pairs DataFrames, with one pair per case.

    Each case is a ``(temperature, auxiliary)`` tuple of ``{minute: value}`` dicts.
    """
    pairs = [(pair_id, 2 * pair_id, 2 * pair_id + 1) for pair_id in range(len(cases))]
    points = [
        (2 * pair_id + sensor_offset, time_at(minute), float(value))
        for pair_id, case in enumerate(cases)
        for sensor_offset in (0, 1)
        for minute, value in case[sensor_offset].items()
    ]
    readings = [(reading_id, *point) for reading_id, point in enumerate(points)]
    return make_df(spark, READINGS, readings), make_df(spark, SENSOR_PAIRS, pairs)


def make_minute_means_and_pairs(spark, *cases):
    readings_df, pairs_df = tables(spark, *cases)
    return series.minute_means(readings_df), pairs_df


def aligned(spark, *cases):
    return series.align_exact(*make_minute_means_and_pairs(spark, *cases))


def marked(*minutes):
    """Return a ``{minute: value}`` series in which each value equals its minute."""
    return {minute: minute for minute in minutes}


@pytest.mark.parametrize("tolerance", [0, 2, 7])
def test_nearest_alignment_matches_pandas_merge_asof(spark, tolerance):
    rng = random.Random(tolerance)
    temp, aux = (sorted(rng.sample(range(900, 1100), n)) for n in (80, 30))
    expected = pd.merge_asof(
        pd.DataFrame({"minute": temp}),
        pd.DataFrame({"minute": aux, "aux": aux}),
        on="minute",
        direction="nearest",
        tolerance=tolerance,
    )
    actual = series.align_nearest(
        *make_minute_means_and_pairs(spark, (marked(*temp), marked(*aux))), tolerance
    )
    assert sorted_values(actual.fillna(-1), "temp", "aux") == list(
        expected.fillna(-1).itertuples(index=False, name=None)
    )


def test_exact_match_disables_nearest_fallback_for_pair(spark):
    cases = (marked(0, 10), marked(0, 11)), (marked(0, 10), marked(1, 11))
    paired_df = series.pair_series(*make_minute_means_and_pairs(spark, *cases))
    assert sorted_values(paired_df, "pair_id", "temp", "aux", "alignment") == [
        (0, 0, 0, "exact"),
        (1, 0, 1, "nearest"),
        (1, 10, 11, "nearest"),
    ]


def test_label_uses_next_paired_minute_regardless_of_gap(spark):
    examples_df = build_train_test_examples(
        *tables(spark, (marked(0, 1, 2, 500), marked(0, 1, 500)))
    )
    assert sorted_values(examples_df, "temp", "temp_next") == [(0, 1), (1, 500)]


def test_holdout_is_last_quarter_rounded_half_to_even(spark):
    holdout_sizes = {9: 9, 10: 2, 11: 3, 14: 4, 18: 4}
    cases = [(marked(*range(n + 1)),) * 2 for n in holdout_sizes]
    rows = build_train_test_examples(*tables(spark, *cases)).orderBy("minute").collect()
    for pair_id, (n, n_test) in enumerate(holdout_sizes.items()):
        pair_rows = [row for row in rows if row.pair_id == pair_id]
        assert [row.is_test for row in pair_rows] == [False] * (n - n_test) + [
            True
        ] * n_test
        assert [row.is_train for row in pair_rows] == [
            n < 10 or not row.is_test for row in pair_rows
        ]


def test_alert_episodes_span_days_but_split_on_normal_minute_at_midnight(spark):
    midnight = 16 * 60
    three_days = dict.fromkeys(range(0, 3 * 1440 + 1, 10), 30)
    interrupted = [
        {midnight - 3: 30, midnight + offset: 20, midnight + 3: 30}
        for offset in (-1, 0)
    ]
    cases = [(temperatures, {}) for temperatures in (three_days, *interrupted)]
    episodes_df = alerts.alert_episodes(*make_minute_means_and_pairs(spark, *cases))
    alert_counts = sorted_values(episodes_df, "pair_id", "n_alerts")
    assert alert_counts == [(0, 433), (1, 1), (1, 1), (2, 1), (2, 1)]


def test_latest_day_and_asset_summary_use_all_sensor_types(spark):
    readings_df, _ = tables(spark, ({0: 10, 30: 20, 1440: 30}, {0: 4}))
    sensors_df = make_df(
        spark, SENSORS, [(0, 1, "TEMPERATURA", "C"), (1, 1, "VIBRACAO", "MM_S")]
    )
    dimension_dfs = sensors_df, make_df(spark, ASSETS, [(1, 1, "Press", "PRESS")])
    assert values(reports.top_vibration_assets(readings_df, *dimension_dfs)) == []
    per_second_df = reports.asset_summary(readings_df, *dimension_dfs)
    per_hour_df = reports.asset_summary(readings_df, *dimension_dfs, grain="hour")
    assert sorted_values(per_second_df, "mean_value") == [(7,), (20,), (30,)]
    assert sorted_values(per_hour_df, "mean_value") == [(34 / 3,), (30,)]
