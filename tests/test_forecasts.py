"""Check models for exact inputs, agreement with a brute-force tree and held-out accuracy."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, to_date, year

from gaugeline.forecasting import (
    failures,
    fleet,
    fleet_model,
    histograms,
)
from gaugeline.forecasting.examples import (
    build_train_test_examples,
    with_window_features,
)
from gaugeline.plans import forecasts_sql
from gaugeline.schemas import MAINTENANCE_EVENTS, READINGS, SENSOR_PAIRS, SENSORS
from gaugeline.sources.dataset import read_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_df,
    run_sql,
    sorted_values,
    values,
)

EXAMPLE_SCHEMA = "pair_id bigint, temp double, aux double, temp_next double"


@pytest.fixture(scope="module")
def train(medium_dir):
    examples_pdf = run_sql(
        connect_duckdb(medium_dir), forecasts_sql.FORECAST_TRAINING_ROWS
    ).to_pandas()
    return examples_pdf[examples_pdf.is_train]


def mae(actual, predicted):
    return np.abs(actual - predicted).mean()


def brute_force_tree(features, labels, weights, depth):
    """Fit a regression tree by exhaustive split search and return each sample's prediction."""

    def squared_error(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    splits = [
        column <= value for column in features.T for value in np.unique(column)[:-1]
    ]
    predicted = np.full(len(labels), np.average(labels, weights=weights))
    if depth and splits:
        best_split = min(
            splits, key=lambda mask: squared_error(mask) + squared_error(~mask)
        )
        for mask in (best_split, ~best_split):
            predicted[mask] = brute_force_tree(
                features[mask], labels[mask], weights[mask], depth - 1
            )
    return predicted


def test_fleet_forest_fits_on_all_training_rows(spark, monkeypatch):
    original_fit = fleet_model._LazyForestRegressor._fit
    calls = []

    def spy_fit(regressor, df):
        calls.append((df.count(), regressor.getMaxDepth(), regressor.getBootstrap()))
        return original_fit(regressor.setNumTrees(2), df)

    monkeypatch.setattr(fleet_model._LazyForestRegressor, "_fit", spy_fit)
    train_df = spark.range(9000).selectExpr("id / 7", "id % 3 / 2", "id / 5")
    fleet.fit_fleet_forest(train_df.toDF("temp", "aux", "temp_next"))
    assert calls == [(9000, 8, True)]


@pytest.mark.parametrize("seed", range(4))
def test_histogram_tree_matches_brute_force_tree_on_bootstrap_sample(seed):
    rng = np.random.default_rng(seed)
    features, labels = rng.integers(0, 5, (900, 3)), rng.normal(0, 5, 900)
    features = features[np.lexsort(features.T)]
    batch = pa.record_batch(
        [*features.T.copy(), labels], names=["a", "b", "c", "label"]
    )
    packed = enumerate(histograms.pack_blocks([batch[:450], batch[450:]]))
    blocks = [
        block.append_column("block", pa.array([block_id])) for block_id, block in packed
    ]
    tree = histograms.leaves(0, 1)
    for depth in range(3):
        partials = pa.Table.from_batches(
            histograms.partial_histograms(blocks, [tree], depth, 5, seed)
        )
        tree = histograms.split_leaves(partials, tree, 3, 5)

    weights = np.concatenate(
        [next(histograms.generate_bootstrap_weights(seed, n, 450)) for n in range(2)]
    )
    features, labels, weights = (
        array[weights > 0] for array in (features, labels, weights)
    )
    node = tree[np.zeros(len(features), int)]
    for _ in range(3):
        node = tree[
            node["left"]
            + (features[np.arange(len(features)), node["feature"]] > node["bin"])
        ]
    expected = brute_force_tree(features, labels, weights, 3)
    assert node["total"] / node["weight"] == pytest.approx(expected)


def test_window_features_span_block_boundaries(spark, awkward_dir):
    examples_df = build_train_test_examples(
        *read_tables(spark, awkward_dir, READINGS, SENSOR_PAIRS)
    )
    test_df = with_window_features(examples_df, block_rows=3).where("is_test")
    test_df = test_df.withColumnRenamed("temp_next", "actual")
    assert_matches_sql(test_df, awkward_dir, forecasts_sql.TEST_WINDOW_FEATURES)


def test_backtest_mae_is_null_for_day_without_training_data(spark, awkward_dir):
    examples_df = build_train_test_examples(
        *read_tables(spark, awkward_dir, READINGS, SENSOR_PAIRS)
    )
    [metrics] = fleet.backtest(examples_df.where(year("minute") == 1969)).collect()
    assert (metrics.n_train, metrics.mae, metrics.mean_label_mae) == (0, None, None)
    assert metrics.persistence_mae > 0


def test_fleet_forest_fits_all_trees_on_single_example(spark):
    example_df = make_df(spark, EXAMPLE_SCHEMA, [(1, 20.0, 3.0, 21.5)])
    model = fleet.fit_fleet_forest(example_df)
    assert (model.forest.getNumTrees, model.forest.getSeed()) == (200, 42)
    assert values(fleet.predict(model, example_df), "predicted") == [(21.5,)]


def test_empty_bootstrap_samples_do_not_bias_predictions_towards_zero(spark):
    examples_df = make_df(
        spark, EXAMPLE_SCHEMA, [(1, 20.0, 3.0, 500.0), (1, 30.0, 3.0, 510.0)]
    )
    [low], [high] = values(
        fleet.predict(fleet.fit_fleet_forest(examples_df), examples_df), "predicted"
    )
    assert 500 < low < 505 < high < 510


def test_failure_features_have_no_lookahead_and_single_class_gives_constant_risk(
    spark, small_dir
):
    readings, sensors, events = read_tables(
        spark, small_dir, READINGS, SENSORS, MAINTENANCE_EVENTS
    )
    cutoff = date(2025, 6, 28)
    full_df = failures.asset_days(readings, sensors, events).where(col("day") <= cutoff)
    truncated_df = failures.asset_days(
        readings.where(to_date("ts") <= cutoff), sensors, events.limit(0)
    )
    assert sorted_values(truncated_df.drop("failed_next_day")) == sorted_values(
        full_df.drop("failed_next_day")
    )
    assert set(
        values(failures.predict_failure_risk(truncated_df, cutoff, cutoff), "risk")
    ) == {(0.0,)}
