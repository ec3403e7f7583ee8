"""Backfill plans for the streaming jobs. Each replays a dataset and returns the output table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gaugeline.forecasting.examples import FEATURES, LABEL, build_train_test_examples
from gaugeline.functions.clock import timestamp_ntz_literal
from gaugeline.jobs.training import load_fleet_model, save_fleet_model
from gaugeline.operators.readings import readings_since
from gaugeline.rules import STORED
from gaugeline.runtime import (
    SMALL_FILE_SETTINGS,
    materialize,
    create_scratch_folder,
    session_settings,
)
from gaugeline.schemas import (
    READINGS,
    REJECTED_READINGS,
    SENSOR_PAIRS,
    SENSORS,
    SERIAL_LINES,
    SERIAL_LOGS,
    STAGED_READINGS,
    READINGS_WITH_LINEAGE,
)
from gaugeline.sources.archive import restore_serial_logs
from gaugeline.sources.dataset import Dataset, read_table, read_tables
from gaugeline.sources.store import Store, create_working_copy
from gaugeline.streaming import forecasts, intake, sensors
from gaugeline.streaming import pairs as views
from gaugeline.streaming.backfill import (
    DEFAULT_NUM_BATCHES,
    backfill,
    split_into_batches,
)

# The live forecast model trains on readings before this cutoff and scores the rest.
GO_LIVE = datetime(2025, 7, 3)


def stream_ingest_serial_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files incrementally with random noise disabled and return the stored readings."""
    dataset = Dataset(spark, data_dir)
    manifest_path = dataset.location(SERIAL_LOGS)
    lines = dataset.read(SERIAL_LINES)
    store = create_working_copy(spark, data_dir, SENSORS)
    log_dir = create_scratch_folder(spark, "logs")
    for batch in split_into_batches(lines, "log_id"):
        restore_serial_logs(batch, log_dir)
        with session_settings(spark, SMALL_FILE_SETTINGS):
            intake.start_log_ingest(
                store, manifest_path, log_dir, noise_seed=None
            ).awaitTermination()
    stored = store.read(READINGS_WITH_LINEAGE)
    return stored.select("log_id", "ordinal", "role", "sensor_id", "ts", "value")


def stream_validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate out-of-order staged readings and return the accepted and quarantined rows."""
    store = create_working_copy(spark, data_dir, SENSORS)
    staged = read_table(spark, data_dir, STAGED_READINGS)
    batches = staged.randomSplit([1.0] * DEFAULT_NUM_BATCHES, seed=0)
    backfill(
        STAGED_READINGS, batches, lambda stream: intake.start_validation(stream, store)
    )
    columns = ["row_id", "sensor_id", "ts", "value"]
    accepted = store.read(READINGS_WITH_LINEAGE).select(
        *columns, lit(STORED).alias("status")
    )
    quarantined = store.read(REJECTED_READINGS).select(
        *columns, col("reason").alias("status")
    )
    return accepted.unionByName(quarantined)


def stream_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's minute means, updated incrementally."""
    store = _backfill_store(
        read_table(spark, data_dir, READINGS), sensors.start_minute_means
    )
    return sensors.stored_minute_means(store)


def stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings flagged on arrival as outside their sensor's limits."""
    readings, limits = read_tables(spark, data_dir, READINGS, SENSORS)
    store = _backfill_store(
        readings, lambda stream, sink: sensors.start_anomalies(stream, limits, sink)
    )
    return store.read(sensors.LIVE_ANOMALIES)


def stream_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest value and reading count, updated incrementally."""
    store = _backfill_store(
        read_table(spark, data_dir, READINGS), sensors.start_sensor_state
    )
    return store.read(sensors.SENSOR_STATE)


def stream_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live alert feed, corrected for late-arriving readings."""
    tables = read_tables(spark, data_dir, READINGS, SENSOR_PAIRS)
    return _backfill_pair_view(*tables, views.TemperatureAlerts()).read(
        views.LIVE_ALERTS
    )


def stream_pair_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes with readings from both sensors of a pair, joined incrementally."""
    tables = read_tables(spark, data_dir, READINGS, SENSOR_PAIRS)
    return _backfill_pair_view(*tables, views.PairedMinutes()).read(
        views.PAIRED_MINUTES
    )


def stream_sliding_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard KPIs over three-hour sliding windows, updated incrementally."""
    tables = read_tables(spark, data_dir, READINGS, SENSOR_PAIRS)
    return _backfill_pair_view(*tables, views.SlidingKpis()).read(views.SLIDING_KPIS)


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model offline on data before ``GO_LIVE`` and score later minutes as they arrive."""
    readings, pairs = read_tables(spark, data_dir, READINGS, SENSOR_PAIRS)
    history = build_train_test_examples(
        readings.where(col("ts") < timestamp_ntz_literal(GO_LIVE)), pairs
    )
    history = materialize(history.select(*FEATURES, LABEL), "examples")
    model_path = save_fleet_model(history, create_scratch_folder(spark, "forecast"))
    scoring_view = forecasts.ForecastScoring(load_fleet_model(spark, model_path))
    store = _backfill_pair_view(readings_since(readings, GO_LIVE), pairs, scoring_view)
    return store.read(forecasts.LIVE_PREDICTIONS).drop("model_version")


def stream_forecast_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast with automatic retraining; return each batch's live error and decision."""
    tables = read_tables(spark, data_dir, READINGS, SENSOR_PAIRS)
    store = _backfill_pair_view(*tables, forecasts.ForecastRetraining())
    return store.read(forecasts.FORECAST_LOG).drop("model_location").orderBy("batch_no")


def _backfill_store(
    readings: DataFrame, start: Callable[[DataFrame, Store], StreamingQuery]
) -> Store:
    """Backfill a new store by replaying readings in ingestion order, including late data."""
    store = Store(
        readings.sparkSession, create_scratch_folder(readings.sparkSession, "store")
    )
    backfill(
        READINGS,
        split_into_batches(readings, "reading_id"),
        lambda stream: start(stream, store),
    )
    return store


def _backfill_pair_view(
    readings: DataFrame, pairs: DataFrame, view: views.PairView
) -> Store:
    return _backfill_store(
        readings,
        lambda stream, store: views.start_pair_views(stream, pairs, store, [view]),
    )
