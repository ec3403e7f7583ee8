"""Asset and sensor health plans: alerts, reporting gaps, maintenance and value profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import alerts, maintenance, profiling
from gaugeline.operators.series import minute_means
from gaugeline.schemas import (
    ASSETS,
    MAINTENANCE_EVENTS,
    READINGS,
    SENSOR_PAIRS,
    SENSORS,
)
from gaugeline.sources.dataset import EXPORTED_AT, read_table, read_tables


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alert minutes into episodes so each overheating event is reported once."""
    readings, pairs = read_tables(spark, data_dir, READINGS, SENSOR_PAIRS)
    return alerts.alert_episodes(minute_means(readings), pairs)


def adaptive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute means that are outliers against the sensor's trailing three-hour baseline."""
    return alerts.adaptive_alerts(minute_means(read_table(spark, data_dir, READINGS)))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting gaps longer than ten minutes, including those ongoing at export time."""
    return alerts.reporting_gaps(read_table(spark, data_dir, READINGS), EXPORTED_AT)


def stuck_sensor_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which a sensor repeated one value at ten or more distinct timestamps."""
    return alerts.stuck_periods(read_table(spark, data_dir, READINGS))


def asset_maintenance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inspections, repairs, failures, MTBF and MTTR per asset."""
    tables = read_tables(spark, data_dir, ASSETS, MAINTENANCE_EVENTS)
    return maintenance.maintenance_summary(*tables)


def pre_failure_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize an asset's sensor readings in the 24 hours before each of its failures."""
    tables = read_tables(spark, data_dir, MAINTENANCE_EVENTS, SENSORS, READINGS)
    return maintenance.pre_failure_conditions(*tables)


def alerts_before_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each asset's pre-failure temperature alerts and its failures with a prior alert."""
    assets, sensors, readings, events = read_tables(
        spark, data_dir, ASSETS, SENSORS, READINGS, MAINTENANCE_EVENTS
    )
    return maintenance.alerts_before_failures(
        assets, sensors, minute_means(readings), events
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate value percentiles per plant and sensor type."""
    return profiling.value_quantiles(
        *read_tables(spark, data_dir, READINGS, SENSORS, ASSETS)
    )


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active sensors and sensor minutes per plant and day."""
    return profiling.reporting_coverage(
        *read_tables(spark, data_dir, READINGS, SENSORS, ASSETS)
    )


def suggest_sensor_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest calibration limits for each sensor from its history, excluding outliers."""
    return profiling.suggest_limits(read_table(spark, data_dir, READINGS))
