"""Operational queries and views over the five core tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.report import DEFAULT_PERIOD, run_report
from gaugeline.operators import readings as views
from gaugeline.operators import reports
from gaugeline.rules import VIBRATION
from gaugeline.runtime import create_scratch_folder
from gaugeline.schemas import ASSETS, CORE_TABLES, PLANTS, READINGS, SENSORS
from gaugeline.sources.dataset import EXPORTED_AT, read_table, read_tables
from gaugeline.sources.store import create_working_copy


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each core table as a sanity check."""
    return reports.table_counts(
        {t.name: read_table(spark, data_dir, t) for t in CORE_TABLES}
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest readings with asset name and sensor type."""
    return reports.latest_readings(
        *read_tables(spark, data_dir, READINGS, SENSORS, ASSETS)
    )


def reading_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest reading timestamps."""
    return reports.time_span(read_table(spark, data_dir, READINGS))


def readings_near_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest readings within 24 hours of the maximum timestamp."""
    return reports.readings_near_end(read_table(spark, data_dir, READINGS))


def asset_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's mean reading per day and hour across all its sensors."""
    return reports.asset_hourly_means(
        *read_tables(spark, data_dir, READINGS, SENSORS, ASSETS)
    )


def asset_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's mean reading per second across all its sensors."""
    return reports.asset_summary(
        *read_tables(spark, data_dir, READINGS, SENSORS, ASSETS)
    )


def asset_summary_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 earliest rows of the summary view for each asset."""
    return reports.asset_summary_head(asset_summary_view(spark, data_dir))


def top_vibration_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three assets by mean vibration on the latest date in the data."""
    return reports.top_vibration_assets(
        *read_tables(spark, data_dir, READINGS, SENSORS, ASSETS)
    )


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensor types installed on each asset."""
    return reports.sensor_catalog(*read_tables(spark, data_dir, SENSORS, ASSETS))


def latest_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest readings for each sensor."""
    return reports.latest_per_sensor(read_table(spark, data_dir, READINGS))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a per-sensor moving average over the current and four preceding readings."""
    return views.moving_average(read_table(spark, data_dir, READINGS))


def counts_by_sensor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per sensor type, ordered by descending count."""
    return reports.counts_by_sensor_type(
        *read_tables(spark, data_dir, READINGS, SENSORS)
    )


def readings_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in the default report period with asset name and sensor type."""
    tables = read_tables(spark, data_dir, READINGS, SENSORS, ASSETS)
    return reports.readings_between(*tables, *DEFAULT_PERIOD)


def readings_last_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, starting 24 hours before export time."""
    return views.readings_last_24h(read_table(spark, data_dir, READINGS), EXPORTED_AT)


def latest_in_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest readings that are at most 24 hours old at export time."""
    return reports.latest_in_24h(read_table(spark, data_dir, READINGS), EXPORTED_AT)


def readings_on_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings on the latest calendar date in the data."""
    return views.readings_on_last_day(read_table(spark, data_dir, READINGS))


def readings_of_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vibration readings with their asset ID."""
    return views.readings_of_type(
        *read_tables(spark, data_dir, READINGS, SENSORS), VIBRATION
    )


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings with sensor and asset attributes."""
    return views.enrich_readings(
        *read_tables(spark, data_dir, READINGS, SENSORS, ASSETS)
    )


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings outside their sensor's calibration limits."""
    return views.anomalies(*read_tables(spark, data_dir, READINGS, SENSORS))


def latest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest anomalies, using a 72-degree upper limit for temperature sensors."""
    readings, sensors = read_tables(spark, data_dir, READINGS, SENSORS)
    return reports.latest_anomalies(readings, views.with_upper_limit(sensors))


def plant_anomaly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts, means and anomalies per sensor type at asset, plant and fleet level."""
    return reports.anomaly_rollup(
        *read_tables(spark, data_dir, READINGS, SENSORS, ASSETS, PLANTS)
    )


def run_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full operational report and return the row count of each saved result."""
    store = create_working_copy(spark, data_dir, *CORE_TABLES)
    return run_report(store, EXPORTED_AT, create_scratch_folder(spark, "report"))
