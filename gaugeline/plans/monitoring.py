"""Plans for per-minute time series, series alignment and dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import dashboard
from gaugeline.operators import monitoring, readings, series
from gaugeline.runtime import create_scratch_folder
from gaugeline.schemas import METRIC_FILES, READINGS, SENSOR_PAIRS
from gaugeline.sources.archive import restore_metrics
from gaugeline.sources.dataset import EXPORTED_AT, read_table, read_tables
from gaugeline.sources.metrics import read_metrics
from gaugeline.sources.store import create_working_copy


def select_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings from sensors that belong to a pair."""
    paired_sensors = series.unpivot_pairs(_read_pairs(spark, data_dir))
    return readings.select_sensors(
        read_table(spark, data_dir, READINGS), paired_sensors
    )


def minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's readings to one mean per minute."""
    return series.minute_means(read_table(spark, data_dir, READINGS))


def downsample_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor's minute means to hourly chart points, preserving peaks."""
    return series.hourly_chart_points(minute_means(spark, data_dir))


def align_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each pair's two series with a full outer join on minute, leaving gaps as nulls."""
    return series.align_exact(
        minute_means(spark, data_dir), _read_pairs(spark, data_dir)
    )


def align_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each temperature minute to the nearest auxiliary minute within two minutes."""
    return series.align_nearest(
        minute_means(spark, data_dir), _read_pairs(spark, data_dir)
    )


def pair_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's exact minute matches, falling back to nearest matches if it has none."""
    return series.pair_series(
        minute_means(spark, data_dir), _read_pairs(spark, data_dir)
    )


def pair_input_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's alignment status with its input and matched minute counts."""
    return series.pair_input_status(
        minute_means(spark, data_dir), _read_pairs(spark, data_dir)
    )


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paired sensors' raw readings, starting three hours before export time."""
    tables = read_tables(spark, data_dir, READINGS, SENSOR_PAIRS)
    return monitoring.trailing_window(*tables, EXPORTED_AT)


def monitor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled minute series for each pair's two charts."""
    return monitoring.labelled_series(
        _aligned_window(spark, data_dir), _read_pairs(spark, data_dir)
    )


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled chart series in long format, ordered by pair, role and minute."""
    return monitoring.ordered_series(
        _aligned_window(spark, data_dir), _read_pairs(spark, data_dir)
    )


def window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's KPIs and alert count without publishing them."""
    return monitoring.window_kpis(
        _aligned_window(spark, data_dir), _read_pairs(spark, data_dir)
    )


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in the trailing window with a mean temperature above 28 degrees."""
    return monitoring.alert_feed(_window_temperatures(spark, data_dir))


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each pair's per-minute temperatures in the trailing window."""
    return monitoring.temperature_histogram(_window_temperatures(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per pair and candidate threshold to support threshold tuning."""
    return monitoring.threshold_sweep(_window_temperatures(spark, data_dir))


def model_metrics_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each pair's published model metrics from JSON files."""
    metrics_dir = restore_metrics(read_table(spark, data_dir, METRIC_FILES))
    return read_metrics(spark, metrics_dir, _read_pairs(spark, data_dir))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard panels for each pair and return the KPIs."""
    return dashboard.refresh_dashboard(
        create_working_copy(spark, data_dir, READINGS),
        _read_pairs(spark, data_dir),
        metrics_dir=restore_metrics(read_table(spark, data_dir, METRIC_FILES)),
        output_dir=create_scratch_folder(spark, "dashboard"),
        now=EXPORTED_AT,
    ).kpis


def _read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SENSOR_PAIRS)


def _window_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.window_minutes(read_table(spark, data_dir, READINGS), EXPORTED_AT)


def _aligned_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.align_exact(
        _window_minutes(spark, data_dir), _read_pairs(spark, data_dir)
    )


def _window_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.temperature_series(
        _window_minutes(spark, data_dir), _read_pairs(spark, data_dir)
    )
