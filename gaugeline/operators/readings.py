"""Row-level operations on readings: filters, lookups, anomaly detection and moving averages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    floor,
    inline,
    lag,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from gaugeline.functions.clock import timestamp_ntz_literal, minute_number
from gaugeline.functions.measures import outside_limits
from gaugeline.functions.text import number_from_text, time_from_text
from gaugeline.operators.selection import compute_id_ranges, in_ranges
from gaugeline.rules import TEMPERATURE
from gaugeline.runtime import materialize
from gaugeline.schemas import READINGS

# Upper calibration limit for temperature sensors in the operational report, in degrees Celsius.
TEMPERATURE_LIMIT = 72.0


def coerce_readings(df: DataFrame) -> DataFrame:
    """Parse ``ts_text`` and ``value_text`` into ``ts`` and ``value``; invalid text yields null."""
    return df.withColumns(
        {
            "ts": time_from_text(col("ts_text")),
            "value": number_from_text(col("value_text")),
        }
    )


def latest_first_order() -> list[Column]:
    """Return newest-first sort keys. Timestamps often tie, so the last loaded row sorts first."""
    return [desc("ts"), desc("reading_id")]


def prefilter_readings(
    readings: DataFrame, sensors: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Apply pushdown filters on ranges covering ``sensors.sensor_id`` and, optionally, on time."""
    filtered = readings.where(
        in_ranges("sensor_id", compute_id_ranges(sensors, "sensor_id"))
    )
    return filtered if since is None else readings_since(filtered, since)


def select_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Filter readings to the ids in ``sensors.sensor_id`` without duplicating rows."""
    prefiltered = prefilter_readings(readings, sensors)
    return prefiltered.join(sensors, "sensor_id", "left_semi").select(*readings.columns)


def readings_since(readings: DataFrame, start: datetime) -> DataFrame:
    """Return readings at or after ``start``, with no upper bound as logs can be future-dated."""
    return readings.where(col("ts") >= timestamp_ntz_literal(start))


def readings_last_24h(readings: DataFrame, now: datetime) -> DataFrame:
    return readings_since(readings, now - timedelta(hours=24)).select(
        "sensor_id", "ts", "value"
    )


def readings_on_last_day(readings: DataFrame) -> DataFrame:
    """Return readings from the latest calendar day in the data."""
    midnight = to_date(F.max("ts")).cast("timestamp_ntz")
    return readings.where(col("ts") >= readings.agg(midnight).scalar())


def readings_of_type(
    readings: DataFrame, sensors: DataFrame, sensor_type: str
) -> DataFrame:
    """Filter rows to sensors of the given type and add ``asset_id``."""
    matching_sensors = sensors.where(col("sensor_type") == sensor_type).select(
        "sensor_id", "asset_id"
    )
    return readings.join(matching_sensors, "sensor_id").select(
        *readings.columns, "asset_id"
    )


def with_asset_id(
    readings: DataFrame, sensors: DataFrame, assets: DataFrame
) -> DataFrame:
    """Add ``asset_id``, dropping rows with no matching sensor or asset."""
    sensor_assets = sensors.join(assets, "asset_id", "left_semi").select(
        "sensor_id", "asset_id"
    )
    return readings.join(sensor_assets, "sensor_id")


def enrich_readings(
    readings: DataFrame, sensors: DataFrame, assets: DataFrame
) -> DataFrame:
    """Add sensor and asset attributes, dropping rows with no matching sensor or asset.

    Sensors and assets are joined first so that readings need only one join. The lookup is
    materialized because Spark can only estimate a join's size and would never broadcast it.
    """
    asset_details = assets.select(
        "asset_id", col("name").alias("asset_name"), "plant_id"
    )
    added_cols = ["sensor_type", "unit", *asset_details.columns]
    lookup = materialize(
        sensors.join(asset_details, "asset_id").select("sensor_id", *added_cols),
        "sensors",
    )
    return readings.join(lookup, "sensor_id").select(*readings.columns, *added_cols)


def limit_breaches(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find readings outside their calibration limits; ``breach`` is ``low`` or ``high``."""
    sensors_with_limits = sensors.where(
        col("min_value").isNotNull() | col("max_value").isNotNull()
    )
    breach = when(col("value") < col("min_value"), "low").otherwise("high")
    return (
        readings.join(sensors_with_limits, "sensor_id")
        .where(outside_limits())
        .select(
            "reading_id",
            "sensor_id",
            "sensor_type",
            "ts",
            "value",
            breach.alias("breach"),
        )
    )


def anomalies(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    return limit_breaches(readings, sensors).drop("breach")


def with_upper_limit(
    sensors: DataFrame,
    sensor_type: str = TEMPERATURE,
    max_value: float | None = TEMPERATURE_LIMIT,
) -> DataFrame:
    """Set the upper limit to ``max_value`` for sensors of the given type; None clears it."""
    limit = when(col("sensor_type") == sensor_type, lit(max_value).cast("double"))
    return sensors.withColumn("max_value", limit.otherwise(col("max_value")))


def moving_average(
    readings: DataFrame,
    window_size: int = 5,
    block_minutes: int = 60,
    sensor_id: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Add a per-sensor trailing mean over ``window_size`` readings, ordered by sensor and time.

    The table is shuffled once, by sensor and time block, to avoid skew from high-volume sensors.
    Only the preceding ``window_size - 1`` readings are copied into each block. ``sensor_id``
    filters to one sensor, and ``limit`` returns only the first rows.
    """
    if sensor_id is not None:
        readings = readings.where(col("sensor_id") == sensor_id)
    block = floor(minute_number(col("ts")) / block_minutes)
    bucketed = readings.select(*READINGS.columns, block.alias("block"))
    block_window = Window.partitionBy("sensor_id", "block").orderBy("ts", "reading_id")
    smoothed = (
        bucketed.withColumn("own", lit(True))
        .unionByName(_carried(bucketed, window_size - 1).withColumn("own", lit(False)))
        .repartitionByRange("sensor_id", "block")
        .withColumn(
            "moving_mean",
            avg("value").over(block_window.rowsBetween(1 - window_size, 0)),
        )
        .where("own")
        .orderBy("sensor_id", "block", "ts", "reading_id")
        .select(*READINGS.columns, "moving_mean")
    )
    return smoothed if limit is None else smoothed.limit(limit)


def _carried(bucketed: DataFrame, lookback: int) -> DataFrame:
    """Return copies of the ``lookback`` readings that precede each of a sensor's blocks."""
    block_window = Window.partitionBy("sensor_id", "block")
    recency = row_number().over(block_window.orderBy(*latest_first_order()))
    block_tails = bucketed.withColumn("from_end", recency).where(
        col("from_end") <= lookback
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("block", desc("from_end"))
    preceding = collect_list(struct("reading_id", "ts", "value"))
    return (
        block_tails.withColumn(
            "before", preceding.over(sensor_window.rowsBetween(-max(lookback, 1), -1))
        )
        .withColumn("opens_block", lag("block").over(sensor_window) != col("block"))
        .where("opens_block")
        .select("sensor_id", "block", inline("before"))
    )
