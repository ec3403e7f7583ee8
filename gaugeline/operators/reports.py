"""Operational reports.

Where possible, readings are pre-aggregated per sensor before joining the sensor and asset tables.
This keeps the joins small and avoids skew, even if those tables are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    hour,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from gaugeline.functions.clock import bucket_start, timestamp_ntz_literal
from gaugeline.functions.measures import (
    mean_from_totals,
    outside_limits,
    summed_totals,
    value_totals,
)
from gaugeline.operators.ordering import union_all
from gaugeline.operators.readings import (
    anomalies,
    enrich_readings,
    latest_first_order,
    readings_of_type,
    readings_on_last_day,
    readings_since,
    with_asset_id,
)
from gaugeline.rules import VIBRATION

_READING_WITH_ASSET = ("reading_id", "asset_name", "sensor_type", "ts", "value")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def time_span(readings: DataFrame) -> DataFrame:
    return readings.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def latest_per_sensor(readings: DataFrame, n: int = 5) -> DataFrame:
    """Return the latest ``n`` readings per sensor, ranked from 1 in ``recency``.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``n`` rows
    per sensor.
    """
    recency = F.row_number().over(
        Window.partitionBy("sensor_id").orderBy(*latest_first_order())
    )
    return (
        readings.withColumn("recency", recency)
        .where(col("recency") <= n)
        .select("sensor_id", "recency", "reading_id", "ts", "value")
        .orderBy("sensor_id", "recency")
    )


def latest_readings(
    readings: DataFrame, sensors: DataFrame, assets: DataFrame, n: int = 10
) -> DataFrame:
    """Return the latest ``n`` readings with asset name and sensor type, excluding orphans.

    When referential integrity holds, these are the latest rows overall and take one scan with no
    shuffle. The full table is joined only if that yields fewer than ``n`` matches.
    """

    def get_latest_matched(df: DataFrame) -> DataFrame:
        asset_details = assets.withColumnRenamed("name", "asset_name")
        matched = df.join(sensors, "sensor_id").join(asset_details, "asset_id")
        return (
            matched.orderBy(*latest_first_order()).limit(n).select(*_READING_WITH_ASSET)
        )

    latest = get_latest_matched(readings.orderBy(*latest_first_order()).limit(n))
    arrow_table = latest.toArrow()
    if len(arrow_table) < n:
        return get_latest_matched(readings)
    return readings.sparkSession.createDataFrame(arrow_table, latest.schema)


def readings_near_end(readings: DataFrame, hours: int = 24, n: int = 50) -> DataFrame:
    """Return the latest ``n`` readings within ``hours`` of the maximum ``ts``, not of now."""
    latest = readings.orderBy(*latest_first_order()).limit(n)
    cutoff = (F.max("ts") - timedelta(hours=hours)).alias("start")
    collected = latest.agg(
        cutoff, collect_list(struct(*readings.columns)).alias("rows")
    )
    recent = collected.select("start", inline("rows")).where(col("ts") >= col("start"))
    return recent.drop("start").orderBy(*latest_first_order())


def latest_in_24h(readings: DataFrame, now: datetime, n: int = 50) -> DataFrame:
    recent = readings_since(readings, now - timedelta(hours=24))
    return (
        recent.orderBy(*latest_first_order())
        .limit(n)
        .select("sensor_id", "ts", "value")
    )


def latest_anomalies(readings: DataFrame, sensors: DataFrame, n: int = 20) -> DataFrame:
    return anomalies(readings, sensors).orderBy(*latest_first_order()).limit(n)


def readings_between(
    readings: DataFrame,
    sensors: DataFrame,
    assets: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return enriched readings from ``start`` to ``end`` inclusive, oldest first."""
    filtered = readings.where(
        col("ts").between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
    )
    enriched = enrich_readings(filtered, sensors, assets)
    return enriched.select(*_READING_WITH_ASSET).orderBy("ts", "reading_id")


def asset_totals(
    readings: DataFrame, sensors: DataFrame, assets: DataFrame, grain: str
) -> DataFrame:
    """Count and sum readings per asset and ``period_start``, regardless of sensor unit."""
    period = bucket_start("ts", f"1 {grain}").alias("period_start")
    per_sensor = readings.groupBy("sensor_id", period).agg(*value_totals())
    return (
        with_asset_id(per_sensor, sensors, assets)
        .groupBy("asset_id", "period_start")
        .agg(*summed_totals())
    )


def asset_hourly_means(
    readings: DataFrame, sensors: DataFrame, assets: DataFrame
) -> DataFrame:
    return (
        asset_totals(readings, sensors, assets, "hour")
        .select(
            "asset_id",
            to_date("period_start").alias("day"),
            hour("period_start").alias("hour"),
            mean_from_totals().alias("mean_value"),
        )
        .orderBy("day", "hour", "asset_id")
    )


def asset_summary(
    readings: DataFrame, sensors: DataFrame, assets: DataFrame, grain: str = "second"
) -> DataFrame:
    """Compute each asset's mean per second, or per coarser ``grain``, and add the hour of day.

    Most sensors report less than once a second, so pre-aggregating them would not help here.
    """
    return (
        with_asset_id(readings, sensors, assets)
        .groupBy("asset_id", bucket_start("ts", f"1 {grain}").alias("second_ts"))
        .agg(avg("value").alias("mean_value"))
        .select("asset_id", "second_ts", hour("second_ts").alias("hour"), "mean_value")
    )


def asset_summary_head(
    summary: DataFrame, n: int = 24, asset_id: int | None = None
) -> DataFrame:
    """Return the earliest ``n`` :func:`asset_summary` rows per asset, or for ``asset_id`` only."""
    if asset_id is not None:
        summary = summary.where(col("asset_id") == asset_id)
    row_number = F.row_number().over(
        Window.partitionBy("asset_id").orderBy("second_ts")
    )
    head = summary.withColumn("place", row_number).where(col("place") <= n)
    return head.drop("place").orderBy("asset_id", "second_ts")


def top_vibration_assets(
    readings: DataFrame, sensors: DataFrame, assets: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` assets by mean vibration on the last day that any sensor reported."""
    per_sensor = (
        readings_on_last_day(readings).groupBy("sensor_id").agg(*value_totals())
    )
    return (
        readings_of_type(per_sensor, sensors, VIBRATION)
        .groupBy("asset_id")
        .agg(*summed_totals())
        .join(assets, "asset_id")
        .select(
            "asset_id",
            col("name").alias("asset_name"),
            mean_from_totals().alias("mean_vibration"),
        )
        .orderBy(F.round("mean_vibration", 9).desc(), "asset_id")
        .limit(k)
    )


def sensor_catalog(sensors: DataFrame, assets: DataFrame) -> DataFrame:
    """List the sensor types of each asset that has sensors. Types are unique within an asset."""
    sensor_types = array_join(sort_array(collect_list("sensor_type")), ", ")
    return (
        sensors.groupBy("asset_id")
        .agg(sensor_types.alias("sensor_types"))
        .join(assets, "asset_id")
        .select("asset_id", col("name").alias("asset_name"), "sensor_types")
        .orderBy("asset_id")
    )


def sensor_overview(
    sensors: DataFrame, readings: DataFrame, added_after: int | None = None
) -> DataFrame:
    """Return each sensor's upper limit and reading statistics.

    ``n_added`` counts readings with an id above ``added_after``, or all readings if it is None.
    """
    is_added = lit(True) if added_after is None else col("reading_id") > added_after
    stats = readings.groupBy("sensor_id").agg(
        count("*").alias("n_readings"),
        count_if(is_added).alias("n_added"),
        avg("value").alias("mean_value"),
        F.max("ts").alias("last_ts"),
    )
    overview = sensors.select("sensor_id", "max_value").join(stats, "sensor_id", "left")
    return overview.fillna(0, ["n_readings", "n_added"])


def counts_by_sensor_type(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    return (
        readings.groupBy("sensor_id")
        .count()
        .join(sensors, "sensor_id")
        .groupBy("sensor_type")
        .agg(F.sum("count").alias("n_readings"))
        .orderBy(desc("n_readings"), "sensor_type")
    )


def anomaly_rollup(
    readings: DataFrame, sensors: DataFrame, assets: DataFrame, plants: DataFrame
) -> DataFrame:
    """Roll up count, mean and anomaly count per sensor type at asset, plant and fleet level."""
    per_asset = (
        readings.join(sensors, "sensor_id")
        .groupBy("asset_id", "sensor_type")
        .agg(*value_totals(), count_if(outside_limits()).alias("n_anomalies"))
        .join(assets.join(plants, "plant_id", "left_semi"), "asset_id")
    )
    grouping_sets = [
        ["sensor_type", "asset_id"],
        ["sensor_type", "plant_id"],
        ["sensor_type"],
    ]
    scope = (
        when(col("asset_id").isNotNull(), "asset")
        .when(col("plant_id").isNotNull(), "plant")
        .otherwise("fleet")
    )
    return (
        per_asset.groupingSets(grouping_sets, "sensor_type", "plant_id", "asset_id")
        .agg(*summed_totals(), F.sum("n_anomalies").alias("n_anomalies"))
        .select(
            scope.alias("scope"),
            coalesce("asset_id", "plant_id", lit(0)).alias("scope_id"),
            "sensor_type",
            "n_readings",
            mean_from_totals().alias("mean_value"),
            "n_anomalies",
        )
    )
