"""Maintenance event summaries and analysis of the sensor readings that precede failures.

Matching readings within a day of an event is a range join whose size, for a high-volume asset, is
the product of both row counts. Instead, events and readings are unioned into one timeline, and
running aggregates compute the results for all events in a single pass.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from gaugeline.functions.clock import (
    SECONDS_PER_HOUR,
    bucket_start,
    hour_number,
    timestamp_ntz_literal,
    minute_number,
    seconds_between,
)
from gaugeline.functions.measures import (
    ALERT_THRESHOLD,
    exceeds,
    mean_from_totals,
    outside_limits,
)
from gaugeline.operators.ordering import with_overlapping_blocks, with_previous
from gaugeline.operators.readings import readings_of_type
from gaugeline.rules import FAILURE, INSPECTION, REPAIR, TEMPERATURE
from gaugeline.runtime import materialize

# Maps each metric column to the function that merges its partial aggregates.
_METRIC_AGGREGATES = {
    "n_readings": F.sum,
    "total": F.sum,
    "peak_value": F.max,
    "n_anomalies": F.sum,
}

# Size of an asset's timeline blocks, in warning horizons. Blocks overlap by one horizon per side.
_HORIZONS_PER_BLOCK = 8


def maintenance_summary(assets: DataFrame, events: DataFrame) -> DataFrame:
    """Return event counts, mean failure severity, and MTBF and MTTR in hours for each asset.

    Events are deduplicated, keeping the highest severity. Each failure is matched to the first
    repair at or after it; unmatched failures are excluded from the mean time to repair.
    """
    is_failure = _is_event_type(FAILURE)
    is_repair = _is_event_type(REPAIR)
    ts = col("ts")
    deduped_events = (
        events.groupBy("asset_id", "ts", "event_type")
        .agg(F.max("severity").alias("severity"))
        .withColumn("repair_ts", when(is_repair, ts))
        .withColumn("block", -minute_number(ts))
    )
    # Sort newest first, with repairs first on ties, so the preceding repair is the next one in time.
    newest_first = [timestamp_ntz_literal(datetime.min) - ts, ~is_repair, "event_type"]
    events_with_repair = with_previous(
        deduped_events, "asset_id", newest_first, "repair_ts", "repaired_at"
    )

    failure_ts = when(is_failure, ts)
    failure_span_sec = seconds_between(F.min(failure_ts), F.max(failure_ts))
    mtbf_sec = try_divide(failure_span_sec, count(failure_ts) - 1)
    mttr_sec = avg(seconds_between(failure_ts, col("repaired_at")))
    summary = events_with_repair.groupBy("asset_id").agg(
        count_if(_is_event_type(INSPECTION)).alias("n_inspections"),
        count_if(is_repair).alias("n_repairs"),
        count_if(is_failure).alias("n_failures"),
        avg(when(is_failure, col("severity"))).alias("mean_failure_severity"),
        (mtbf_sec / SECONDS_PER_HOUR).alias("mean_hours_between_failures"),
        (mttr_sec / SECONDS_PER_HOUR).alias("mean_hours_to_repair"),
    )
    all_assets = assets.select("asset_id").join(summary, "asset_id", "left")
    return all_assets.fillna(0, ["n_inspections", "n_repairs", "n_failures"])


def pre_failure_conditions(
    events: DataFrame, sensors: DataFrame, readings: DataFrame, hours: int = 24
) -> DataFrame:
    """Aggregate each sensor's readings over the ``hours`` leading up to each failure of its asset.

    Time is bucketed into periods as long as the lookback window. Each window is then a suffix of
    one period plus a prefix of the next, both computed with running aggregates. These use
    per-minute aggregates; raw readings are only needed in the two minutes at the window boundaries.
    """
    failure_sensors = events.where(_is_event_type(FAILURE)).join(sensors, "asset_id")
    # A boundary aggregates back to the start of its period (1) or forward to the end (-1).
    end = struct("ts", lit(1).alias("direction"))
    start = struct(
        (col("ts") - timedelta(hours=hours)).alias("ts"), lit(-1).alias("direction")
    )
    boundaries = materialize(
        failure_sensors.select("event_id", "sensor_id", inline(array(start, end)))
    )
    # Including the hour in the join key prunes other readings and spreads a hot sensor across tasks.
    hour = hour_number(col("ts"))
    lookback_hours = explode(sequence(hour - hours, hour)).alias("hour_no")
    limits = materialize(
        failure_sensors.select(
            "sensor_id", "min_value", "max_value", lookback_hours
        ).distinct()
    )
    reading_metrics = readings.withColumn("hour_no", hour).join(
        limits, ["sensor_id", "hour_no"]
    )
    reading_metrics = reading_metrics.select(
        "sensor_id",
        "ts",
        lit(1).alias("n_readings"),
        col("value").alias("total"),
        col("value").alias("peak_value"),
        outside_limits().cast("int").alias("n_anomalies"),
    )

    minute = minute_number(col("ts"))
    full_minutes = _aggregate_to_boundaries(
        reading_metrics,
        boundaries,
        cell=floor(minute / (60 * hours)),
        place=minute,
        closed_start=False,
    )
    boundary_readings = reading_metrics.withColumn("minute_no", minute).join(
        boundaries.withColumn("minute_no", minute),
        ["sensor_id", "minute_no"],
        "left_semi",
    )
    partial_minutes = _aggregate_to_boundaries(
        boundary_readings,
        boundaries,
        cell=minute,
        place=col("ts") - timestamp_ntz_literal(datetime.min),
        closed_start=True,
    )
    metrics = _merge_metrics(
        full_minutes.unionByName(partial_minutes), "event_id", "sensor_id"
    )
    return (
        failure_sensors.join(metrics, ["event_id", "sensor_id"], "left")
        .fillna(0, ["n_readings", "n_anomalies"])
        .select(
            "event_id",
            "sensor_id",
            "asset_id",
            "sensor_type",
            "n_readings",
            mean_from_totals().alias("mean_value"),
            "peak_value",
            "n_anomalies",
        )
    )


def alerts_before_failures(
    assets: DataFrame,
    sensors: DataFrame,
    minutes: DataFrame,
    events: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    hours: int = 24,
) -> DataFrame:
    """Count each asset's temperature alerts and failures, and how many of each have a match.

    An alert matches a failure that occurs within ``hours`` after the alert's minute ends. Alerts
    end on minute boundaries, so all failures strictly inside one minute match the same alerts and
    are aggregated into one row. An asset's timeline therefore has at most three rows per minute.
    """
    alerts = (
        readings_of_type(minutes, sensors, TEMPERATURE)
        .where(exceeds(col("mean_value"), threshold))
        .select(
            "asset_id",
            (col("minute") + timedelta(minutes=1)).alias("ts"),
            lit(0).alias("n"),
        )
    )
    failures = (
        events.where(_is_event_type(FAILURE))
        .select("asset_id", "ts", bucket_start("ts", "1 minute").alias("minute"))
        .distinct()
        .groupBy("asset_id", "minute", col("ts") == col("minute"))
        .agg(F.min("ts").alias("ts"), count("*").alias("n"))
        .select("asset_id", "ts", "n")
    )
    ts = col("ts")
    is_alert = col("n") == 0
    horizon = timedelta(hours=hours)
    block_window = Window.partitionBy("asset_id", "block")
    points = alerts.unionByName(failures).withColumn("place", minute_number(ts))
    overlap = 60 * hours
    timeline = with_overlapping_blocks(
        points, "place", _HORIZONS_PER_BLOCK * overlap, overlap, overlap
    )
    timeline = timeline.withColumns(
        {
            "since_alert": ts
            - F.max(when(is_alert, ts)).over(block_window.orderBy(ts)),
            "to_failure": F.min(when(~is_alert, ts)).over(
                block_window.orderBy(ts.desc())
            )
            - ts,
        }
    ).where("own")
    counts = timeline.groupBy("asset_id").agg(
        count_if(is_alert).alias("n_alerts"),
        count_if(is_alert & (col("to_failure") <= horizon)).alias("n_useful_alerts"),
        F.sum("n").alias("n_failures"),
        F.sum(when(col("since_alert") <= horizon, col("n"))).alias("n_warned_failures"),
    )
    return assets.select("asset_id").join(counts, "asset_id", "left").fillna(0)


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def _merge_metrics(metrics: DataFrame, *keys: Column | str) -> DataFrame:
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in _METRIC_AGGREGATES.items()
    )
    return metrics.groupBy(*keys).agg(*agg_exprs)


def _aggregate_to_boundaries(
    reading_metrics: DataFrame,
    boundaries: DataFrame,
    cell: Column,
    place: Column,
    closed_start: bool,
) -> DataFrame:
    """For each window boundary, aggregate the rows in its time bucket that lie in its direction.

    ``cell`` is the time bucket and ``place`` is the sort position. Rows at the boundary's own
    position are included only for a start boundary, and only if ``closed_start`` is true.
    """
    partition_keys = ["sensor_id", "cell", "direction"]
    bucketed_boundaries = boundaries.withColumns({"cell": cell, "place": place})
    markers = bucketed_boundaries.select(*partition_keys, "place").distinct()
    directions = markers.groupBy("sensor_id", "cell").agg(
        collect_set("direction").alias("direction")
    )
    partial_metrics = (
        _merge_metrics(
            reading_metrics, "sensor_id", cell.alias("cell"), place.alias("place")
        )
        .join(directions, ["sensor_id", "cell"])
        .withColumn("direction", explode("direction"))
    )
    is_marker = col("is_stop")
    marker_sorts_last = (col("direction") == -1) & lit(closed_start)
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(col("place") * col("direction"), is_marker == marker_sorts_last)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    boundary_metrics = (
        partial_metrics.withColumn("is_stop", lit(False))
        .unionByName(markers.withColumn("is_stop", lit(True)), allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in _METRIC_AGGREGATES.items()
            }
        )
        .where(is_marker)
    )
    return bucketed_boundaries.join(
        boundary_metrics, [*partition_keys, "place"]
    ).select("event_id", "sensor_id", *_METRIC_AGGREGATES)
