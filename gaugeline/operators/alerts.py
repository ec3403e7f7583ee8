"""Alerts over full sensor histories: overheating, outliers, reporting gaps and stuck values."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    stddev_samp,
    to_date,
    unix_date,
    when,
)

from gaugeline.functions.clock import (
    MINUTES_PER_DAY,
    bucket_start,
    hour_number,
    timestamp_ntz_literal,
    minute_number,
    seconds_between,
)
from gaugeline.functions.measures import ALERT_THRESHOLD, BAND_TOLERANCE, exceeds
from gaugeline.operators.ordering import with_overlapping_blocks, with_previous
from gaugeline.runtime import materialize, task_count

# Block size in baseline windows. Blocks overlap by one window, so 1/8 of the rows are duplicated.
_BASELINES_PER_BLOCK = 8


def alert_episodes(
    minutes: DataFrame,
    pairs: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    max_gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Sessionize alert minutes into episodes, ended by a normal minute or a gap over ``max_gap``.

    Runs are computed once per sensor within day-aligned blocks. Only runs at a block boundary are
    then merged across blocks, and the result is joined to the sensor pairs last.
    """
    pair_sensors = pairs.select("pair_id", col("temp_sensor_id").alias("sensor_id"))
    block = floor(minute_number(col("minute")) / (MINUTES_PER_DAY * (max_gap.days + 1)))
    block_window = Window.partitionBy("sensor_id", "block").orderBy("minute")
    is_alert = exceeds(col("mean_value"), threshold)
    alert_minutes = (
        minutes.join(pair_sensors, "sensor_id", "left_semi")
        .withColumn("block", block)
        .select(
            "sensor_id",
            "block",
            col("minute").alias("first_minute"),
            col("minute").alias("last_minute"),
            lit(1).alias("n_alerts"),
            col("mean_value").alias("peak_temp"),
            lag(is_alert).over(block_window).alias("alert_before"),
            lead(is_alert).over(block_window).alias("alert_after"),
        )
        .where(exceeds(col("peak_temp"), threshold))
    )
    is_interior = col("alert_before").isNotNull() & col("alert_after").isNotNull()
    runs = _merge_runs(alert_minutes, max_gap)
    return (
        _merge_runs(runs.withColumn("block", when(is_interior, col("block"))), max_gap)
        .join(pair_sensors, "sensor_id")
        .select("pair_id", "first_minute", "last_minute", "n_alerts", "peak_temp")
    )


def adaptive_alerts(
    minutes: DataFrame,
    baseline_minutes: int = 180,
    min_baseline: int = 10,
    n_stddevs: float = 3.0,
) -> DataFrame:
    """Return minutes more than ``n_stddevs`` standard deviations from the sensor's rolling mean."""
    numbered_minutes = minutes.withColumn("minute_no", minute_number(col("minute")))
    block_minutes = _BASELINES_PER_BLOCK * baseline_minutes
    baseline_window = (
        Window.partitionBy("sensor_id", "block")
        .orderBy("minute_no")
        .rangeBetween(-baseline_minutes, -1)
    )
    residual = col("mean_value") - col("baseline_mean")
    return (
        with_overlapping_blocks(
            numbered_minutes, "minute_no", block_minutes, behind=baseline_minutes
        )
        .withColumns(
            {
                "n_baseline": count("mean_value").over(baseline_window),
                "baseline_mean": avg("mean_value").over(baseline_window),
                "deviation": stddev_samp("mean_value").over(baseline_window),
            }
        )
        .where(col("own") & (col("n_baseline") >= min_baseline))
        .where(F.abs(residual) > n_stddevs * col("deviation") + BAND_TOLERANCE)
        .withColumn("direction", when(residual > 0, "high").otherwise("low"))
        .select(
            "sensor_id",
            "minute",
            "mean_value",
            "n_baseline",
            "baseline_mean",
            "direction",
        )
    )


def reporting_gaps(
    readings: DataFrame, now: datetime, max_gap_sec: int = 600
) -> DataFrame:
    """Return reporting gaps over ``max_gap_sec``. A gap still open at ``now`` is ``ongoing``.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last reading
    of each bucket are shuffled and sorted.
    """
    buckets = (
        readings.where(col("ts") <= timestamp_ntz_literal(now))
        .groupBy("sensor_id", bucket_start("ts", f"{max_gap_sec:d} seconds"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("gap_start"))
        .select("sensor_id", "first_ts", "gap_start")
    )
    buckets_by_day = materialize(buckets).withColumn(
        "block", -unix_date(to_date("first_ts"))
    )
    newest_first = [timestamp_ntz_literal(now) - col("first_ts")]
    return (
        with_previous(buckets_by_day, "sensor_id", newest_first, "first_ts", "resumed")
        .withColumn("gap_end", coalesce("resumed", timestamp_ntz_literal(now)))
        .withColumn("gap_seconds", seconds_between(col("gap_start"), col("gap_end")))
        .where(col("gap_seconds") > max_gap_sec)
        .withColumn("ongoing", col("resumed").isNull())
        .select("sensor_id", "gap_start", "gap_end", "gap_seconds", "ongoing")
    )


def stuck_periods(
    readings: DataFrame, min_times: int = 10, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Return constant-value runs spanning at least ``min_times`` distinct timestamps.

    A run that includes the sensor's latest reading is marked ``ongoing``.

    Runs are computed per sensor and hour. Only an hour's first and last runs can belong to a longer
    run, so at most two rows per hour are compared across the sensor's full history.
    The readings are counted first so that no task sorts much more than ``rows_per_task`` rows.
    """
    n_partitions = max(
        task_count(readings.sparkSession), -(-readings.count() // rows_per_task)
    )
    hour_window = Window.partitionBy("sensor_id", "block").orderBy("ts", "reading_id")
    value_changed = lag("value").over(hour_window) != col("value")
    # Most readings differ from both neighbours and would form single-row runs too short to qualify.
    is_singleton = (
        value_changed
        & (lead("value").over(hour_window) != col("value"))
        & lit(min_times > 1)
    )
    runs = (
        readings.withColumn("block", hour_number(col("ts")))
        .repartition(n_partitions, "sensor_id", "block")
        .withColumns(
            {
                "changes": value_changed,
                "is_lone": is_singleton,
                "repeats": ~value_changed & (lag("ts").over(hour_window) == col("ts")),
                "is_last": lead("ts").over(hour_window).isNull(),
            }
        )
        .withColumn("run", count_if("changes").over(hour_window))
        .where("is_last OR is_lone IS NOT TRUE")
        .groupBy("sensor_id", "block", "run")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("value").alias("value"),
            count("*").alias("n_readings"),
            (count("*") - count_if("repeats")).alias("n_times"),
            (bool_or("is_last") | (col("run") == 0)).alias("on_edge"),
        )
        .where(col("on_edge") | (col("n_times") >= min_times))
        .withColumn("inside", when(~col("on_edge"), col("block")))
    )
    run_window = Window.partitionBy("sensor_id", "inside").orderBy("block", "run")
    is_period_start = (col("run") > 0) | (lag("value").over(run_window) != col("value"))
    is_newest = col("on_edge") & lead("run").over(run_window).isNull()
    return (
        runs.repartition(n_partitions, "sensor_id", "inside")
        .withColumns({"starts": is_period_start, "is_newest": is_newest})
        .withColumn("period", count_if("starts").over(run_window))
        .groupBy("sensor_id", "inside", "period")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("value").alias("value"),
            F.sum("n_readings").alias("n_readings"),
            bool_or("is_newest").alias("ongoing"),
            F.sum("n_times").alias("n_times"),
        )
        .where(col("n_times") >= min_times)
        .drop("inside", "period", "n_times")
    )


def _merge_runs(runs: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge a block's consecutive runs unless split by a normal minute or a gap over ``max_gap``.

    ``alert_before`` and ``alert_after`` hold the alert status of the reported minutes adjacent to a
    run, and are null at the boundaries of the run's original block.
    """
    block_window = Window.partitionBy("sensor_id", "block").orderBy("first_minute")
    gap = col("first_minute") - lag("last_minute").over(block_window)
    is_episode_start = (
        ~col("alert_before") | ~lag("alert_after").over(block_window) | (gap > max_gap)
    )
    return (
        runs.withColumn("starts", is_episode_start)
        .withColumn("episode", count_if("starts").over(block_window))
        .groupBy("sensor_id", "block", "episode")
        .agg(
            min_by("alert_before", "first_minute").alias("alert_before"),
            max_by("alert_after", "last_minute").alias("alert_after"),
            F.min("first_minute").alias("first_minute"),
            F.max("last_minute").alias("last_minute"),
            F.sum("n_alerts").alias("n_alerts"),
            F.max("peak_temp").alias("peak_temp"),
        )
    )
