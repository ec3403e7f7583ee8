"""Profile stored readings to help choose thresholds and calibration limits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    to_date,
    transform,
    when,
)

from gaugeline.functions.clock import bucket_start
from gaugeline.functions.measures import BAND_TOLERANCE
from gaugeline.operators.readings import enrich_readings
from gaugeline.runtime import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def value_quantiles(
    readings: DataFrame,
    sensors: DataFrame,
    assets: DataFrame,
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles per plant and sensor type from per-task sketches."""
    sketch = percentile_approx(
        "value", list(QUANTILES.values()), round(1 / relative_error)
    )
    quantile_cols = [
        col("levels")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        enrich_readings(readings, sensors, assets)
        .groupBy("plant_id", "sensor_type")
        .agg(count("*").alias("n_readings"), sketch.alias("levels"))
        .select("plant_id", "sensor_type", "n_readings", *quantile_cols)
    )


def reporting_coverage(
    readings: DataFrame, sensors: DataFrame, assets: DataFrame
) -> DataFrame:
    """Count readings, active sensors and covered sensor-minutes per plant and day.

    Distinct minutes are tracked in a 64-bit mask per sensor and hour. The mask is mergeable like
    a distinct-count sketch, but is smaller and exact.
    """
    minute_bit = expr("shiftleft(1L, minute(ts))")
    sensor_days = (
        readings.groupBy("sensor_id", bucket_start("ts", "1 hour").alias("hour_start"))
        .agg(
            count("*").alias("n_readings"),
            bit_count(bit_or(minute_bit)).alias("minutes"),
        )
        .groupBy("sensor_id", to_date("hour_start").alias("day"))
        .agg(F.sum("n_readings").alias("n_readings"), F.sum("minutes").alias("minutes"))
    )
    return (
        sensor_days.join(sensors, "sensor_id")
        .join(assets, "asset_id")
        .groupBy("plant_id", "day")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count("*").alias("active_sensors"),
            F.sum("minutes").alias("sensor_minutes"),
        )
    )


def suggest_limits(
    readings: DataFrame,
    n_sigma: float = 3.0,
    max_passes: int = 10,
    max_array: int = 200_000,
) -> DataFrame:
    """Suggest each sensor's limits as the value range that remains after sigma clipping.

    Each pass drops values more than ``n_sigma`` standard deviations from the mean of the retained
    values; ``n_rounds`` counts the passes that dropped any. Passes operate on value counts. Sensors
    with up to ``max_array`` distinct values are clipped in a single-row array, and larger ones use
    equivalent distributed aggregations.
    """
    counts = readings.groupBy("sensor_id", "value").agg(count("*").alias("n"))
    counts = materialize(counts, "value-counts")
    cardinalities = counts.groupBy("sensor_id").agg(
        count("*").alias("size"), _initial_centre()
    )
    large_sensors = materialize(
        cardinalities.where(col("size") > max_array), "large-sensors"
    )
    clipped = _clip_in_arrays(
        counts.join(large_sensors, "sensor_id", "left_anti"), n_sigma, max_passes
    )
    if not large_sensors.isEmpty():
        large_counts = materialize(
            counts.join(large_sensors, "sensor_id").hint("rebalance"), "value-counts"
        )
        clipped = clipped.unionByName(
            _clip_by_aggregation(large_counts, n_sigma, max_passes)
        )
    return clipped.select(
        "sensor_id",
        "n_readings",
        col("kept.n").alias("n_kept"),
        "n_rounds",
        col("kept.low").alias("suggested_min"),
        col("kept.high").alias("suggested_max"),
    )


def _within_band(value: Column, stats: Column, n_sigma: float) -> Column:
    """Return whether the next clipping pass retains ``value``.

    ``stats`` summarises the currently retained values: their count ``n``, range, and the sums
    ``s1`` and ``s2`` of their offsets and squared offsets from ``centre``. The centre is close to
    the mean, which keeps the variance numerically stable.
    """
    shift = stats["s1"] / stats["n"]
    stddev = sqrt(greatest(stats["s2"] / stats["n"] - shift * shift, lit(0.0)))
    is_inlier = F.abs(value - _mean(stats)) <= n_sigma * stddev + BAND_TOLERANCE
    return value.between(stats["low"], stats["high"]) & is_inlier


def _initial_centre() -> Column:
    return (F.sum(col("n") * col("value")) / F.sum("n")).alias("centre")


def _mean(stats: Column) -> Column:
    return stats["centre"] + stats["s1"] / stats["n"]


def _has_converged(stats: Column, n_sigma: float) -> Column:
    min_in_band, max_in_band = (
        _within_band(stats[bound], stats, n_sigma) for bound in ("low", "high")
    )
    return min_in_band & max_in_band


def _clip_in_arrays(counts: DataFrame, n_sigma: float, max_passes: int) -> DataFrame:
    def summarise(values: Column, centre: Column) -> Column:
        def weighted_sum(term: Callable[[Column], Column]) -> Column:
            return aggregate(
                values, lit(0.0), lambda acc, x: acc + x["n"] * term(x["value"])
            )

        return struct(
            weighted_sum(lambda value: lit(1)).cast("bigint").alias("n"),
            array_min(values["value"]).alias("low"),
            array_max(values["value"]).alias("high"),
            centre.alias("centre"),
            weighted_sum(lambda value: value - centre).alias("s1"),
            weighted_sum(lambda value: (value - centre) * (value - centre)).alias("s2"),
        )

    def build_state(stats: Column, n_rounds: Column) -> Column:
        return struct(stats.alias("kept"), n_rounds.alias("n_rounds"))

    def clip_once(state: Column, pass_no: Column) -> Column:
        stats = state["kept"]
        inliers = F.filter("values", lambda x: _within_band(x["value"], stats, n_sigma))
        new_stats = transform(
            array(inliers), lambda values: summarise(values, _mean(stats))
        )[0]
        return when(_has_converged(stats, n_sigma), state).otherwise(
            build_state(new_stats, pass_no)
        )

    initial_state = build_state(summarise(col("values"), col("centre")), lit(0))
    final_state = aggregate(sequence(lit(1), lit(max_passes)), initial_state, clip_once)
    return (
        counts.groupBy("sensor_id")
        .agg(
            F.sum("n").alias("n_readings"),
            _initial_centre(),
            collect_list(struct("value", "n")).alias("values"),
        )
        .select("sensor_id", "n_readings", inline(array(final_state)))
    )


def _clip_by_aggregation(
    counts: DataFrame, n_sigma: float, max_passes: int
) -> DataFrame:
    offset = col("value") - col("centre")
    stats_agg = struct(
        F.sum("n").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.max("centre").alias("centre"),
        F.sum(col("n") * offset).alias("s1"),
        F.sum(col("n") * offset * offset).alias("s2"),
    ).alias("kept")
    initial_aggs = F.sum("n").alias("n_readings"), stats_agg, lit(0).alias("n_rounds")
    state = materialize(counts.groupBy("sensor_id").agg(*initial_aggs), "clipping")
    stats = col("kept")
    is_converged = _has_converged(stats, n_sigma)
    for pass_no in range(1, max_passes + 1):
        unconverged = state.where(~is_converged)
        if unconverged.isEmpty():
            break
        clipped = (
            counts.join(unconverged, "sensor_id")
            .where(_within_band(col("value"), stats, n_sigma))
            .withColumn("centre", _mean(stats))
            .groupBy("sensor_id", "n_readings")
            .agg(stats_agg, lit(pass_no).alias("n_rounds"))
        )
        state = materialize(state.where(is_converged).unionByName(clipped), "clipping")
    return state
