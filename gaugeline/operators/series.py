"""Resample readings to minutes and align each pair's temperature and auxiliary series.

Partial aggregation yields one row per sensor and minute regardless of sampling rate. Nearest-minute
matching is then partitioned by day, so a long history is also distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gaugeline.functions.clock import MINUTES_PER_DAY, bucket_start, minute_number
from gaugeline.operators.ordering import with_overlapping_blocks
from gaugeline.rules import VIBRATION
from gaugeline.runtime import materialize

ROLES = ("temp", "aux")

# Maximum gap, in minutes, between a temperature value and its matched auxiliary value.
NEAREST_TOLERANCE_MINUTES = 2


def aux_label() -> Column:
    """Return the auxiliary series label. It is display-only; sensor ids determine the roles."""
    return coalesce("aux_label", lit(VIBRATION)).alias("aux_label")


def unpivot_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into two ``(pair_id, role, sensor_id)`` rows so one join covers both."""
    by_role = pairs.select(
        "pair_id", *(col(f"{role}_sensor_id").alias(role) for role in ROLES)
    )
    return by_role.unpivot("pair_id", list(ROLES), "role", "sensor_id")


def minute_means(readings: DataFrame) -> DataFrame:
    """Compute the mean per sensor and minute. Minutes without readings are not gap-filled."""
    return readings.groupBy(
        "sensor_id", bucket_start("ts", "1 minute").alias("minute")
    ).agg(count("value").alias("n_readings"), avg("value").alias("mean_value"))


def temperature_series(minutes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(pair_id, minute, temp)`` for callers that do not need the auxiliary series."""
    temp_sensors = pairs.select("pair_id", col("temp_sensor_id").alias("sensor_id"))
    temperatures = minutes.withColumnRenamed("mean_value", "temp")
    return temperatures.join(temp_sensors, "sensor_id").select(
        "pair_id", "minute", "temp"
    )


def align_exact(minutes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``temp`` and ``aux`` columns for each minute in which either sensor reported."""
    return _pivot_by_role(minutes.join(unpivot_pairs(pairs), "sensor_id"))


def value_for_role(role: str, column: str) -> Column:
    """Return ``column`` for rows with the given role, and null otherwise."""
    return when(col("role") == role, col(column))


def filter_complete_pairs(aligned: DataFrame) -> DataFrame:
    return aligned.where(col("temp").isNotNull() & col("aux").isNotNull())


def align_nearest(
    minutes: DataFrame, pairs: DataFrame, tolerance: int = NEAREST_TOLERANCE_MINUTES
) -> DataFrame:
    """Match each of a pair's temperature minutes to the nearest auxiliary minute.

    ``aux_minute`` is within ``tolerance`` minutes in either direction; ties resolve to the earlier
    minute. Both ``aux_minute`` and ``aux`` are null if there is no match.
    """
    return _with_nearest_aux(minutes, pairs, tolerance).where(col("temp").isNotNull())


def pair_series(
    minutes: DataFrame, pairs: DataFrame, tolerance: int = NEAREST_TOLERANCE_MINUTES
) -> DataFrame:
    """Return the minutes that have both values, for use as forecast training data.

    Values are matched on the same minute (``alignment`` is ``exact``). Only pairs with no exact
    matches fall back to the nearest auxiliary minute (``nearest``).
    """
    return PairedHistory(minutes, pairs).matches(tolerance)


class PairedHistory:
    """Aligned temperature and auxiliary series per pair, with minute counts in ``coverage``."""

    def __init__(self, minutes: DataFrame, pairs: DataFrame):
        self._aligned = materialize(align_exact(minutes, pairs), "aligned")
        counts = (count(role).alias(f"n_{role}_minutes") for role in ROLES)
        n_exact = count(col("temp") + col("aux")).alias("n_exact")
        self.coverage = materialize(
            self._aligned.groupBy("pair_id").agg(*counts, n_exact), "pairs"
        )

    def matches(self, tolerance: int = NEAREST_TOLERANCE_MINUTES) -> DataFrame:
        """See :func:`pair_series`. The as-of join runs only for pairs with no exact match."""
        disjoint_pairs = self.coverage.where(
            "n_exact = 0 AND n_temp_minutes > 0 AND n_aux_minutes > 0"
        )
        bucketed = _bucket_by_day(
            self._aligned.join(disjoint_pairs, "pair_id", "left_semi"), tolerance
        )
        nearest = filter_complete_pairs(
            _bidirectional_asof_join(bucketed, tolerance)
        ).drop("aux_minute")
        nearest = materialize(nearest, "matches").withColumn(
            "alignment", lit("nearest")
        )
        return (
            filter_complete_pairs(self._aligned)
            .withColumn("alignment", lit("exact"))
            .union(nearest)
        )


def count_readings_per_pair(
    readings: DataFrame, pairs: DataFrame, output_col: str
) -> DataFrame:
    """Count the readings from either sensor of each pair into ``output_col``."""
    return (
        unpivot_pairs(pairs)
        .dropDuplicates(["pair_id", "sensor_id"])
        .join(readings.groupBy("sensor_id").count(), "sensor_id", "left")
        .groupBy("pair_id")
        .agg(coalesce(F.sum("count"), lit(0)).alias(output_col))
    )


def pair_input_status(
    minutes: DataFrame, pairs: DataFrame, tolerance: int = NEAREST_TOLERANCE_MINUTES
) -> DataFrame:
    """Return each pair's per-sensor minute counts, match counts and alignment status."""
    has_temp = col("temp").isNotNull()
    has_aux = col("aux_minute") == col("minute")
    conditions = {
        "n_temp_minutes": has_temp,
        "n_aux_minutes": has_aux,
        "n_exact": has_temp & has_aux,
        "n_near": has_temp & col("aux_minute").isNotNull(),
    }
    counts = (
        _with_nearest_aux(minutes, pairs, tolerance)
        .groupBy("pair_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    status = (
        when(least("n_temp_minutes", "n_aux_minutes") == 0, "no_readings")
        .when(col("n_exact") > 0, "exact")
        .when(col("n_near") > 0, "nearest")
        .otherwise("no_pairs")
    )
    same_sensor = col("temp_sensor_id") == col("aux_sensor_id")
    return (
        pairs.join(counts, "pair_id", "left")
        .fillna(0, list(conditions))
        .select(
            "pair_id",
            *conditions,
            same_sensor.alias("same_sensor"),
            status.alias("status"),
        )
    )


def hourly_chart_points(minutes: DataFrame) -> DataFrame:
    """Downsample each sensor's minute means to hourly first/last/min/max to keep chart peaks."""
    return minutes.groupBy(
        "sensor_id", bucket_start("minute", "1 hour").alias("hour_start")
    ).agg(
        count("*").alias("n_minutes"),
        min_by("mean_value", "minute").alias("first_mean"),
        max_by("mean_value", "minute").alias("last_mean"),
        F.min("mean_value").alias("min_mean"),
        F.max("mean_value").alias("max_mean"),
    )


def _pivot_by_role(role_minutes: DataFrame, *extra_group_cols: str) -> DataFrame:
    role_values = (
        F.max(value_for_role(role, "mean_value")).alias(role) for role in ROLES
    )
    return role_minutes.groupBy("pair_id", "minute", *extra_group_cols).agg(
        *role_values
    )


def _bucket_by_day(minutes: DataFrame, tolerance: int) -> DataFrame:
    numbered = minutes.withColumn("minute_no", minute_number(col("minute")))
    return with_overlapping_blocks(
        numbered, "minute_no", MINUTES_PER_DAY, tolerance, tolerance
    )


def _with_nearest_aux(
    minutes: DataFrame, pairs: DataFrame, tolerance: int
) -> DataFrame:
    role_minutes = _bucket_by_day(minutes, tolerance).join(
        unpivot_pairs(pairs), "sensor_id"
    )
    # Repartition up front so the pivot and the window share one shuffle.
    bucketed = _pivot_by_role(
        role_minutes.repartition("pair_id", "block"), "minute_no", "block", "own"
    )
    return _bidirectional_asof_join(bucketed, tolerance)


def _bidirectional_asof_join(bucketed: DataFrame, tolerance: int) -> DataFrame:
    """Perform a nearest-match as-of join using lag and lead over one time-ordered window."""
    block_window = Window.partitionBy("pair_id", "block").orderBy("minute_no")
    aux_point = when(col("aux").isNotNull(), struct("minute_no", "minute", "aux"))
    neighbours = bucketed.withColumn("point", aux_point).withColumns(
        {
            "earlier": coalesce(
                "point", expr("lag(point) IGNORE NULLS").over(block_window)
            ),
            "later": expr("lead(point) IGNORE NULLS").over(block_window),
        }
    )
    backward_gap = col("minute_no") - col("earlier.minute_no")
    forward_gap = col("later.minute_no") - col("minute_no")
    nearest = when(backward_gap <= least(forward_gap, lit(tolerance)), col("earlier"))
    nearest = nearest.when(forward_gap <= tolerance, col("later"))
    return neighbours.where("own").select(
        "pair_id",
        "minute",
        "temp",
        nearest["minute"].alias("aux_minute"),
        nearest["aux"].alias("aux"),
    )
