"""Predicates and aggregates over measured values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

# Means that differ by less than this are treated as equal. Spark's summation order varies, so
# without a tolerance a mean exactly at a threshold would alert in one run and not in the next.
TOLERANCE = 1e-9

# Floating-point tolerance for standard deviation bands, so a constant series has no outliers.
BAND_TOLERANCE = 1e-6

# Degrees Celsius above which a minute's mean temperature raises an alert.
ALERT_THRESHOLD = 28.0


def exceeds(mean: Column, threshold: float) -> Column:
    return mean - threshold > TOLERANCE


def outside_limits() -> Column:
    """Check if ``value`` is below ``min_value`` or above ``max_value``. Null limits never match."""
    value = col("value")
    return (value < col("min_value")) | (value > col("max_value"))


def value_totals() -> list[Column]:
    """Return the count and sum of ``value``. Unlike means, these can be re-aggregated later."""
    return [count("value").alias("n_readings"), F.sum("value").alias("total")]


def summed_totals() -> list[Column]:
    """Roll up :func:`value_totals` to a coarser grain."""
    return [F.sum("n_readings").alias("n_readings"), F.sum("total").alias("total")]


def mean_from_totals() -> Column:
    return try_divide(col("total"), col("n_readings"))
