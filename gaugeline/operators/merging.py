"""Deduplication and upserts for readings.

The readings table allows duplicates, so loading a capture twice duplicates its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

MEASUREMENT_KEY = ["sensor_id", "ts"]


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the first-loaded reading per sensor, timestamp and value, with its occurrence count."""
    return (
        readings.groupBy(*MEASUREMENT_KEY, "value")
        .agg(F.min("reading_id").alias("reading_id"), count("*").alias("n_copies"))
        .select("reading_id", *MEASUREMENT_KEY, "value", "n_copies")
    )


def get_latest_values(df: DataFrame, order_col: str) -> DataFrame:
    """Return the highest ``order_col`` and its associated value for each sensor and timestamp."""
    return df.groupBy(*MEASUREMENT_KEY).agg(
        max_by("value", order_col).alias("value"), F.max(order_col).alias(order_col)
    )


def compute_upserts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert, labelled ``inserted``, ``updated`` or ``kept``.

    Both inputs must have one row per sensor and timestamp, with the value's source ``row_id``. An
    incoming row whose ``row_id`` does not exceed the current one is a redelivery and is ignored.
    """
    existing = current.join(incoming, MEASUREMENT_KEY, "left_semi").select(
        *MEASUREMENT_KEY,
        col("value").alias("old_value"),
        col("row_id").alias("old_row_id"),
    )
    outcome = (
        when(col("old_value").isNull(), "inserted")
        .when(col("old_value") != col("value"), "updated")
        .otherwise("kept")
    )
    return (
        incoming.join(existing, MEASUREMENT_KEY, "left")
        .where(col("old_row_id").isNull() | (col("row_id") > col("old_row_id")))
        .select(*MEASUREMENT_KEY, "value", "row_id", outcome.alias("outcome"))
    )
