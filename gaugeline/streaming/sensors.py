"""Per-sensor streams: minute means, anomalies and latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.clock import bucket_start
from gaugeline.functions.measures import mean_from_totals, value_totals
from gaugeline.jobs.upkeep import upsert_totals
from gaugeline.operators.readings import limit_breaches
from gaugeline.schemas import Table
from gaugeline.sources.store import Store, Transaction
from gaugeline.streaming.runner import start_stream

MINUTE_TOTALS = Table(
    "minute_totals",
    "sensor_id bigint, minute timestamp_ntz, n_readings bigint, total double",
    time_column="minute",
    upsert_key=("sensor_id", "minute"),
)
LIVE_ANOMALIES = Table(
    "live_anomalies",
    "reading_id bigint, sensor_id bigint, sensor_type string, ts timestamp_ntz, value double, "
    "breach string",
    time_column="ts",
)
SENSOR_STATE = Table(
    "sensor_state",
    "sensor_id bigint, reading_id bigint, ts timestamp_ntz, value double, n_readings bigint",
    upsert_key=("sensor_id",),
)


def minute_totals(readings: DataFrame) -> DataFrame:
    minute = bucket_start("ts", "1 minute").alias("minute")
    return readings.groupBy("sensor_id", minute).agg(*value_totals())


def start_minute_means(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Add each batch's counts and sums to the minute totals; see :func:`stored_minute_means`."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        upsert_totals(transaction, MINUTE_TOTALS, minute_totals(batch_df))

    return start_stream("minute_means", readings, store, write_batch, every)


def stored_minute_means(store: Store) -> DataFrame:
    return (
        store.read(MINUTE_TOTALS)
        .withColumn("mean_value", mean_from_totals())
        .drop("total")
    )


def start_anomalies(
    readings: DataFrame, sensors: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append the readings that breach their sensor's limits.

    The join runs inside ``foreachBatch``, where adaptive query execution can handle sensor skew.
    """

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(LIVE_ANOMALIES, limit_breaches(batch_df, sensors))

    return start_stream("anomalies", readings, store, write_batch, every)


def start_sensor_state(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each sensor's latest reading and count. Spark holds one state row per sensor."""
    latest_reading = F.max(struct("ts", "reading_id", "value")).alias("newest")
    state_df = readings.groupBy("sensor_id").agg(
        latest_reading, count("*").alias("n_readings")
    )

    def write_batch(transaction: Transaction, changed_df: DataFrame) -> None:
        transaction.upsert(
            SENSOR_STATE, changed_df.select("sensor_id", "newest.*", "n_readings")
        )

    return start_stream("sensor_state", state_df, store, write_batch, every)
