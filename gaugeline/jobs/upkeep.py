"""Incremental maintenance of tables derived from the readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    hour,
    lit,
    max_by,
    to_date,
    when,
)

from gaugeline.functions.measures import mean_from_totals
from gaugeline.jobs.loading import rejected
from gaugeline.operators.admission import is_stored, judge_staged_readings
from gaugeline.operators.merging import (
    MEASUREMENT_KEY,
    compute_upserts,
    deduplicate_readings,
    get_latest_values,
)
from gaugeline.operators.reports import asset_totals
from gaugeline.runtime import run_concurrently, frees_scratch, materialize
from gaugeline.schemas import ASSETS, READINGS, REJECTED_READINGS, SENSORS, Table
from gaugeline.sources.footprint import DataBounds
from gaugeline.sources.store import (
    Store,
    Transaction,
    all_revisions,
    repartition_by_time,
)

CLEAN_READINGS = Table(
    "clean_readings",
    f"{READINGS.schema}, n_copies bigint",
    time_column="ts",
    cluster_by=READINGS.cluster_by,
)
KEYED_READINGS = Table(
    "keyed_readings",
    "sensor_id bigint, ts timestamp_ntz, value double, row_id bigint",
    time_column="ts",
    upsert_key=("sensor_id", "ts"),
)
HOURLY_TOTALS = Table(
    "hourly_totals",
    "asset_id bigint, period_start timestamp_ntz, n_readings bigint, total double, n_added bigint",
    time_column="period_start",
    upsert_key=("asset_id", "period_start"),
)
# Tracks the staged rows already included in the hourly totals.
SUMMARISED_ROWS = Table(
    "summarised_rows", "row_id bigint, ts timestamp_ntz", time_column="ts"
)


def write_clean_readings(store: Store) -> DataFrame:
    """Write the readings to a separate table with exact duplicates removed, and return it."""
    with store.transaction() as transaction:
        transaction.replace(
            CLEAN_READINGS, deduplicate_readings(transaction.read(READINGS))
        )
    return store.read(CLEAN_READINGS)


def create_keyed_readings(store: Store) -> None:
    """Initialise the keyed table with the most recently loaded value per sensor and timestamp."""
    with store.transaction() as transaction:
        transaction.replace(
            KEYED_READINGS, get_latest_values(transaction.read(READINGS), "reading_id")
        )


@frees_scratch
def upsert_readings(store: Store, staged: DataFrame) -> DataFrame:
    """Merge staged readings into the keyed table and quarantine the invalid ones, in one commit.

    Returns the whole merged table with each key's ``outcome``. The merge is idempotent.
    """
    with store.transaction() as transaction:
        checked = materialize(
            judge_staged_readings(staged, transaction.read(SENSORS)), "judged"
        )
        valid = checked.where(is_stored())
        existing = transaction.read_around(
            KEYED_READINGS, DataBounds.of(valid, "ts", "sensor_id")
        )
        changes = materialize(
            compute_upserts(existing, get_latest_values(valid, "row_id"))
        )
        invalid = rejected(checked).join(
            transaction.read(REJECTED_READINGS), "row_id", "left_anti"
        )
        run_concurrently(
            store.spark,
            lambda: transaction.upsert(KEYED_READINGS, changes),
            lambda: transaction.append(REJECTED_READINGS, invalid),
        )
    outcomes = changes.where(col("outcome") != "kept").select(
        *MEASUREMENT_KEY, "outcome"
    )
    merged = store.read(KEYED_READINGS).join(outcomes, MEASUREMENT_KEY, "left")
    return merged.fillna("kept", ["outcome"]).drop("row_id")


def create_hourly_summary(store: Store) -> None:
    with store.transaction() as transaction:
        totals = _hourly_totals(transaction, transaction.read(READINGS))
        transaction.replace(HOURLY_TOTALS, totals.withColumn("n_added", lit(0)))


@frees_scratch
def refresh_hourly_summary(store: Store, staged: DataFrame) -> None:
    """Add valid staged readings to their hourly totals, no matter how late they arrive.

    Processed row IDs are saved in the same commit, so retries and redeliveries never double-count.
    """
    with store.transaction() as transaction:
        checked = judge_staged_readings(staged, transaction.read(SENSORS))
        valid = materialize(
            checked.where(is_stored()).select("row_id", *MEASUREMENT_KEY, "value")
        )
        processed = transaction.read_around(
            SUMMARISED_ROWS, DataBounds.of(valid, "ts", "row_id")
        )
        new_readings = valid.join(processed, "row_id", "left_anti")
        increments = _hourly_totals(transaction, new_readings).withColumn(
            "n_added", col("n_readings")
        )
        run_concurrently(
            store.spark,
            lambda: upsert_totals(transaction, HOURLY_TOTALS, increments),
            lambda: transaction.append(SUMMARISED_ROWS, new_readings),
        )


def hourly_summary(store: Store) -> DataFrame:
    """Return the stored summary; ``n_added`` counts the readings added since it was created."""
    return store.read(HOURLY_TOTALS).select(
        "asset_id",
        to_date("period_start").alias("day"),
        hour("period_start").alias("hour"),
        "n_readings",
        mean_from_totals().alias("mean_value"),
        "n_added",
    )


def upsert_totals(
    transaction: Transaction, table: Table, increments: DataFrame
) -> tuple[DataFrame, DataBounds]:
    """Add ``increments`` to a table of totals; return the changed rows and their data bounds.

    Only the affected hours and keys are read, and only changed rows are written. A key may have
    several increments. A single shuffle is used to sum them, look up each key's stored total and
    partition the output files.
    """
    key_cols = list(table.upsert_key)
    increments = materialize(increments.select(*table.columns), "increments")
    bounds = DataBounds.of(increments, table.time_column, key_cols[0])
    existing = transaction.read_around(table, bounds, all_revisions)
    is_increment = col("revision").isNull()

    def merge_total(name: str) -> Column:
        previous = max_by(when(expr("withdrawn IS NOT TRUE"), col(name)), "revision")
        delta = F.sum(when(is_increment, col(name)))
        return coalesce(previous + delta, previous, delta).alias(name)

    agg_exprs = (merge_total(name) for name in table.columns if name not in key_cols)
    totals = (
        repartition_by_time(
            existing.unionByName(increments, allowMissingColumns=True), table
        )
        .groupBy("_task", *key_cols)
        .agg(*agg_exprs, bool_or(is_increment).alias("changed"))
    )
    return transaction.upsert(table, totals.where("changed"), dealt=True), bounds


def _hourly_totals(transaction: Transaction, readings: DataFrame) -> DataFrame:
    return asset_totals(
        readings, transaction.read(SENSORS), transaction.read(ASSETS), "hour"
    )
