"""Create the store, expose it to SQL, and update its calibration limits."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeline.operators.ordering import union_all
from gaugeline.operators.quality import rule_violations
from gaugeline.operators.readings import (
    TEMPERATURE_LIMIT,
    anomalies,
    readings_last_24h,
    with_upper_limit,
)
from gaugeline.operators.reports import asset_summary
from gaugeline.rules import RULES, SENSOR_TYPES, TEMPERATURE
from gaugeline.runtime import run_concurrently
from gaugeline.schemas import ASSETS, CORE_TABLES, READINGS, SENSORS
from gaugeline.sources.dataset import TableSource
from gaugeline.sources.store import Store

logger = logging.getLogger(__name__)

VIEWS = ("readings_last_24h", "asset_summary_view", "anomalies")


class ConstraintViolationError(ValueError):
    """Raised when the source tables violate the store's constraints."""


def create_store(store: Store, source: TableSource, strict: bool = True) -> None:
    """Load the five core tables from a dataset or database, overwriting any existing data.

    Constraints are validated before the commit, and any violation aborts it. With ``strict=False``,
    the tables are committed as they are and a warning is logged instead.
    """
    violations_df = rule_violations(source).where("n_violations > 0")
    with store.transaction() as transaction:
        writes = (
            partial(transaction.replace, table, source.read(table))
            for table in CORE_TABLES
        )
        violations, *_ = run_concurrently(store.spark, violations_df.collect, *writes)
        summary = ", ".join(
            f"{table} {rule}: {count}" for table, rule, count in sorted(violations)
        )
        if violations and strict:
            raise ConstraintViolationError(summary)
        if violations:
            logger.warning("Store rules are broken: %s", summary)


def register_sql_views(store: Store, now: datetime) -> None:
    """Register all tables and the three views as temp views, and keep them up to date.

    Every commit that this process makes to the store refreshes them; to see another process's
    commits, call this again. ``daily_readings`` is the readings with a ``day`` column: filtering on
    it enables partition pruning, which filtering on ``ts`` alone does not.
    """

    def refresh_views() -> None:
        snapshot = store.snapshot()
        tables = {table: snapshot.read(table) for table in CORE_TABLES}
        recent_readings = snapshot.read(
            READINGS, since=(now - timedelta(hours=24)).date()
        )
        views = (
            readings_last_24h(recent_readings, now),
            asset_summary(tables[READINGS], tables[SENSORS], tables[ASSETS]),
            anomalies(tables[READINGS], tables[SENSORS]),
        )
        for name, entry in snapshot.entries.items():
            if name not in RULES:
                tables[entry.table] = snapshot.read(entry.table)
        for table, df in tables.items():
            df.createOrReplaceTempView(table.name)
        for name, df in zip(VIEWS, views):
            df.createOrReplaceTempView(name)
        snapshot.read_by_day(READINGS).createOrReplaceTempView("daily_readings")

    refresh_views()
    store.follow(refresh_views)


def catalog_counts(spark: SparkSession) -> DataFrame:
    """Return the row count of each core table and view, queried through Spark SQL."""
    kinds = {table.name: "table" for table in CORE_TABLES} | dict.fromkeys(
        VIEWS, "view"
    )
    return union_all(
        spark.sql(f"SELECT count(*) AS row_count FROM {name}").select(
            lit(name).alias("object_name"), lit(kind).alias("object_kind"), "row_count"
        )
        for name, kind in kinds.items()
    )


def set_sensor_limit(
    store: Store,
    sensor_type: str = TEMPERATURE,
    max_value: float | None = TEMPERATURE_LIMIT,
) -> None:
    """Commit a new upper limit for all sensors of a type; None clears it."""
    if sensor_type not in SENSOR_TYPES:
        raise ValueError(f"sensor_type must be one of {', '.join(SENSOR_TYPES)}")
    with store.transaction() as transaction:
        updated = with_upper_limit(transaction.read(SENSORS), sensor_type, max_value)
        transaction.replace(SENSORS, updated)
