"""Live views of the sensor pairs: paired minutes, temperature alerts and sliding KPIs.

One stream maintains a count and a sum per pair, minute and role. After each batch it passes the
changed minutes, with their updated means, to the views, which all commit in the same transaction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.measures import ALERT_THRESHOLD, exceeds
from gaugeline.jobs.upkeep import upsert_totals
from gaugeline.operators.monitoring import WINDOW_MINUTES, kpi_aggregates
from gaugeline.operators.series import (
    ROLES,
    filter_complete_pairs,
    value_for_role,
    unpivot_pairs,
)
from gaugeline.runtime import run_concurrently
from gaugeline.schemas import Table
from gaugeline.sources.footprint import DataBounds
from gaugeline.sources.store import Store, Transaction
from gaugeline.streaming.runner import start_stream
from gaugeline.streaming.sensors import minute_totals

PAIR_MINUTE = ("pair_id", "minute")


def pair_minute_table(name: str, value_schema: str) -> Table:
    schema = f"pair_id bigint, minute timestamp_ntz, {value_schema}"
    return Table(name, schema, time_column="minute", upsert_key=PAIR_MINUTE)


PAIR_TOTALS = pair_minute_table(
    "pair_totals", "temp_n bigint, temp_total double, aux_n bigint, aux_total double"
)
PAIRED_MINUTES = pair_minute_table("paired_minutes", "temp double, aux double")
LIVE_ALERTS = pair_minute_table("live_alerts", "temp double")
SLIDING_KPIS = Table(
    "sliding_kpis",
    "pair_id bigint, window_start timestamp_ntz, n_minutes bigint, mean_temp double, "
    "mean_aux double, n_alerts bigint",
    time_column="window_start",
    upsert_key=("pair_id", "window_start"),
)


class PairView(Protocol):
    def update(
        self, transaction: Transaction, changed_df: DataFrame, bounds: DataBounds
    ) -> None:
        """Update the view from ``changed_df(pair_id, minute, temp, aux)``, partitioned by time."""


def start_pair_views(
    readings: DataFrame,
    pairs: DataFrame,
    store: Store,
    views: Sequence[PairView],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        role_columns = [
            value_for_role(role, column).alias(f"{role}_{suffix}")
            for role in ROLES
            for suffix, column in (("n", "n_readings"), ("total", "total"))
        ]
        role_totals = minute_totals(batch_df).join(unpivot_pairs(pairs), "sensor_id")
        increments = role_totals.select(*PAIR_MINUTE, *role_columns)
        totals, bounds = upsert_totals(transaction, PAIR_TOTALS, increments)
        updates = (
            partial(view.update, transaction, pair_means(totals), bounds)
            for view in views
        )
        run_concurrently(store.spark, *updates)

    return start_stream("pair_views", readings, store, write_batch, trigger_interval)


def pair_means(totals: DataFrame) -> DataFrame:
    means = (
        try_divide(col(f"{role}_total"), col(f"{role}_n")).alias(role) for role in ROLES
    )
    return totals.select(*PAIR_MINUTE, *means)


class PairedMinutes:
    """Maintain the minutes that have readings from both sensors, regardless of arrival delay."""

    def update(
        self, transaction: Transaction, changed_df: DataFrame, bounds: DataBounds
    ) -> None:
        transaction.upsert(
            PAIRED_MINUTES, filter_complete_pairs(changed_df), dealt=True
        )


@dataclass(frozen=True)
class TemperatureAlerts:
    """Raise alerts on partial minutes, then update or retract them as more readings arrive."""

    threshold: float = ALERT_THRESHOLD

    def update(
        self, transaction: Transaction, changed_df: DataFrame, bounds: DataBounds
    ) -> None:
        active_alerts = transaction.read_around(LIVE_ALERTS, bounds)
        flagged_df = changed_df.withColumn(
            "withdrawn", ~exceeds(col("temp"), self.threshold)
        )
        retractions = flagged_df.where("withdrawn").join(
            active_alerts, list(PAIR_MINUTE), "left_semi"
        )
        transaction.upsert(
            LIVE_ALERTS, flagged_df.where("NOT withdrawn").unionByName(retractions)
        )


@dataclass(frozen=True)
class SlidingKpis:
    """Maintain dashboard KPIs over sliding windows starting on the hour, including partial ones."""

    window_minutes: int = WINDOW_MINUTES
    threshold: float = ALERT_THRESHOLD

    def update(
        self, transaction: Transaction, changed_df: DataFrame, bounds: DataBounds
    ) -> None:
        key_columns = list(SLIDING_KPIS.upsert_key)
        padded_bounds = bounds.widened(ceil(self.window_minutes / 60) - 1)
        affected_windows = changed_df.select("pair_id", self._window_start()).distinct()
        kpis = (
            pair_means(transaction.read_around(PAIR_TOTALS, padded_bounds))
            .select("*", self._window_start())
            .join(affected_windows, key_columns, "left_semi")
            .groupBy(*key_columns)
            .agg(*kpi_aggregates(self.threshold))
        )
        transaction.upsert(SLIDING_KPIS, kpis)

    def _window_start(self) -> Column:
        windows = window("minute", f"{self.window_minutes} minutes", "1 hour")
        return windows["start"].alias("window_start")
