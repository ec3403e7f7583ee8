"""The operational report: fourteen queries and one limit update, with every result saved."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from gaugeline.jobs.catalog import set_sensor_limit
from gaugeline.operators import reports
from gaugeline.operators.ordering import union_all
from gaugeline.operators.readings import moving_average
from gaugeline.runtime import run_concurrently, frees_scratch
from gaugeline.schemas import ASSETS, CORE_TABLES, READINGS, SENSORS
from gaugeline.sources.files import publish_result
from gaugeline.sources.store import Snapshot, Store

# Default time range for the readings_between query.
DEFAULT_PERIOD = (datetime(2025, 7, 2, 8), datetime(2025, 7, 2, 12))


@frees_scratch
def run_report(
    store: Store,
    now: datetime,
    output_dir: str,
    period: tuple[datetime, datetime] = DEFAULT_PERIOD,
) -> DataFrame:
    """Save each result as ``output_dir/<number>_<name>``, and return the saved row counts.

    The queries run concurrently on one snapshot. Only the anomaly query depends on the temperature
    limit; it commits that update first and re-reads the sensors. Queries on the latest readings or
    a time range scan only the day partitions they need.
    """
    snapshot = store.snapshot()
    tables = {table.name: snapshot.read(table) for table in CORE_TABLES}
    readings, sensors, assets = (
        tables[table.name] for table in (READINGS, SENSORS, ASSETS)
    )
    recent_df = snapshot.read(READINGS, since=(now - timedelta(hours=24)).date())
    start, end = (dt.toordinal() for dt in period)
    period_df = snapshot.read(
        READINGS, days=set(map(date.fromordinal, range(start, end + 1)))
    )

    def latest_anomalies() -> DataFrame:
        set_sensor_limit(store)
        return reports.latest_anomalies(readings, store.read(SENSORS))

    queries = {
        "table_counts": lambda: reports.table_counts(tables),
        "latest_readings": lambda: latest_readings(snapshot),
        "reading_time_span": lambda: reports.time_span(readings),
        "readings_near_end": lambda: reports.readings_near_end(
            read_latest_days(snapshot, 2)
        ),
        "asset_hourly_means": lambda: reports.asset_hourly_means(
            readings, sensors, assets
        ),
        "asset_summary_head": lambda: reports.asset_summary_head(
            reports.asset_summary(readings, sensors, assets)
        ),
        "top_vibration_assets": lambda: reports.top_vibration_assets(
            read_latest_days(snapshot, 1), sensors, assets
        ),
        "sensor_catalog": lambda: reports.sensor_catalog(sensors, assets),
        "latest_per_sensor": lambda: reports.latest_per_sensor(readings),
        "moving_average": lambda: moving_average(readings),
        "latest_anomalies": latest_anomalies,
        "counts_by_sensor_type": lambda: reports.counts_by_sensor_type(
            readings, sensors
        ),
        "readings_between": lambda: reports.readings_between(
            period_df, sensors, assets, *period
        ),
        "latest_in_24h": lambda: reports.latest_in_24h(recent_df, now),
    }

    def publish_query(query_no: int, name: str) -> DataFrame:
        result_df = publish_result(
            queries[name](), output_dir, f"{query_no:02d}_{name}"
        )
        return result_df.agg(
            lit(query_no).alias("query_no"),
            lit(name).alias("query_name"),
            count("*").alias("row_count"),
        )

    writes = (
        partial(publish_query, query_no, name) for query_no, name in enumerate(queries)
    )
    return union_all(run_concurrently(store.spark, *writes))


def read_latest_days(snapshot: Snapshot, num_days: int) -> DataFrame:
    """Read the latest ``num_days`` days that have readings, without scanning older partitions."""
    days = snapshot.days(READINGS)
    return snapshot.read(
        READINGS, since=days[num_days - 1] if num_days <= len(days) else None
    )


def latest_readings(snapshot: Snapshot, n: int = 10) -> DataFrame:
    """Return the latest ``n`` readings, doubling the days scanned whenever too few are found."""
    dimensions = (snapshot.read(SENSORS), snapshot.read(ASSETS))
    num_days = 1
    while True:
        latest = reports.latest_readings(
            read_latest_days(snapshot, num_days), *dimensions, n
        )
        if num_days > len(snapshot.days(READINGS)) or latest.count() == n:
            return latest
        num_days *= 2
