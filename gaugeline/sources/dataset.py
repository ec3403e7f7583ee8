"""A read-only export of the telemetry tables: a folder with one ``<table>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators.readings import prefilter_readings
from gaugeline.schemas import READINGS, Table

# Export timestamp. Queries over the export use it as "now", so their results are reproducible.
EXPORTED_AT = datetime(2025, 7, 6, 18)


class TableSource(Protocol):
    """Interface for reading tables from a dataset, a store or an open transaction."""

    def read(self, table: Table) -> DataFrame: ...


class HistorySource(Protocol):
    """Interface for fetching readings by sensor from a dataset, a store or a database."""

    def histories(self, sensors: DataFrame, since: datetime | None = None) -> DataFrame:
        """Return the readings for ``sensors.sensor_id`` at or after ``since``.

        The result may also include readings for nearby sensor ids.
        """


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def location(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.location(table))

    def histories(self, sensors: DataFrame, since: datetime | None = None) -> DataFrame:
        return prefilter_readings(self.read(READINGS), sensors, since)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return Dataset(spark, folder).read(table)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]
