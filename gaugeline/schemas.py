"""Schema definitions and file layout of the input and store tables."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema and storage layout.

    ``time_column`` partitions the table by calendar day, enabling partition pruning on time ranges.
    ``cluster_by`` sorts the files, so Parquet statistics allow data skipping by sensor or asset.
    Reading a table with an ``upsert_key`` returns only the latest revision of each key.
    """

    name: str
    schema: str
    time_column: str | None = None
    cluster_by: tuple[str, ...] = ()
    upsert_key: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


# The equipment hierarchy and its history: plants > assets > sensors > readings.
PLANTS = Table("plants", "plant_id bigint, name string, location string")
ASSETS = Table(
    "assets",
    "asset_id bigint, plant_id bigint, name string, asset_type string, installed_at timestamp_ntz",
)
SENSORS = Table(
    "sensors",
    "sensor_id bigint, asset_id bigint, sensor_type string, unit string, "
    "min_value double, max_value double, calibrated_at timestamp_ntz",
)
READINGS = Table(
    "readings",
    "reading_id bigint, sensor_id bigint, ts timestamp_ntz, value double",
    time_column="ts",
    cluster_by=("sensor_id", "ts", "reading_id"),
)
MAINTENANCE_EVENTS = Table(
    "maintenance_events",
    "event_id bigint, asset_id bigint, ts timestamp_ntz, event_type string, "
    "severity double, description string",
    time_column="ts",
    cluster_by=("asset_id", "ts", "event_id"),
)
CORE_TABLES = (PLANTS, ASSETS, SENSORS, READINGS, MAINTENANCE_EVENTS)

# Configuration and raw input tables. The store's integrity constraints do not apply to these.
SENSOR_PAIRS = Table(
    "sensor_pairs",
    "pair_id bigint, temp_sensor_id bigint, aux_sensor_id bigint, aux_label string",
)
SERIAL_LOGS = Table(
    "serial_logs",
    "log_id bigint, file_name string, temp_sensor_id bigint, aux_sensor_id bigint, "
    "interval_sec int, start_now boolean, converted_at timestamp_ntz",
)
SERIAL_LINES = Table("serial_lines", "log_id bigint, line_no bigint, line_bytes binary")
WIDE_CSV_FILES = Table(
    "wide_csv_files",
    "file_id bigint, temp_sensor_id bigint, aux_sensor_id bigint, csv_text string",
)
STAGED_READINGS = Table(
    "staged_readings",
    "row_id bigint, batch_id bigint, reading_id bigint, sensor_id bigint, "
    "ts_text string, value_text string",
)
STAGED_RECORDS = Table(
    "staged_records",
    "row_id bigint, target_table string, plant_id bigint, asset_id bigint, sensor_id bigint, "
    "event_id bigint, name string, location string, asset_type string, "
    "installed_at timestamp_ntz, sensor_type string, unit string, min_value double, "
    "max_value double, calibrated_at timestamp_ntz, ts timestamp_ntz, event_type string, "
    "severity double, description string",
)
METRIC_FILES = Table("metric_files", "pair_id bigint, json_text string")
QUARANTINED_READINGS = Table(
    "quarantined_readings",
    "row_id bigint, reading_id bigint, sensor_id bigint, ts_text string, value_text string, "
    "reason string, quarantined_at timestamp_ntz",
)

DATASET_TABLES = (
    *CORE_TABLES,
    SENSOR_PAIRS,
    SERIAL_LOGS,
    SERIAL_LINES,
    WIDE_CSV_FILES,
    STAGED_READINGS,
    STAGED_RECORDS,
    METRIC_FILES,
    QUARANTINED_READINGS,
)

# Lineage columns identifying a reading's source: a log sample, a CSV record or a staged row.
_LINEAGE_SCHEMA = (
    "log_id bigint, ordinal bigint, file_id bigint, row_no bigint, role string, "
    "row_id bigint, batch_id bigint"
)

# A view of the readings table that includes the lineage columns written by the loaders.
READINGS_WITH_LINEAGE = replace(
    READINGS, schema=f"{READINGS.schema}, {_LINEAGE_SCHEMA}"
)

# Quarantine and audit tables maintained by the loaders.
REJECTED_READINGS = Table(
    "rejected_readings",
    f"{READINGS_WITH_LINEAGE.schema}, ts_text string, value_text string, reason string, "
    "quarantined_at timestamp_ntz",
    time_column="ts",
)
REJECTED_RECORDS = Table("rejected_records", f"{STAGED_RECORDS.schema}, reason string")
LOG_LEDGER = Table(
    "log_ledger",
    "log_id bigint, n_files bigint, n_samples bigint, status string",
    upsert_key=("log_id",),
)
