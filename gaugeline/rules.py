"""Integrity constraints for the five core tables.

Parquet enforces no constraints, so the rules are declared here once and drive both the pre-load
checks and the loaders.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, octet_length

from gaugeline.schemas import (
    ASSETS,
    MAINTENANCE_EVENTS,
    PLANTS,
    READINGS,
    SENSORS,
    Table,
)

# Category values are data and stay in Portuguese: temperature, vibration, humidity; their units;
# and inspection, repair, failure.
SENSOR_TYPES = TEMPERATURE, VIBRATION, HUMIDITY = ("TEMPERATURA", "VIBRACAO", "UMIDADE")
UNITS = ("C", "MM_S", "PCT")
EVENT_TYPES = INSPECTION, REPAIR, FAILURE = ("INSPECAO", "REPARO", "FALHA")

# Status of a row that passes validation. Any other status is the name of the violated rule.
STORED = "stored"


@dataclass(frozen=True)
class Range:
    low: float
    high: float
    closed: bool

    def excludes(self, value: Column) -> Column:
        if self.closed:
            return (value < self.low) | (value > self.high)
        return (value <= self.low) | (value >= self.high)


@dataclass(frozen=True)
class TableRules:
    """Validation rules for one table.

    The table's first column is its primary key, and the foreign key to ``parent`` has the same
    name as the parent's primary key. The check methods map each column name to its violation
    condition. Nulls pass every rule except ``required``.
    """

    table: Table
    required: tuple[str, ...]
    max_bytes: Mapping[str, int] = field(default_factory=dict)
    categories: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: Mapping[str, Range] = field(default_factory=dict)
    parent: Table | None = None
    unique: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.table.columns[0]

    @property
    def parent_key(self) -> str | None:
        return self.parent.columns[0] if self.parent else None

    @property
    def unique_keys(self) -> dict[str, tuple[str, ...]]:
        """The columns of each unique constraint, keyed by rule name, primary key first."""
        return {"primary_key": (self.key,), **self.unique}

    def missing(self) -> dict[str, Column]:
        return {name: self.stored_value(name).isNull() for name in self.required}

    def overlong(self) -> dict[str, Column]:
        return {
            name: octet_length(name) > limit for name, limit in self.max_bytes.items()
        }

    def uncategorised(self) -> dict[str, Column]:
        return {
            name: ~self.stored_value(name).isin(*values)
            for name, values in self.categories.items()
        }

    def out_of_range(self) -> dict[str, Column]:
        return {
            name: bounds.excludes(col(name)) for name, bounds in self.ranges.items()
        }

    def row_faults(self) -> list[tuple[str, Column]]:
        """Return (rule name, violation condition) for each row-level check, in precedence order."""
        checks = {
            "required": self.missing(),
            "length": self.overlong(),
            "category": self.uncategorised(),
            "range": self.out_of_range(),
        }
        return [
            (rule, check)
            for rule, by_column in checks.items()
            for check in by_column.values()
        ]

    def stored_value(self, name: str) -> Column:
        """Return the column normalized for storage, with empty strings converted to null."""
        return nullif(col(name), lit("")) if name in self.max_bytes else col(name)


PLANT_RULES = TableRules(
    PLANTS, required=("name",), max_bytes={"name": 80, "location": 120}
)
ASSET_RULES = TableRules(
    ASSETS,
    required=("plant_id", "name", "asset_type"),
    max_bytes={"name": 80, "asset_type": 40},
    parent=PLANTS,
)
SENSOR_RULES = TableRules(
    SENSORS,
    required=("asset_id", "sensor_type", "unit"),
    max_bytes={"sensor_type": 40, "unit": 20},
    categories={"sensor_type": SENSOR_TYPES, "unit": UNITS},
    parent=ASSETS,
    unique={"unique_sensor": ("asset_id", "sensor_type")},
)
READING_RULES = TableRules(
    READINGS,
    required=("sensor_id", "ts", "value"),
    ranges={"value": Range(-200, 1000, closed=False)},
    parent=SENSORS,
)
EVENT_RULES = TableRules(
    MAINTENANCE_EVENTS,
    required=("asset_id", "ts", "event_type"),
    max_bytes={"event_type": 40, "description": 400},
    categories={"event_type": EVENT_TYPES},
    ranges={"severity": Range(1, 5, closed=True)},
    parent=ASSETS,
)

# Keyed by table name, in dependency order (parents first).
RULES = {
    rules.table.name: rules
    for rules in (PLANT_RULES, ASSET_RULES, SENSOR_RULES, READING_RULES, EVENT_RULES)
}
