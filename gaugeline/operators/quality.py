"""Validate staged rows against each store rule before loading.

Each check reports every violation of its rule, even if the row also fails other rules. Violations
are rare, so the checks filter for them first and deduplicate redelivered rows afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    octet_length,
    struct,
    when,
)

from gaugeline.operators.ordering import union_all
from gaugeline.operators.readings import coerce_readings
from gaugeline.rules import RULES, SENSOR_RULES, TableRules
from gaugeline.schemas import READINGS, SENSORS
from gaugeline.sources.dataset import TableSource

# Staged inserts keyed by table name. Each has a ``row_id`` and the target table's columns.
Staged = Mapping[str, DataFrame]


def split_by_target(staged_records: DataFrame) -> dict[str, DataFrame]:
    """Split staged records into plants, assets, sensors and events, ignoring other targets."""
    return {
        name: staged_records.where(col("target_table") == name)
        for name in RULES
        if name != READINGS.name
    }


def staged_tables(
    staged_records: DataFrame, staged_readings: DataFrame
) -> dict[str, DataFrame]:
    return {
        **split_by_target(staged_records),
        READINGS.name: coerce_readings(staged_readings),
    }


def find_missing_values(staged: Staged) -> DataFrame:
    return _column_violations(staged, TableRules.missing, lambda rules, column: [])


def find_unknown_categories(staged: Staged) -> DataFrame:
    return _column_violations(staged, TableRules.uncategorised, _found_value_columns)


def find_out_of_range_values(staged: Staged) -> DataFrame:
    return _column_violations(staged, TableRules.out_of_range, _found_value_columns)


def find_length_violations(staged: Staged) -> DataFrame:
    def build_length_columns(rules: TableRules, column: str) -> list[Column]:
        max_bytes = lit(rules.max_bytes[column])
        return [octet_length(column).alias("n_bytes"), max_bytes.alias("max_bytes")]

    return _column_violations(staged, TableRules.overlong, build_length_columns)


def find_duplicate_keys(staged: Staged, stored: TableSource) -> DataFrame:
    """Find supplied primary keys that are duplicated in staging or already stored."""
    return union_all(
        _find_key_collisions(
            df, stored.read(RULES[name].table), [RULES[name].key]
        ).select(
            lit(name).alias("table_name"),
            col(RULES[name].key).alias("key_value"),
            "n_staged",
            "n_stored",
        )
        for name, df in staged.items()
    )


def duplicate_sensors(staged: Staged, stored: TableSource) -> DataFrame:
    """Find assets that would have multiple sensors of the same type after the load."""
    typed_sensors = staged[SENSORS.name].where(col("sensor_type") != "")
    return _find_key_collisions(
        typed_sensors, stored.read(SENSORS), list(SENSOR_RULES.unique["unique_sensor"])
    )


def missing_parents(staged: Staged, stored: TableSource) -> DataFrame:
    """Find staged rows whose foreign key matches no stored or staged parent."""

    def find_orphans(rules: TableRules) -> DataFrame:
        key = rules.parent_key
        parent_keys = stored.read(rules.parent).select(key)
        if rules.parent.name in staged:
            parent_keys = parent_keys.unionByName(
                staged[rules.parent.name].select(key).distinct()
            )
        children = staged[rules.table.name].where(col(key).isNotNull())
        return children.join(parent_keys, key, "left_anti").select(
            lit(rules.table.name).alias("table_name"),
            "row_id",
            lit(key).alias("column_name"),
            col(key).alias("missing_key"),
        )

    return union_all(
        find_orphans(RULES[name]) for name in staged if RULES[name].parent
    ).distinct()


def rule_violations(tables: TableSource) -> DataFrame:
    """Audit the five core tables, returning ``(table_name, rule, n_violations)`` for each rule."""
    return union_all(_count_rule_violations(rules, tables) for rules in RULES.values())


def _count_rule_violations(rules: TableRules, tables: TableSource) -> DataFrame:
    def count_by_rule(df: DataFrame, count_exprs: dict[str, Column]) -> DataFrame:
        totals = df.agg(*(expr.alias(rule) for rule, expr in count_exprs.items()))
        return totals.unpivot([], list(count_exprs), "rule", "n_violations")

    df = tables.read(rules.table)
    row_rule_counts: dict[str, Column] = {}
    for rule, is_violation in rules.row_faults():
        row_rule_counts[rule] = row_rule_counts.get(rule, lit(0)) + count_if(
            is_violation
        )
    row_rule_counts["required"] += count_if(col(rules.key).isNull())
    results = [count_by_rule(df, row_rule_counts)]
    if rules.parent:
        children = df.where(col(rules.parent_key).isNotNull()).groupBy(rules.parent_key)
        orphans = children.count().join(
            tables.read(rules.parent), rules.parent_key, "left_anti"
        )
        results.append(count_by_rule(orphans, {"foreign_key": F.sum("count")}))
    for rule, key_cols in rules.unique_keys.items():
        key_counts = df.dropna(subset=list(key_cols)).groupBy(*key_cols).count()
        results.append(count_by_rule(key_counts, {rule: F.sum(col("count") - 1)}))
    return (
        union_all(results)
        .fillna(0)
        .select(lit(rules.table.name).alias("table_name"), "*")
    )


def _found_value_columns(rules: TableRules, column: str) -> list[Column]:
    return [col(column).alias("found_value")]


def _column_violations(
    staged: Staged,
    get_predicates: Callable[[TableRules], dict[str, Column]],
    get_details: Callable[[TableRules, str], list[Column]],
) -> DataFrame:
    """Return one row per staged row and invalid column, scanning each table once."""

    def find_violations(rules: TableRules) -> DataFrame:
        violations = [
            when(
                is_violation,
                struct(lit(column).alias("column_name"), *get_details(rules, column)),
            )
            for column, is_violation in get_predicates(rules).items()
        ]
        return (
            staged[rules.table.name]
            .select("row_id", explode(array(*violations)).alias("offence"))
            .where(col("offence").isNotNull())
            .select(lit(rules.table.name).alias("table_name"), "row_id", "offence.*")
        )

    return union_all(
        find_violations(RULES[name]) for name in staged if get_predicates(RULES[name])
    ).distinct()


def _find_key_collisions(
    staged: DataFrame, stored: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Find key collisions, semi-joining on staged keys to avoid aggregating all stored rows."""
    staged_by_key = staged.dropna(subset=key_cols).groupBy(*key_cols)
    staged_counts = staged_by_key.agg(count_distinct("row_id").alias("n_staged"))
    stored_counts = (
        stored.join(staged_counts, key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(count("*").alias("n_stored"))
    )
    return (
        staged_counts.join(stored_counts, key_cols, "left")
        .fillna(0, ["n_stored"])
        .where("n_staged + n_stored > 1")
    )
