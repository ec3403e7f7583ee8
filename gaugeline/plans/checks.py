"""Data quality checks for staged rows before loading and for the core tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import quality, readings
from gaugeline.schemas import STAGED_READINGS, STAGED_RECORDS
from gaugeline.sources.dataset import Dataset, read_table, read_tables


def coerce_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged readings and parse their timestamp and value strings."""
    return readings.coerce_readings(
        read_table(spark, data_dir, STAGED_READINGS).distinct()
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplied primary keys that are duplicated in staging or already stored."""
    return quality.find_duplicate_keys(
        _read_staged_tables(spark, data_dir), Dataset(spark, data_dir)
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required values that are missing from staged rows."""
    return quality.find_missing_values(_read_staged_tables(spark, data_dir))


def check_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged sensor types, units and event types that are not among the allowed values."""
    return quality.find_unknown_categories(_read_staged_tables(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged reading values and event severities that are out of range."""
    return quality.find_out_of_range_values(_read_staged_tables(spark, data_dir))


def check_unique_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that would have multiple sensors of the same type after the load."""
    return quality.duplicate_sensors(
        _read_staged_tables(spark, data_dir), Dataset(spark, data_dir)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that reference a plant, asset or sensor that is not stored or staged."""
    return quality.missing_parents(
        _read_staged_tables(spark, data_dir), Dataset(spark, data_dir)
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged strings that exceed their column's maximum length in bytes."""
    return quality.find_length_violations(_read_staged_tables(spark, data_dir))


def audit_store_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each store rule in the core tables; all zeros in a healthy store."""
    return quality.rule_violations(Dataset(spark, data_dir))


def _read_staged_tables(spark: SparkSession, data_dir: str) -> quality.Staged:
    return quality.staged_tables(
        *read_tables(spark, data_dir, STAGED_RECORDS, STAGED_READINGS)
    )
