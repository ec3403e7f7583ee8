"""Validate staged rows against the store before loading them, and publish the violations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gaugeline.operators import quality
from gaugeline.operators.reports import table_counts
from gaugeline.runtime import run_concurrently
from gaugeline.sources.files import publish_result
from gaugeline.sources.store import Store


def check_staged(
    store: Store, staged_records: DataFrame, staged_readings: DataFrame, output_dir: str
) -> DataFrame:
    """Save one violations table per rule and return their row counts. The store is not modified."""
    staged = quality.staged_tables(staged_records, staged_readings)
    snapshot = store.snapshot()
    checks = {
        "required": quality.find_missing_values(staged),
        "length": quality.find_length_violations(staged),
        "category": quality.find_unknown_categories(staged),
        "range": quality.find_out_of_range_values(staged),
        "foreign_key": quality.missing_parents(staged, snapshot),
        "primary_key": quality.find_duplicate_keys(staged, snapshot),
        "unique_sensor": quality.duplicate_sensors(staged, snapshot),
    }
    writes = (
        partial(publish_result, df, output_dir, rule) for rule, df in checks.items()
    )
    violations = dict(zip(checks, run_concurrently(store.spark, *writes)))
    return table_counts(violations).toDF("rule", "n_offences")
