"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.runtime import session_settings
from gaugeline.schemas import DATASET_TABLES, Table

START = datetime(2025, 7, 1, 8)


def time_at(minutes: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, **kwargs)


def arrow_table(schema: Table | str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with nulls."""
    struct = StructType.fromDDL(schema.schema if isinstance(schema, Table) else schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark: SparkSession, schema: Table | str, rows: list) -> DataFrame:
    ddl = schema.schema if isinstance(schema, Table) else schema
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(ddl))


def write_dataset(directory: Path, tables: dict[Table, list]) -> str:
    """Write a Parquet dataset and return its path. Tables not in ``tables`` are written empty."""
    for table in DATASET_TABLES:
        data = arrow_table(table, tables.get(table, []))
        pq.write_table(data, directory / f"{table.name}.parquet", row_group_size=1000)
    return str(directory)


def write_files(directory: Path, contents: dict[str, bytes | str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def sorted_values(rows: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        values(rows, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def scanned(rows: DataFrame) -> int:
    """Run the query and count the rows its scans output after file and page skipping."""
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = rows.select("*")
        query.collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each dataset table registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    if not ordered:
        sort_columns = [
            name for name in actual.column_names if name not in float_columns
        ] + float_columns
        sort_keys = [(name, "ascending") for name in sort_columns]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            left = actual[name].to_numpy()
            right = expected[name].to_numpy()
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, e) for a, e in row_pairs if a[name] != e[name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )


def assert_matches_sql(rows: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``rows`` matches the DuckDB result on the columns that ``sql`` selects."""
    expected = run_sql(connect_duckdb(data_dir), sql)
    actual = rows.toArrow() if isinstance(rows, DataFrame) else rows
    assert_same_rows(actual.select(expected.column_names), expected)
