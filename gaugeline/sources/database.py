"""JDBC access to the telemetry tables in a relational database."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.rules import TableRules
from gaugeline.runtime import is_single_process, materialize
from gaugeline.schemas import READINGS, SENSORS, Table
from gaugeline.sources.dialect import Dialect

JDBC_CONFIG_PREFIX = "spark.gaugeline.jdbc"

_SENSOR_FILTER_TABLE = Table("wanted", "sensor_id bigint")


@dataclass(frozen=True)
class Database:
    """A JDBC database, read and written over at most ``connections`` concurrent connections.

    ``prefix`` is prepended to every table name. Loads and sensor filters use staging tables, so
    the user needs permission to create tables.
    """

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    prefix: str = ""
    _created: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Configure from ``spark.gaugeline.jdbc.url``, ``.user``, ``.password``, ``.connections``.

        If no URL is set, a local-mode session falls back to a private in-memory database.
        """
        url, user, password, connections = (
            spark.conf.get(f"{JDBC_CONFIG_PREFIX}.{name}", None)
            for name in ("url", "user", "password", "connections")
        )
        return cls(
            spark,
            url or _embedded_derby_url(spark),
            user,
            password,
            int(connections or 8),
        )

    @contextmanager
    def scratch(self) -> Iterator[Database]:
        """Yield this database with a unique table prefix. Tables it creates are dropped on exit."""
        scratch = replace(self, prefix=f"w{uuid.uuid4().hex[:8]}_")
        try:
            yield scratch
        finally:
            self._commit(*(f"DROP TABLE {name}" for name in reversed(scratch._created)))

    def create(self, table: Table, rules: TableRules | None = None) -> None:
        """Create a table with its primary key and index if it does not exist.

        ``rules`` become database constraints; their parent table must already exist.
        """
        name = self._name(table)
        with self._statement() as statement:
            if _table_exists(statement, name):
                return
        self._commit(*self._dialect.create_statements(table, rules, self._name))
        self._created.append(name)

    def read(self, table: Table, after_key: int | None = None) -> DataFrame:
        """Read a table with its declared schema, filtered to keys above ``after_key`` if given."""
        condition = (
            "1 = 1" if after_key is None else f"{self._key(table)} > {after_key:d}"
        )
        return self._read(table, condition)

    def histories(self, sensors: DataFrame, since: datetime | None = None) -> DataFrame:
        """Fetch and materialize the readings for ``sensors.sensor_id`` at or after ``since``.

        The ids are written to a staging table, so both filters are pushed down to the database
        regardless of the number of sensors.
        """
        columns = self._columns(READINGS)
        with self.scratch() as scratch:
            scratch.append(
                _SENSOR_FILTER_TABLE, sensors.select("sensor_id").dropna().distinct()
            )
            subquery = f"SELECT {scratch._key(_SENSOR_FILTER_TABLE)} FROM {scratch._name(_SENSOR_FILTER_TABLE)}"
            condition = f"{columns['sensor_id']} IN ({subquery})"
            if since is not None:
                condition += f" AND {columns['ts']} >= {self._dialect.literal(since)}"
            return materialize(self._read(READINGS, condition), "fetched")

    def highest_key(self, table: Table) -> int | None:
        """Return the maximum primary key, or None if the table is empty."""
        query = f"SELECT MAX({self._key(table)}) FROM {self._name(table)}"
        with self._statement() as statement, closing(
            statement.executeQuery(query)
        ) as result:
            result.next()
            max_key = result.getLong(1)
            return None if result.wasNull() else max_key

    def keys(self, table: Table) -> DataFrame:
        """Return a table's primary keys lazily, without fetching or counting rows up front."""
        return self._fetch(table).select(col(table.columns[0]).alias("key"))

    def append(self, table: Table, df: DataFrame) -> None:
        """Atomically append rows with distinct keys, creating the table if needed."""
        self.append_together({table: df})

    def append_together(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Append to several tables in the given order, in a single transaction.

        Tasks commit independently and may be retried after committing, so they write to staging
        tables. The database then inserts into the targets, dropping duplicates caused by retries.
        """
        with self.scratch() as staging:
            inserts = []
            for table, df in dfs_by_table.items():
                self.create(table)
                df, source = df.select(*table.columns), staging._name(table)
                self._write(df.limit(0), source)
                staging._created.append(source)
                self._write(
                    df.repartitionByRange(self.connections, table.columns[0]), source
                )
                target = (
                    f"{self._name(table)} ({', '.join(self._columns(table).values())})"
                )
                inserts.append(
                    f"INSERT INTO {target} {self._dialect.distinct_rows(table, source)}"
                )
            self._commit(*inserts)

    def set_sensor_limit(self, sensor_type: str, max_value: float | None) -> None:
        """Commit a new upper limit for all sensors of a type; None clears it."""
        columns = self._columns(SENSORS)
        literal = self._dialect.literal
        self._commit(
            f"UPDATE {self._name(SENSORS)} SET {columns['max_value']} = {literal(max_value)} "
            f"WHERE {columns['sensor_type']} = {literal(sensor_type)}"
        )

    @property
    def _dialect(self) -> Dialect:
        return Dialect(self.spark, self.url)

    def _name(self, table: Table) -> str:
        name = self.prefix + table.name
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"Not a plain table name: {name!r}")
        return name

    def _columns(self, table: Table) -> dict[str, str]:
        """Map each declared column to its quoted identifier, using the database's casing."""
        df = self.spark.read.jdbc(
            self.url, self._name(table), properties=self._properties()
        )
        db_names = {column.lower(): column for column in df.columns}
        quote = self._dialect.quote
        return {column: quote(db_names.get(column, column)) for column in table.columns}

    def _key(self, table: Table) -> str:
        return self._columns(table)[table.columns[0]]

    def _read(self, table: Table, condition: str) -> DataFrame:
        """Read in parallel by primary key range, pushing ``condition`` down to the database."""
        key = self._key(table)
        subquery = (
            f"(SELECT {key} AS k FROM {self._name(table)} WHERE {condition}) chosen"
        )
        with self._statement() as statement:
            ranges = _key_ranges(statement, subquery, self.connections)
        predicates = [
            f"{key} BETWEEN {low} AND {high} AND {condition}" for low, high in ranges
        ]
        return self._fetch(table, predicates or ["1 = 0"]).coalesce(self.connections)

    def _fetch(self, table: Table, predicates: list[str] | None = None) -> DataFrame:
        properties = self._properties(preferTimestampNTZ="true", fetchsize="10000")
        name = self._name(table)
        df = self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=properties
        )
        return df.select(
            *(col(c).cast(dtype).alias(c) for c, dtype in table.types.items())
        )

    def _write(self, df: DataFrame, table_name: str) -> None:
        df.write.jdbc(
            self.url, table_name, "append", self._properties(batchsize="10000")
        )

    def _properties(self, **options: str) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {
            name: value for name, value in credentials.items() if value is not None
        } | options

    def _commit(self, *updates: str) -> None:
        with self._statement() as statement, ExitStack() as stack:
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            stack.callback(connection.rollback)
            for update in updates:
                statement.executeUpdate(update)
            connection.commit()

    @contextmanager
    def _statement(self) -> Iterator[Any]:
        connect = self.spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, self.user, self.password)) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def _embedded_derby_url(spark: SparkSession) -> str:
    """Return the URL of a new in-memory database in Spark's bundled Derby. No port is opened."""
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {JDBC_CONFIG_PREFIX}.url to a database that all executors can reach"
        )
    # Suppress the log file in the working directory. Use table locks because Derby is slow with
    # interleaved inserts.
    properties = {
        "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
        "derby.storage.rowLocking": "false",
        "derby.storage.pageSize": "32768",
        "derby.storage.indexStats.auto": "false",
        "derby.locks.waitTimeout": "-1",
    }
    for name, value in properties.items():
        spark._jvm.java.lang.System.getProperties().putIfAbsent(name, value)
    return f"jdbc:derby:memory:gaugeline_{uuid.uuid4().hex};create=true"


def _key_ranges(
    statement: Any, subquery: str, num_splits: int
) -> list[tuple[int, int]]:
    """Split column ``k`` of ``subquery`` into ranges of at most ``2 * total / num_splits`` rows.

    Equal-width ranges are prone to skew: one high outlier puts all other keys in the first range.
    """
    pending = _fetch_integer_rows(
        statement, f"SELECT MIN(k), MAX(k), COUNT(*) FROM {subquery}"
    )
    max_rows = 2 * pending[0][2] / num_splits
    ranges = []
    while pending and max_rows:
        low, high, count = pending.pop()
        if count <= max_rows or low == high:
            ranges.append((low, high))
            continue
        upper_bounds = (
            low + (high - low) * i // num_splits for i in range(1, num_splits + 1)
        )
        cases = " ".join(
            f"WHEN k <= {bound} THEN {i}" for i, bound in enumerate(upper_bounds)
        )
        pending += _fetch_integer_rows(
            statement,
            f"SELECT MIN(k), MAX(k), COUNT(*) FROM (SELECT k, CASE {cases} END AS piece "
            f"FROM {subquery} WHERE k BETWEEN {low} AND {high}) pieces GROUP BY piece",
        )
    return sorted(ranges)


def _fetch_integer_rows(statement: Any, query: str) -> list[list[int]]:
    with closing(statement.executeQuery(query)) as result:
        columns = range(1, result.getMetaData().getColumnCount() + 1)
        return [
            [result.getLong(column) for column in columns]
            for _ in iter(result.next, False)
        ]


def _table_exists(statement: Any, table_name: str) -> bool:
    try:
        statement.executeQuery(f"SELECT 1 FROM {table_name} WHERE 1 = 0").close()
    except Py4JJavaError:
        return False
    return True
