"""Parquet tables with atomic multi-table commits.

A load changes several tables at once: readings, quarantine and a ledger. Spark's writers cannot
make that atomic, so every write goes to a new folder, and a commit is a small JSON manifest that
lists the folders of each table. Readers use the latest manifest and never see uncommitted data::

    <store>/_commits/0000000007.json
    <store>/readings/<write id>/on_day=2025-07-01/part-*.parquet

Files are never modified or deleted. A store must have a single writer at a time. A transaction
detects commits made since it began, but takes no lock: two simultaneous commits can both succeed.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    max_by,
    regexp_extract,
    to_date,
)

from gaugeline.functions.clock import bucket_start, hour_number, timestamp_ntz_literal
from gaugeline.operators.readings import prefilter_readings
from gaugeline.operators.selection import merge_ranges, in_ranges
from gaugeline.runtime import create_scratch_folder
from gaugeline.schemas import READINGS, Table
from gaugeline.sources.dataset import Dataset
from gaugeline.sources.folder import NO_SUCCESS_FILE, Folder
from gaugeline.sources.footprint import DataBounds

_DAY = "on_day"
# Parquet statistics allow page skipping on this integer column, but not on a timestamp_ntz.
_HOUR = "in_hour"
_REVISION_TYPES = {"revision": "bigint", "withdrawn": "boolean"}
_ROWS_PER_TASK = 250_000

# Selects which stored revisions of a table's rows to return.
Resolver = Callable[[DataFrame, Table], DataFrame]

# Maps each subscribed session to its store's location and post-commit callback.
_commit_listeners: dict[SparkSession, tuple[str, Callable[[], None]]] = {}


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. Nothing was changed, so the job is safe to retry."""


@dataclass
class TableManifest:
    """The metadata that a commit records for one table.

    ``folders`` maps each folder, relative to the store or as a URI, to its partition day, or to
    None if it is not partitioned by day. ``highest_key`` is set only if the last write provided it.
    """

    table: Table
    folders: dict[str, str | None] = field(default_factory=dict)
    revision: int = 0
    highest_key: int | None = None

    @classmethod
    def from_json(cls, fields: dict) -> TableManifest:
        table_args = {
            k: tuple(v) if isinstance(v, list) else v
            for k, v in fields["table"].items()
        }
        return cls(**{**fields, "table": Table(**table_args)})


class Snapshot:
    """The tables of a store as of its latest commit."""

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark
        self.version = _find_latest_version(store.commits)
        state = {"entries": {}, "stream_batches": {}}
        if self.version:
            state = json.loads(store.commits.read_text(_commit_name(self.version)))
        self.entries = {
            name: TableManifest.from_json(entry)
            for name, entry in state["entries"].items()
        }
        self.stream_batches: dict[str, int] = state["stream_batches"]

    def entry(self, table: Table) -> TableManifest:
        return self.entries.get(table.name) or TableManifest(table)

    def read(
        self,
        table: Table,
        days: Collection[date] | None = None,
        since: date | None = None,
        resolve: Resolver | None = None,
    ) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written.

        ``days`` and ``since`` restrict the result to those calendar days and prune all other day
        partitions. A filter alone would not: Spark does not skip row groups on timestamp_ntz.

        Resolving the latest revisions requires a shuffle. A caller that shuffles anyway can avoid
        a second one by passing :func:`all_revisions` or :func:`current_by_day` as ``resolve``.
        """

        def matches_day_filter(iso_day: str) -> bool:
            day = date.fromisoformat(iso_day)
            return (days is None or day in days) and (since is None or day >= since)

        folders = self.entry(table).folders
        paths = [
            path for path, day in folders.items() if not day or matches_day_filter(day)
        ]
        rows = self._scan(table, paths)
        if None in folders.values():
            if days is not None:
                rows = rows.where(to_date(table.time_column).isin(list(days)))
            if since is not None:
                rows = rows.where(to_date(table.time_column) >= since)
        if resolve:
            return resolve(rows, table)
        return _resolve_latest_revisions(rows, table).select(*table.columns)

    def read_around(
        self, table: Table, bounds: DataBounds, resolve: Resolver | None = None
    ) -> DataFrame:
        """Read the rows within a batch's ``bounds``, a superset of those the batch can affect.

        Partitions are pruned by day, and Parquet pages are skipped by hour and key range.
        See :meth:`read` for ``resolve``.
        """
        days = {day.isoformat() for day in bounds.days}
        paths = [
            path
            for path, day in self.entry(table).folders.items()
            if (day in days if day else bounds.has_untimed or f"/{_DAY}=" not in path)
        ]
        hour_ranges = merge_ranges((hour, hour) for hour in bounds.hours)
        rows = self._scan(table, paths).where(
            in_ranges(_HOUR, hour_ranges) | col(_HOUR).isNull()
        )
        rows = rows.where(in_ranges(bounds.key, bounds.ranges))
        if resolve:
            return resolve(rows, table)
        return _resolve_latest_revisions(rows, table).select(*table.columns)

    def read_by_day(self, table: Table) -> DataFrame:
        """Read a table without an upsert key, adding a ``day`` column that supports pruning."""
        folders = self.entry(table).folders
        day_paths = [path for path, day in folders.items() if day]
        undated_df = self._scan(table, folders.keys() - day_paths)
        undated_df = undated_df.select(
            *table.columns, to_date(table.time_column).alias("day")
        )
        if not day_paths:
            return undated_df
        day = regexp_extract("_metadata.file_path", rf"/{_DAY}=([^/]*)/[^/]*$", 1)
        return undated_df.union(
            self._scan(table, day_paths).select(*table.columns, day.try_cast("date"))
        )

    def days(self, table: Table) -> list[date]:
        """Return a table's partition days in descending order."""
        days = filter(None, set(self.entry(table).folders.values()))
        return sorted(map(date.fromisoformat, days), reverse=True)

    def _scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        types = _file_column_types(table)
        if not paths:
            return _conform_to_schema(self.spark.range(1).limit(0), types)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
        locations = (
            path if ":/" in path else f"{self.store.location}/{path}" for path in paths
        )
        return self.spark.read.schema(schema).parquet(*locations)


class Transaction(Snapshot):
    """Writes that become visible atomically on :meth:`commit`. A transaction reads its own writes.

    Different tables may be written from different threads.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self._began_with = self._state()

    def append(
        self, table: Table, rows: DataFrame, highest_key: int | None = None
    ) -> None:
        """Append ``rows``, filling missing columns with null and dropping undeclared columns."""
        self._add(self.entry(table), table, rows, highest_key)

    def upsert(self, table: Table, rows: DataFrame, dealt: bool = False) -> DataFrame:
        """Insert or update one row per ``table.upsert_key``, or delete it if ``withdrawn`` is true.

        Only ``rows`` are written, as a new revision, so the cost does not grow with the table.
        Returns the rows as read back from the new files. Set ``dealt`` to skip the shuffle if they
        are already partitioned by time, as after :func:`repartition_by_time` or another upsert.
        """
        if not table.upsert_key:
            raise ValueError(f"{table.name} has no upsert key")
        new_folders = self._add(self.entry(table), table, rows, dealt=dealt)
        return self._scan(table, new_folders).select(*table.columns)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._add(TableManifest(table), table, rows)

    def adopt(self, table: Table, location: str) -> None:
        """Register existing Parquet files as the whole table, without copying or modifying them."""
        self.entries[table.name] = TableManifest(
            table, {Folder(self.spark, location).location: None}
        )

    def compact(self, max_folders: int = 1) -> None:
        """Compact days that span more than ``max_folders`` folders, dropping old revisions."""
        for manifest in self.entries.values():
            folder_counts = Counter(manifest.folders.values())
            fragmented = {
                path
                for path, day in manifest.folders.items()
                if folder_counts[day] > max_folders
            }
            if fragmented:
                rows = _resolve_latest_revisions(
                    self._scan(manifest.table, fragmented), manifest.table
                )
                self._add(manifest, manifest.table, rows, manifest.highest_key)
                manifest.folders = {
                    p: day for p, day in manifest.folders.items() if p not in fragmented
                }

    def commit(self) -> None:
        if self._state() == self._began_with:
            return
        try:
            self.store.commits.publish_text(
                _commit_name(self.version + 1), self._state()
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.store.location} changed meanwhile"
            ) from error
        for session, (location, callback) in list(_commit_listeners.items()):
            if (
                location == self.store.location
                and session.sparkContext is self.spark.sparkContext
            ):
                callback()

    def _state(self) -> str:
        entries = {name: asdict(manifest) for name, manifest in self.entries.items()}
        return json.dumps({"entries": entries, "stream_batches": self.stream_batches})

    def _add(
        self,
        manifest: TableManifest,
        table: Table,
        rows: DataFrame,
        highest_key: int | None = None,
        dealt: bool = False,
    ) -> Collection[str]:
        """Write ``rows`` to new folders, record those in ``manifest`` and return their paths."""
        manifest.revision += 1
        rows = _conform_to_schema(
            rows.withColumn("revision", lit(manifest.revision)),
            _file_column_types(table),
        )
        new_folders = self._write(table, rows, dealt)
        manifest.folders |= new_folders
        manifest.highest_key = highest_key
        manifest.table = max(manifest.table, table, key=lambda t: len(t.columns))
        self.entries[table.name] = manifest
        return new_folders

    def _write(
        self, table: Table, rows: DataFrame, dealt: bool
    ) -> dict[str, str | None]:
        path = f"{table.name}/{uuid.uuid4().hex}"
        location = f"{self.store.location}/{path}"
        if not table.time_column:
            rows.write.options(**NO_SUCCESS_FILE).parquet(location)
            return {path: None}
        time_col = col(table.time_column)
        rows = rows.withColumns({_DAY: to_date(time_col), _HOUR: hour_number(time_col)})
        # Both layouts handle skew by splitting a hot day or sensor across as many tasks as needed.
        if table.cluster_by:
            rows = rows.repartitionByRange(_DAY, *table.cluster_by)
        elif not dealt:
            rows = rows.hint("rebalance", _DAY)
        rows = rows.sortWithinPartitions(
            _DAY, *(table.cluster_by or (_HOUR, *table.upsert_key))
        )
        rows.write.options(**NO_SUCCESS_FILE).partitionBy(_DAY).parquet(location)
        names = Folder(self.spark, location).names()
        return {
            f"{path}/{name}": _parse_partition_day(name)
            for name in names
            if name.startswith(_DAY)
        }


class Store:
    """The telemetry store at ``location``, created by its first commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Folder(spark, location).location
        self.commits = Folder(spark, f"{self.location}/_commits")

    def follow(self, callback: Callable[[], None]) -> None:
        """Register ``callback`` to run after every commit this process makes at this location.

        A session can subscribe to only one store at a time.
        """
        _commit_listeners[self.spark] = self.location, callback

    def snapshot(self) -> Snapshot:
        return Snapshot(self)

    def read(
        self,
        table: Table,
        days: Collection[date] | None = None,
        since: date | None = None,
    ) -> DataFrame:
        return self.snapshot().read(table, days, since)

    def histories(self, sensors: DataFrame, since: datetime | None = None) -> DataFrame:
        return prefilter_readings(
            self.read(READINGS, since=since and since.date()), sensors, since
        )

    def begin(self) -> Transaction:
        return Transaction(self)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the writes of a ``with`` block unless it raises."""
        transaction = self.begin()
        yield transaction
        transaction.commit()


def create_working_copy(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store with shallow clones of the given dataset tables."""
    store = Store(spark, create_scratch_folder(spark, "store"))
    with store.transaction() as transaction:
        for table in tables:
            transaction.adopt(table, Dataset(spark, data_dir).location(table))
    return store


def all_revisions(rows: DataFrame, table: Table) -> DataFrame:
    """Return every stored row, current or not, with its ``revision`` and ``withdrawn`` columns."""
    return rows.select(*table.columns, *_REVISION_TYPES)


def current_by_day(rows: DataFrame, table: Table) -> DataFrame:
    """Return the current rows of a table keyed by series and time, with ``day`` and ``revision``.

    Rows are partitioned by series and day and sorted by time, so a matching window adds no shuffle.
    """
    time_col = col(table.time_column)
    series_key = [name for name in table.upsert_key if name != table.time_column]
    day_window = Window.partitionBy(*series_key, "day").orderBy(time_col, "revision")
    is_replaced = lead("revision").over(day_window).isNotNull()
    is_replaced &= lead(time_col).over(day_window).eqNullSafe(time_col)
    return (
        rows.withColumn("day", to_date(time_col))
        .withColumn("replaced", is_replaced)
        .where("NOT replaced AND withdrawn IS NOT TRUE")
        .select(*table.columns, "day", "revision")
    )


def repartition_by_time(rows: DataFrame, table: Table) -> DataFrame:
    """Repartition ``rows`` into balanced ranges of hours, adding the partition id as ``_task``.

    A skewed hour is split across partitions, while rows with the same key stay together. Only one
    count per hour is collected to the driver. ``rows`` is read twice, so it should be materialized.
    """
    time_col = coalesce(table.time_column, timestamp_ntz_literal(datetime.min))
    bucketed_df = rows.withColumn("_start", bucket_start(time_col, "1 hour"))
    counts = bucketed_df.groupBy("_start").agg(count("*").alias("_size"))
    hours = counts.toArrow().sort_by("_start")
    *offsets, total_rows = accumulate(hours["_size"].to_pylist(), initial=0)
    hours = rows.sparkSession.createDataFrame(
        hours.append_column("_before", pa.array(offsets, pa.int64())),
        counts.withColumn("_before", col("_size")).schema,
    )
    num_partitions = total_rows // _ROWS_PER_TASK + 1
    position = f"_before + pmod(xxhash64({', '.join(table.upsert_key)}), _size)"
    partition_id = (
        expr(f"({position}) div {total_rows // num_partitions + 1:d}")
        .cast("int")
        .alias("_task")
    )
    assigned_df = bucketed_df.join(broadcast(hours), "_start").select(
        *rows.columns, partition_id
    )
    return assigned_df.repartitionById(num_partitions, "_task")


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_version(commits: Folder) -> int:
    """Find the latest version by exponential search.

    Versions are consecutive, so this avoids listing all the commits of a long-running stream.
    """
    upper_bound = 1
    while commits.contains(_commit_name(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda n: not commits.contains(_commit_name(n))
    )


def _file_column_types(table: Table) -> dict[str, str]:
    hour_type = {_HOUR: "bigint"} if table.time_column else {}
    return table.types | hour_type | (_REVISION_TYPES if table.upsert_key else {})


def _conform_to_schema(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in types.items()
        )
    )


def _resolve_latest_revisions(rows: DataFrame, table: Table) -> DataFrame:
    if not table.upsert_key:
        return rows
    value_columns = [
        name for name in [*table.columns, "withdrawn"] if name not in table.upsert_key
    ]
    latest_df = rows.groupBy(*table.upsert_key).agg(
        *(max_by(name, "revision").alias(name) for name in value_columns)
    )
    return latest_df.where("withdrawn IS NOT TRUE")


def _parse_partition_day(folder_name: str) -> str | None:
    """Parse the day from a partition folder name, returning None for the null partition."""
    try:
        return date.fromisoformat(folder_name.partition("=")[2]).isoformat()
    except ValueError:
        return None
