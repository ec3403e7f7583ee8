"""Session defaults, shared scratch space and concurrent actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.folder import NO_SUCCESS_FILE, TemporaryFolder, paths_from_jvm

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Raw files are mostly a few kilobytes each. By default Spark packs only 32 files into a task, and a
# stream launches an extra task per new file just to look up its size.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Input tables are unbounded in size, so none has a broadcast hint. Spark broadcasts a join side
# only when its size is below the threshold; otherwise, skew handling splits a hot key's partition.
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **SMALL_FILE_SETTINGS,
}

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch folders")


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Build a session with ``SQL_DEFAULTS``, unless overridden by ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("gaugeline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    current_conf = spark.conf.getAll
    for name, value in SQL_DEFAULTS.items():
        if name not in current_conf:
            spark.conf.set(name, value)
    return spark


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy work that Spark would coalesce by data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def create_temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits.

    On a cluster the setting must point to shared storage. It may be unset only in local mode,
    which falls back to the system temp directory.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return TemporaryFolder(spark, root, label)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the current scratch scope exits and return its location.

    See :func:`create_temporary_folder` for where it is created.
    """
    return _register_in_scope(create_temporary_folder(spark, label)).location


def _register_in_scope(folder: TemporaryFolder) -> TemporaryFolder:
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[list[TemporaryFolder]]:
    """Delete scratch folders created in a ``with`` block on exit. Long-running jobs need this."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield folders
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def frees_scratch(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate a job to delete its scratch tables on exit, except those its result depends on.

    The job must return None, a DataFrame, or an object whose fields are DataFrames.
    """

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        with scratch_scope() as folders:
            result = job(*args, **kwargs)
            input_path_parts = {
                part for path in _input_files(result) for part in path.split("/")
            }
            referenced_folders = [
                folder for folder in folders if folder.name in input_path_parts
            ]
            folders[:] = [
                folder for folder in folders if folder.name not in input_path_parts
            ]
        _scoped_folders.get([]).extend(referenced_folders)
        return result

    return wrapper


def _input_files(result: object) -> list[str]:
    if isinstance(result, DataFrame):
        return paths_from_jvm(result.sparkSession._jvm, result._jdf.inputFiles())
    fields = vars(result).values() if result is not None else ()
    return [path for df in fields for path in _input_files(df)]


class ScratchTable:
    """A DataFrame materialized to a scratch folder, so that it survives executor loss.

    If ``source`` is a callable, any scratch tables it creates are deleted after the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: DataFrame | Callable[[], DataFrame],
        label: str,
    ):
        self._folder = _register_in_scope(create_temporary_folder(spark, label))
        location = f"{self._folder.location}/rows"
        with scratch_scope():
            source = source if isinstance(source, DataFrame) else source()
            source.write.options(**NO_SUCCESS_FILE).parquet(location)
        self.rows = spark.read.schema(source.schema).parquet(location)

    def remove(self) -> None:
        self._folder.remove()


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` to a :class:`ScratchTable` and read it back."""
    return ScratchTable(df.sparkSession, df, label).rows


def materialize_small_files(df: DataFrame, label: str) -> DataFrame:
    """Run :func:`materialize` with small-file settings, so each input file is opened only once."""
    with session_settings(df.sparkSession, SMALL_FILE_SETTINGS):
        return materialize(df, label)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore them on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
