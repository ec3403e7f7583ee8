"""Cluster utilities for the corpus operators: ship code to executors and materialize results."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from gaugeline.llm.words import SLICE_BYTES, split_batches, text_slices
from gaugeline.runtime import ScratchTable, session_settings, create_temporary_folder

Step = Callable[[DataFrame], DataFrame]

# Maximum Arrow batch size sent to a Python worker. The JVM and the worker each hold several copies.
BATCH_BYTES = 12 << 20

_TABLE_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let AQE avoid sorts with a shuffled hash join when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers."""
    _ship_once(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_name = f"{package_dir.name}-workers.zip"
    folder = create_temporary_folder(SparkSession.active(), "code")
    folder.write_bytes(archive_name, buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{archive_name}")


def write_scratch_table(df: DataFrame, label: str) -> ScratchTable:
    """Write ``df`` to shared storage to truncate its lineage and survive executor loss."""
    with session_settings(df.sparkSession, _TABLE_SETTINGS):
        return ScratchTable(df.sparkSession, df, label)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with :func:`write_scratch_table` and read it back."""
    return write_scratch_table(df, label).rows


def materialize_step(step: Step, df: DataFrame, label: str) -> ScratchTable:
    """Write the result of ``step(df)`` and clean up the step's intermediate scratch tables."""
    with session_settings(df.sparkSession, _TABLE_SETTINGS):
        return ScratchTable(df.sparkSession, partial(step, df), label)


def run_stages(docs: DataFrame, stages: Iterable[Step]) -> DataFrame:
    """Run each stage on the materialized output of the previous one. Keep only the last table."""
    previous_table = None
    for stage in stages:
        table = materialize_step(stage, docs, "stage")
        if previous_table:
            previous_table.remove()
        docs, previous_table = table.rows, table
    return docs


def hash_sample(df: DataFrame, key: Column, size: int, total_rows: int) -> DataFrame:
    """Deterministically sample up to ``size`` rows out of ``total_rows`` by hashing ``key``."""
    key_hash = xxhash64(key)
    return (
        df.where(pmod(key_hash, lit(max(total_rows, 1))) < size)
        .orderBy(key_hash)
        .limit(size)
    )


def release_memory() -> None:
    """Return freed memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each batch slice of ``docs``."""
    ship_package(docs.sparkSession)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, slice_bytes):
            result = pa.record_batch(func(batch))
            if result.num_rows:
                yield result
        release_memory()

    return docs.mapInArrow(map_batches, schema)


def with_text_columns(
    df: DataFrame, text_col: Column, func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add or replace the columns that ``func`` computes from slices of ``text_col``."""
    ship_package(df.sparkSession)

    @arrow_udf(schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(texts[text_slice]))
            for text_slice in text_slices(texts)
        ]
        release_memory()
        return pa.concat_batches(batches).to_struct_array()

    result = compute_columns(text_col)
    return df.withColumns(
        {name: result[name] for name in compute_columns.returnType.names}
    )
