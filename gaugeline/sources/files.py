"""File exchange with external systems: one named file per log or sensor pair, and job results."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from gaugeline.runtime import SMALL_FILE_SETTINGS, session_settings, task_count
from gaugeline.sources.folder import Folder

# By default a file stream silently skips files modified over a week before the newest one.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_BLOCK_PIECES = 4096

# Maps Hadoop S3A settings to the equivalent Arrow S3FileSystem options.
_S3_OPTIONS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


def file_owner_id(name: str = "_metadata.file_name") -> Column:
    """Parse the owner id from a file name: 17 for both ``17.log`` and ``17.2.log``."""
    return substring_index(name, ".", 1).try_cast("bigint")


def file_block(
    file_name_col: str = "_metadata.file_name",
    offset_col: str = "_metadata.file_block_start",
) -> Column:
    """Return a sort key that orders a row's input split across all files with the same owner id."""
    name = col(file_name_col)
    stem = substring_index(name, ".", 2)
    part_number = substring_index(stem, ".", -1).try_cast("bigint")
    return struct(
        when(stem != name, part_number).otherwise(0).alias("part"),
        name.alias("name"),
        col(offset_col).alias("start"),
    )


def list_files(spark: SparkSession, location: str, id_col: str) -> DataFrame:
    """List the files named after an id, returning each file's ``name`` and its id in ``id_col``.

    Unlike Spark's own listing, this includes zero-byte files. No file is opened.
    """
    names = pa.table({"name": pa.array(Folder(spark, location).names(), pa.string())})
    return (
        spark.createDataFrame(names)
        .select(file_owner_id("name").alias(id_col), "name")
        .dropna()
    )


def read_text_files(
    spark: SparkSession,
    location: str,
    file_names: Iterable[str],
    wholetext: bool = False,
) -> DataFrame:
    """Read only the given files under ``location`` as text."""
    paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", f"{location}/{name}") for name in file_names
    ]
    with session_settings(spark, SMALL_FILE_SETTINGS):
        return spark.read.text(paths, wholetext=wholetext)


def arrow_filesystem_factory(folder: Folder) -> Callable[[], tuple[fs.FileSystem, str]]:
    """Return a factory that tasks call to get the folder's Arrow filesystem and path.

    S3 and HDFS filesystems are configured from the session's Hadoop settings.
    """
    uri = folder.uri
    parsed_uri = urlsplit(uri)
    path = unquote(parsed_uri.path)
    if parsed_uri.scheme in ("s3", "s3a", "s3n"):
        conf = folder.settings("fs.s3a.")
        options = {
            option: conf[name] for name, option in _S3_OPTIONS.items() if conf.get(name)
        }
        return lambda: (fs.S3FileSystem(**options), parsed_uri.netloc + path)
    if parsed_uri.scheme in ("hdfs", "viewfs"):
        host = f"{parsed_uri.scheme}://{parsed_uri.hostname}"
        port = parsed_uri.port or 0
        settings = folder.settings("dfs.") | folder.settings("fs.viewfs.")
        return lambda: (fs.HadoopFileSystem(host, port, extra_conf=settings), path)
    return lambda: fs.FileSystem.from_uri(uri)


def write_named_files(
    df: DataFrame, location: str, extension: str, header: str = ""
) -> None:
    """Write ``(owner, position, content)`` rows as one file per owner, such as ``17.csv``.

    Each file contains ``header`` followed by the owner's content ordered by position, with no size
    limit. Chunks are sorted and concatenated into blocks in parallel, so the task that writes a
    file only has to stream its blocks.

    Spark's writers cannot set file names and need a directory per owner, so the tasks write through
    Arrow. Each file is moved into place once complete, so retries and reruns simply overwrite it.
    """
    folder = Folder(df.sparkSession, location)
    folder.create()
    open_filesystem = arrow_filesystem_factory(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem()
        blocks = (
            row for batch in batches for row in zip(batch[0].to_pylist(), batch[1])
        )
        for owner_id, file_blocks in groupby(blocks, key=itemgetter(0)):
            temp_path = f"{root}/.{owner_id}.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(header.encode())
                for _, content in file_blocks:
                    stream.write(content.as_buffer())
            filesystem.move(temp_path, f"{root}/{owner_id}.{extension}")
        return iter(())

    chunk = struct("position", col("content").cast("string").alias("content"))
    block_content = array_join(sort_array(collect_list(chunk))["content"], "")
    (
        df.groupBy("owner", expr(f"position div {_BLOCK_PIECES:d}").alias("block"))
        .agg(block_content.cast("binary").alias("content"))
        .repartition(task_count(df.sparkSession), "owner")
        .sortWithinPartitions("owner", "block")
        .drop("block")
        .mapInArrow(write_partition, "owner bigint")
        .write.format("noop")
        .mode("append")
        .save()
    )


def to_single_piece_files(rows: DataFrame, id_col: str, content: Column) -> DataFrame:
    """Build the input for :func:`write_named_files` when each row holds an entire file."""
    return rows.select(
        col(id_col).alias("owner"), lit(0).alias("position"), content.alias("content")
    )


def publish_result(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Save a job's result as the Parquet table ``output_dir/name`` and read it back.

    Overwrites any previous result. Sort order is preserved across the part files.
    """
    location = f"{output_dir}/{name}"
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
