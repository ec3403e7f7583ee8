"""Write a stream to the store with one commit per micro-batch.

Readings can arrive days late and must never be dropped, so these streams have no watermark.
Per-minute state is therefore kept in store tables, where a batch reads only the hours and keys it
affects, rather than in a Spark state store from which it could never be evicted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.runtime import scratch_scope
from gaugeline.schemas import Table
from gaugeline.sources.files import NO_FILE_AGE_LIMIT_OPTIONS
from gaugeline.sources.store import Store, Transaction

BatchWriter = Callable[[Transaction, DataFrame], object]

# Every batch adds a folder to each day it writes to; a day is compacted once it exceeds this limit.
MAX_FOLDERS_PER_DAY = 64


def stream_table(
    spark: SparkSession,
    table: Table,
    inbox: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``inbox`` as a stream with the table's declared schema."""
    reader = spark.readStream.schema(table.schema).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(inbox)


def start_stream(
    name: str,
    source: DataFrame,
    store: Store,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, passing each micro-batch to ``write_batch``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the stream processes the
    available data and stops. Writes are idempotent because the batch id is committed with its rows:
    if the job fails between that commit and Spark's checkpoint, the replay is not written again.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.transaction() as transaction:
            if batch_id <= transaction.stream_batches.get(name, -1):
                # A stateful stream must still execute a replayed batch to update its state store.
                batch_df.write.format("noop").mode("append").save()
                return
            transaction.stream_batches[name] = batch_id
            write_batch(transaction, batch_df)
            transaction.compact(MAX_FOLDERS_PER_DAY)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        source.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.location}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
