"""Streaming ingestion of new readings from device logs and staged inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeline.jobs.ingest import NOISE_SEED, stage_logs
from gaugeline.jobs.loading import store_readings
from gaugeline.operators.admission import judge_staged_readings
from gaugeline.operators.ordering import union_all
from gaugeline.runtime import materialize
from gaugeline.schemas import (
    REJECTED_READINGS,
    SENSORS,
    SERIAL_LOGS,
    READINGS_WITH_LINEAGE,
)
from gaugeline.sources.footprint import DataBounds
from gaugeline.sources.serial_logs import stream_log_files
from gaugeline.sources.store import Store, Transaction
from gaugeline.streaming.runner import start_stream


def start_log_ingest(
    store: Store,
    log_list_path: str,
    log_dir: str,
    noise_seed: int | None = NOISE_SEED,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest log files on arrival, rereading the Parquet table at ``log_list_path`` every batch.

    Add a log to that table before moving its file into ``log_dir``. A log listed too late is not
    lost: the batch ingest shares this stream's ledger and will pick it up. Additional parts of an
    already loaded log are reported.
    """

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        logs = store.spark.read.schema(SERIAL_LOGS.schema).parquet(log_list_path)
        # Evaluate the batch only once, since each evaluation looks up all its files again.
        logs = materialize(logs.join(batch_df, "log_id", "left_semi"), "arrived-logs")
        stage_logs(transaction, logs, log_dir, noise_seed=noise_seed)

    file_stream = stream_log_files(store.spark, log_dir)
    return start_stream("log_ingest", file_stream, store, write_batch, every)


def start_validation(
    staged_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Store valid staged readings under new ids and quarantine the rest, once per ``row_id``.

    Each batch is deduplicated against both tables, so redeliveries are detected after any delay.
    A redelivered row has the same timestamp, so only the batch's own hours and ids are scanned.
    """

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        validated_df = materialize(
            judge_staged_readings(batch_df, transaction.read(SENSORS)), "judged"
        )
        bounds = DataBounds.of(validated_df, "ts", "row_id")
        existing_ids = union_all(
            transaction.read_around(table, bounds).select("row_id")
            for table in (READINGS_WITH_LINEAGE, REJECTED_READINGS)
        )
        store_readings(
            transaction, validated_df.join(existing_ids, "row_id", "left_anti")
        )

    return start_stream("validation", staged_df, store, write_batch, every)
