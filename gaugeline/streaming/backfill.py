"""Backfill a streaming job's tables by replaying archived rows through it.

Rows are replayed in a few batches. The job is started once per batch and stops when it has caught
up, so every batch after the first resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gaugeline.runtime import create_scratch_folder
from gaugeline.schemas import Table
from gaugeline.streaming.runner import stream_table

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split all rows into at most ``num_batches`` similarly sized ranges of ``order_col``.

    ``order_col`` must be a non-null integer column.
    """
    quantiles = df.approxQuantile(
        order_col, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batches, remaining_df = [], df
    for boundary in sorted(
        {int(quantile) for quantile in quantiles if abs(quantile) < 2**63}
    ):
        batches.append(remaining_df.where(col(order_col) <= boundary))
        remaining_df = df.where(col(order_col) > boundary)
    return [*batches, remaining_df]


def backfill(
    table: Table,
    batches: Iterable[DataFrame],
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Write each batch to a landing folder and run ``start_query`` on its stream to completion."""
    landing_dir = None
    for batch_df in batches:
        landing_dir = landing_dir or create_scratch_folder(
            batch_df.sparkSession, "inbox"
        )
        batch_df.write.mode("append").parquet(landing_dir)
        start_query(
            stream_table(batch_df.sparkSession, table, landing_dir)
        ).awaitTermination()
