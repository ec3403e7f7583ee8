"""Order-dependent calculations that stay parallel under key skew.

A window partitioned by log or sensor sorts each key in a single task. These helpers split a key's
rows into consecutive blocks and evaluate the window per block. State crosses block boundaries
through one summary row per block or, for bounded window frames, through overlapping blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from gaugeline.runtime import materialize

# monotonically_increasing_id puts the row index in this many low bits, and the partition id above.
_ROW_BITS = 33


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_overlapping_blocks(
    df: DataFrame, position_col: str, block_size: int, behind: int, ahead: int = 0
) -> DataFrame:
    """Add ``block`` by bucketing the non-negative ``position_col`` into ranges of ``block_size``.

    Rows up to ``behind`` before a block and ``ahead`` after it are replicated into it, so window
    frames within those bounds are complete for its ``own`` rows. Filter on ``own`` afterwards.
    """
    first_block = expr(f"({position_col} - {ahead:d}) div {block_size:d}")
    last_block = expr(f"({position_col} + {behind:d}) div {block_size:d}")
    replicated = df.withColumn("block", explode(sequence(first_block, last_block)))
    return replicated.withColumn(
        "own", expr(f"block = {position_col} div {block_size:d}")
    )


def number_rows(
    df: DataFrame, key: str, order_col: str, condition: Column | None = None
) -> DataFrame:
    """Add ``ordinal``, the zero-based row number per key, and ``n_rows``, the key's row count.

    ``df`` must have a ``block`` column; rows are ordered by block and then by ``order_col``. If
    ``condition`` is given, only matching rows are counted.
    """
    key_window = Window.partitionBy(key)
    block_window = Window.partitionBy(key, "block").orderBy(order_col)
    if condition is None:
        count = F.count("*")
        n_preceding = row_number().over(block_window) - 1
    else:
        count = count_if(condition)
        n_preceding = count.over(
            block_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    block_offsets = (
        df.groupBy(key, "block")
        .agg(count.alias("count"))
        .select(
            key,
            "block",
            (F.sum("count").over(key_window.orderBy("block")) - col("count")).alias(
                "_before"
            ),
            F.sum("count").over(key_window).alias("n_rows"),
        )
    )
    return (
        df.withColumn("_in_block", n_preceding)
        .join(block_offsets, [key, "block"])
        .withColumn("ordinal", col("_before") + col("_in_block"))
        .drop("_before", "_in_block")
    )


def with_previous(
    df: DataFrame,
    key: str,
    order_cols: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` among the key's preceding rows.

    ``df`` must have a ``block`` column. Rows are ordered by block and then by ``order_cols``, and
    this ordering must have no ties.
    """

    def previous_non_null(
        column: str, partition_by: list[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(column, ignorenulls=True).over(frame)

    sort_key = when(col(value_col).isNotNull(), struct(*order_cols))
    block_carryover = (
        df.groupBy(key, "block")
        .agg(max_by(value_col, sort_key).alias("_last"))
        .select(
            key, "block", previous_non_null("_last", [key], ["block"]).alias("_carried")
        )
    )
    return (
        df.withColumn(
            output_col, previous_non_null(value_col, [key, "block"], order_cols)
        )
        .join(block_carryover, [key, "block"])
        .withColumn(output_col, coalesce(output_col, "_carried"))
        .drop("_carried")
    )


def with_position(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` in the current row order; return the result and its row count.

    Rows are materialized with their partition id and index within the partition, so task retries
    cannot renumber them. Only one count per partition is collected to the driver.
    """
    materialized = materialize(
        df.withColumn("_place", monotonically_increasing_id()), "positions"
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    offsets = list(accumulate(ordered_sizes, initial=0))
    partition_offset = lit(offsets).cast("array<bigint>")[partition_id]
    position = partition_offset + col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return materialized.withColumn("position", position).drop("_place"), offsets[-1]
