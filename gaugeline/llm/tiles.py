"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Each group is split into blocks, and a tile is a pair of blocks. Each pair of members is compared in
exactly one tile, so a skewed group becomes many small tasks and pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gaugeline.llm.cluster import ship_package, stored

TILE_KEY = ("group", "low_block", "high_block")


def replicate_to_tiles(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Assign each row of ``members(group, id, settled, ...)`` a ``block`` and copy it to its tiles.

    ``block_fraction`` is the fraction of a block that one member occupies. Settled members are
    already known to be connected, so they are only compared with unsettled ones. A group of
    near-duplicates that are all settled produces no tiles.
    """
    is_settled = col("settled")

    def count_blocks(condition: Column) -> Column:
        return least(
            ceil(F.sum(when(condition, block_fraction).otherwise(0))),
            count_if(condition),
        )

    block_counts = members.groupBy("group").agg(
        count_blocks(~is_settled).alias("open_blocks"),
        count_blocks(is_settled).alias("settled_blocks"),
        count("*").alias("n_members"),
    )
    block_counts = block_counts.where("open_blocks > 0 AND n_members > 1").drop(
        "n_members"
    )
    n_open = col("open_blocks")
    n_settled = col("settled_blocks")
    id_hash = xxhash64("id")
    block = when(is_settled, n_open + pmod(id_hash, n_settled)).otherwise(
        pmod(id_hash, n_open)
    )
    n_partners = when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        members.join(stored(block_counts, "layouts"), "group")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("open_blocks", "settled_blocks", "partner")
    )


class Tile:
    """A pair of blocks to compare. A diagonal tile compares a block with itself."""

    def __init__(self, table: pa.Table):
        [batch] = table.combine_chunks().to_batches()
        self.group, low, high = (batch[name][0].as_py() for name in TILE_KEY)
        self.is_diagonal = low == high
        block_ids = batch["block"].to_numpy()
        self.left = batch.filter(block_ids == low)
        self.right = batch.filter(block_ids == high)

    def once(self, adjacency: np.ndarray) -> np.ndarray:
        """Remove symmetric duplicates and self-pairs from a left-by-right adjacency matrix."""
        return np.triu(adjacency, 1) if self.is_diagonal else adjacency

    def ends(self, adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the endpoint ids of each edge in a left-by-right adjacency matrix."""
        left_idx, right_idx = np.nonzero(adjacency)
        return (
            self.left["id"].to_numpy()[left_idx],
            self.right["id"].to_numpy()[right_idx],
        )


def map_tiles(tiles: DataFrame, func: Callable[[Tile], dict], schema: str) -> DataFrame:
    """Apply ``func`` to each tile. It must return a dict of output columns keyed by name."""
    ship_package(tiles.sparkSession)

    def process_tile(table: pa.Table) -> pa.Table:
        return pa.table(func(Tile(table)))

    return tiles.groupBy(*TILE_KEY).applyInArrow(process_tile, schema)


def find_local_roots(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node ids in a tile's edges and the minimum id in each node's component."""
    ids, edges = np.unique(np.concatenate((src_ids, dst_ids)), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return ids, ids[parent]
