"""Stable, balanced shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has a preference list, a permutation of the slots of a prime-sized lookup table derived
only from its id. The table is filled round-robin, with each shard taking its most preferred free
slot. Slot counts therefore differ by at most one, and adding or removing a shard moves few rows
between the others. Rows are assigned using only built-in DataFrame functions.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit, pmod, posexplode, xxhash64

# The table is broadcast, so its size is capped. 100 slots per shard keep imbalance within 1%.
MAX_SLOTS = 1 << 21


@dataclass(frozen=True)
class ShardTable:
    """A Maglev lookup table. ``slots`` must be prime and should stay fixed when shards change."""

    shards: Sequence[int]
    slots: int = 65_537

    def __post_init__(self) -> None:
        if not 0 < len(set(self.shards)) <= self.slots <= MAX_SLOTS:
            raise ValueError(
                f"Need a shard, a slot for each shard, and at most {MAX_SLOTS} slots"
            )
        if self.slots < 2 or any(
            self.slots % n == 0 for n in range(2, isqrt(self.slots) + 1)
        ):
            raise ValueError(f"The number of slots must be prime, not {self.slots}")

    def owners(self) -> list[int]:
        """Return the shard id assigned to each slot."""
        shard_preferences = [
            (shard, self._preferences(shard)) for shard in sorted(set(self.shards))
        ]
        slot_to_shard: dict[int, int] = {}
        for shard, preferences in islice(cycle(shard_preferences), self.slots):
            slot_to_shard[
                next(slot for slot in preferences if slot not in slot_to_shard)
            ] = shard
        return [slot_to_shard[slot] for slot in range(self.slots)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Build a ``(slot, shard)`` DataFrame from a single literal."""
        owners = from_json(lit(json.dumps(self.owners())), "array<int>")
        return spark.range(1, numPartitions=1).select(
            posexplode(owners).alias("slot", "shard")
        )

    def _preferences(self, shard: int) -> Iterator[int]:
        """Iterate slots by the shard's offset and stride; a prime size ensures all are visited."""
        shard_hash = int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big")
        quotient, offset = divmod(shard_hash, self.slots)
        return (
            slot % self.slots for slot in count(offset, 1 + quotient % (self.slots - 1))
        )


def assign_shards(df: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add or replace ``slot`` and ``shard``, at constant cost per row and without a shuffle.

    All rows are preserved. Rows with equal keys, including null, share a shard, so choose a nearly
    unique key to avoid skew. No other column affects the assignment.
    """
    with_slots = df.withColumn(
        "slot", pmod(xxhash64(key), lit(table.slots)).cast("int")
    )
    lookup = broadcast(table.to_frame(df.sparkSession))
    with_slots = with_slots.drop("shard")
    return with_slots.join(lookup, with_slots["slot"] == lookup["slot"], "left").drop(
        lookup["slot"]
    )


def write_shards(
    df: DataFrame, table: ShardTable, path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards span multiple files."""
    sharded = assign_shards(df, table, key).drop("slot")
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def find_reassigned_keys(
    df: DataFrame, old_table: ShardTable, new_table: ShardTable, key: str = "doc_id"
) -> DataFrame:
    """Return the keys whose shard differs between the tables, with ``old_shard`` and ``shard``."""
    old_assignments = assign_shards(df.select(key), old_table, key).withColumnRenamed(
        "shard", "old_shard"
    )
    return (
        assign_shards(old_assignments, new_table, key)
        .where("shard != old_shard")
        .drop("slot")
    )
