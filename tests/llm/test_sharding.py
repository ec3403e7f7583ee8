from __future__ import annotations

from collections import Counter

import pytest

from gaugeline.llm.sharding import (
    ShardTable,
    assign_shards,
    find_reassigned_keys,
    write_shards,
)
from tests.llm.corpus import documents, with_conflicting_columns


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    owners = ShardTable(range(37), 4099).owners()
    assert set(Counter(owners).values()) == {110, 111}
    assert ShardTable([5, *reversed(range(37))], 4099).owners() == owners


@pytest.mark.parametrize(
    "shards, slots", [([], 7), (range(8), 7), (range(3), 9), ([1], 1)]
)
def test_shard_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_removing_shard_reassigns_its_keys_and_few_others(spark):
    df = spark.range(20_000).toDF("doc_id")
    reassigned = find_reassigned_keys(
        df, ShardTable(range(20), 4099), ShardTable(range(19), 4099)
    ).collect()
    removed_shard_count = sum(row.old_shard == 19 for row in reassigned)
    assert (
        850 < removed_shard_count < 1150 and len(reassigned) - removed_shard_count < 400
    )


def test_assign_shards_handles_edge_cases_without_shuffle_or_python_udf(spark):
    table = ShardTable(range(5), 101)
    rows = [(1, None), (1, None), (None, ""), (None, "x" * 1_000_000), (-(2**63), "a")]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "slot shard"), table
    )
    actual = sharded_df.collect()
    assert sharded_df.columns == ["doc_id", "text", "lang", "slot", "shard"]
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(row.shard == table.owners()[row.slot] for row in actual)
    assert len({(row.doc_id, row.shard) for row in actual}) == 3
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )
    assert assign_shards(documents(spark, []), table).count() == 0


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    df = spark.range(500).toDF("doc_id")
    table = ShardTable(range(4), 101)
    output_dir = tmp_path / "shards"
    write_shards(df, table, str(output_dir))
    expected_df = assign_shards(df, table).drop("slot")
    assert sorted(spark.read.parquet(str(output_dir)).collect()) == sorted(
        expected_df.collect()
    )
