from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error, to_date

from gaugeline.jobs import catalog, report, upkeep
from gaugeline.plans import checks
from gaugeline.schemas import (
    PLANTS,
    READINGS,
    REJECTED_READINGS,
    SENSORS,
    STAGED_READINGS,
    Table,
)
from gaugeline.sources.dataset import Dataset
from gaugeline.sources.store import ConcurrentCommitError, Store
from tests.support import (
    time_at,
    make_df,
    scanned,
    sorted_values,
    values,
    write_dataset,
)

LEVELS = Table(
    "levels", "id int, ts timestamp_ntz, level int", "ts", upsert_key=("id", "ts")
)


def upsert(spark, store, *rows):
    with store.transaction() as transaction:
        transaction.upsert(
            LEVELS, make_df(spark, f"{LEVELS.schema}, withdrawn boolean", list(rows))
        )


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    failing_df = store.read(SENSORS).withColumn(
        "max_value", raise_error("made-up failure")
    )
    with pytest.raises(
        Exception, match="made-up failure"
    ), store.transaction() as transaction:
        transaction.append(PLANTS, make_df(spark, PLANTS, [(2, "South")]))
        assert (transaction.read(PLANTS).count(), store.read(PLANTS).count()) == (2, 1)
        transaction.replace(SENSORS, failing_df)
    assert (store.read(PLANTS).count(), store.read(SENSORS).count()) == (1, 2)


def test_second_concurrent_commit_is_rejected(spark, store):
    slow_transaction = store.begin()
    fast_transaction = store.begin()
    slow_transaction.append(PLANTS, make_df(spark, PLANTS, [(2, "Slower")]))
    fast_transaction.append(PLANTS, make_df(spark, PLANTS, [(2, "Faster")]))
    fast_transaction.commit()
    with pytest.raises(ConcurrentCommitError):
        slow_transaction.commit()
    assert sorted_values(store.read(PLANTS), "name") == [("Faster",), ("North",)]


def test_compaction_preserves_upserts_and_deletes(spark, store):
    next_day = time_at(days=1)
    upsert(
        spark,
        store,
        (1, time_at(), 1),
        (2, time_at(), 1),
        (3, time_at(), 1),
        (4, next_day, 1),
    )
    upsert(
        spark,
        store,
        (1, time_at(), None),
        (2, time_at(), 0, True),
        (3, time_at(), 0, True),
    )
    upsert(spark, store, (3, time_at(), 3))
    expected = [(1, time_at(), None), (3, time_at(), 3), (4, next_day, 1)]
    before_df = store.read(LEVELS)
    assert sorted_values(before_df) == expected

    with store.transaction() as transaction:
        transaction.compact()
    after_df = store.read(LEVELS)
    assert sorted_values(after_df) == sorted_values(before_df) == expected
    assert len(after_df.inputFiles()) == 2
    assert len(set(after_df.inputFiles()) & set(before_df.inputFiles())) == 1


def test_upserts_within_transaction_are_last_write_wins(spark, store):
    with store.transaction() as transaction:
        for level in (5, 9, 7, 8):
            transaction.upsert(LEVELS, make_df(spark, LEVELS, [(1, time_at(), level)]))
            assert values(transaction.read(LEVELS), "level") == [(level,)]


def test_create_store_is_idempotent_and_reads_prune_day_partitions(
    spark, small_dir, tmp_path
):
    store = Store(spark, str(tmp_path / "a store"))
    dataset = Dataset(spark, small_dir)
    catalog.create_store(store, dataset)
    catalog.create_store(store, dataset)
    assert sorted_values(store.read(READINGS)) == sorted_values(dataset.read(READINGS))
    day = time_at().date()
    day_df = store.read(READINGS, days=[day])
    assert (
        day_df.count() == dataset.read(READINGS).where(to_date("ts") == day).count() > 0
    )
    assert all(day.isoformat() in path for path in day_df.inputFiles())
    arrow_tables = [
        pq.read_table(path) for path in tmp_path.glob("*/readings/*/*/*.parquet")
    ]
    assert arrow_tables and all(
        table == table.sort_by("sensor_id") for table in arrow_tables
    )


def test_copied_store_reads_from_new_location(spark, tmp_path):
    store = Store(spark, str(tmp_path / "first"))
    for level in range(5):
        upsert(spark, store, (1, time_at(), level))
        assert store.snapshot().version == level + 1
    copied_df = Store(
        spark, str(shutil.copytree(tmp_path / "first", tmp_path / "second"))
    ).read(LEVELS)
    assert values(copied_df, "level") == [(4,)]
    assert all("/second/" in path for path in copied_df.inputFiles())


def test_constraint_violations_are_reported_and_rejected(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        {
            PLANTS: [(1, ""), (1, "é" * 41)],
            SENSORS: [(1, 5, "UMIDADE", "kg"), (2, 5, "UMIDADE", "C")],
            READINGS: [(None, 1, time_at(), 1000.0)],
        },
    )
    assert sorted_values(
        checks.audit_store_rules(spark, data_dir).where("n_violations > 0")
    ) == [
        ("plants", "length", 1),
        ("plants", "primary_key", 1),
        ("plants", "required", 1),
        ("readings", "range", 1),
        ("readings", "required", 1),
        ("sensors", "category", 1),
        ("sensors", "foreign_key", 2),
        ("sensors", "unique_sensor", 1),
    ]
    store = Store(spark, str(tmp_path / "store"))
    with pytest.raises(
        catalog.ConstraintViolationError, match="sensors foreign_key: 2"
    ):
        catalog.create_store(store, Dataset(spark, data_dir))
    assert store.read(PLANTS).isEmpty()


def test_reports_and_sql_views_prune_day_partitions(spark, store):
    rows = [
        (10 * day + n, 1, time_at(n, days=day), 1.0)
        for day in range(9)
        for n in range(3)
    ]
    with store.transaction() as transaction:
        transaction.replace(READINGS, make_df(spark, READINGS, rows))
    snapshot = store.snapshot()
    assert scanned(report.read_latest_days(snapshot, 2)) == 6
    for n in (2, 10, 50):
        latest_ids = values(report.latest_readings(snapshot, n), "reading_id")
        assert latest_ids == [row[:1] for row in reversed(rows[-n:])]

    catalog.register_sql_views(store, now=time_at())
    query = (
        "SELECT * FROM daily_readings WHERE day BETWEEN '2025-07-03' AND '2025-07-04'"
    )
    assert spark.sql(query).count() == scanned(spark.sql(query)) == 6


def test_upsert_readings_is_idempotent_and_ignores_stale_redelivery(spark, store):
    stale_row = (1, 1, None, 1, "2025-07-01 08:00:00", "50")
    staged_rows = [
        stale_row,
        (2, 1, None, 1, "2025-07-01 08:00:00", "60"),
        (3, 1, None, 1, "never", "1"),
    ]
    upkeep.create_keyed_readings(store)
    batches = [
        make_df(spark, STAGED_READINGS, rows)
        for rows in (staged_rows, staged_rows, [stale_row])
    ]
    outcomes = [
        values(upkeep.upsert_readings(store, df), "value", "outcome") for df in batches
    ]
    assert outcomes == [[(60, "updated")], [(60, "kept")], [(60, "kept")]]
    assert values(store.read(REJECTED_READINGS), "row_id", "ts_text", "reason") == [
        (3, "never", "required")
    ]


def test_repeated_summary_refresh_adds_only_new_rows(spark, store):
    first_row = (1, 1, None, 2, "2025-07-01 08:59:59", "40")
    late_row = (2, 2, None, 2, "2025-06-01 03:00:00", "5")
    upkeep.create_hourly_summary(store)
    for rows in ([first_row], [first_row, late_row]):
        upkeep.refresh_hourly_summary(store, make_df(spark, STAGED_READINGS, rows))
    summary_df = upkeep.hourly_summary(store)
    assert sorted_values(summary_df, "hour", "n_readings", "mean_value", "n_added") == [
        (3, 1, 5, 1),
        (8, 2, 60, 1),
    ]
