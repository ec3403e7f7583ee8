"""Tests for streaming state across micro-batches and recovery from crashes around a commit."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from gaugeline.forecasting.fleet import predict
from gaugeline.jobs.upkeep import upsert_totals
from gaugeline.plans import streams, streams_sql
from gaugeline.schemas import READINGS, SENSOR_PAIRS, SERIAL_LOGS, STAGED_READINGS
from gaugeline.sources.store import Transaction
from gaugeline.streaming import intake, pairs, runner, sensors
from gaugeline.streaming.backfill import backfill
from gaugeline.streaming.runner import stream_table
from tests.support import (
    assert_matches_sql,
    time_at,
    connect_duckdb,
    make_df,
    scanned,
    sorted_values,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands ``(sensor_id, minute, value)`` rows and runs a stream on them."""
    input_dir = str(tmp_path / "inbox")
    reading_ids = iter(range(10**6))

    def write_and_process(start_query, *points):
        rows = [
            (next(reading_ids), sensor_id, time_at(minute), float(value))
            for sensor_id, minute, value in points
        ]
        make_df(spark, READINGS, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        start_query(stream_table(spark, READINGS, input_dir)).awaitTermination()

    return write_and_process


def make_pair_job(spark, store, *views):
    pairs_df = make_df(spark, SENSOR_PAIRS, [(1, 1, 2)])
    return lambda stream: pairs.start_pair_views(stream, pairs_df, store, views)


def test_late_readings_update_or_retract_alerts_and_complete_pairs(
    spark, store, deliver, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_FOLDERS_PER_DAY", 1)
    job = make_pair_job(spark, store, pairs.TemperatureAlerts(), pairs.PairedMinutes())
    deliver(job, (1, 0, 36), (1, 1, 30), (1, 2, 20))
    assert sorted_values(store.read(pairs.LIVE_ALERTS)) == [
        (1, time_at(0), 36),
        (1, time_at(1), 30),
    ]
    assert store.read(pairs.PAIRED_MINUTES).isEmpty()

    deliver(job, (1, 0.5, 20), (1, 1.5, 40), (1, 2.5, 60), (2, 1, 7), (2, 9, 7))
    assert sorted_values(store.read(pairs.LIVE_ALERTS)) == [
        (1, time_at(1), 35),
        (1, time_at(2), 40),
    ]
    assert values(store.read(pairs.PAIRED_MINUTES)) == [(1, time_at(1), 35, 7)]
    assert (
        len(store.read(pairs.PAIR_TOTALS).inputFiles()) == 1
    ), "the stream compacts its tables"


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
@pytest.mark.parametrize(
    ("start", "table"),
    [
        (sensors.start_minute_means, sensors.MINUTE_TOTALS),
        (sensors.start_sensor_state, sensors.SENSOR_STATE),
    ],
    ids=["minute_means", "sensor_state"],
)
def test_batch_is_applied_exactly_once_after_crash(
    store, deliver, monkeypatch, start, table, committed
):
    original_commit = Transaction.commit

    def failing_commit(transaction):
        if committed:
            original_commit(transaction)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", failing_commit)
        deliver(lambda stream: start(stream, store), (1, 0, 10), (1, 0, 20))
    assert values(store.read(table), "n_readings") == ([(2,)] if committed else [])
    deliver(lambda stream: start(stream, store), (1, 0, 60))
    assert values(store.read(table), "n_readings") == [(3,)]


@pytest.fixture
def lookups(monkeypatch):
    """Record every DataFrame returned by ``Transaction.read`` and ``Transaction.read_around``."""
    read_dfs = []

    def spy_on(read_method):
        return lambda *args: read_dfs.append(read_method(*args)) or read_dfs[-1]

    for name in ("read", "read_around"):
        monkeypatch.setattr(Transaction, name, spy_on(getattr(Transaction, name)))
    return read_dfs


def test_late_reading_scans_small_fraction_of_day_partition(spark, store, lookups):
    day_df = spark.range(300 * 1440).selectExpr(
        "id AS reading_id",
        "id % 300 AS sensor_id",
        "TIMESTAMP_NTZ '2025-07-01 00:00:00' + make_dt_interval(0, 0, id div 300) AS ts",
        "1.0D AS value",
    )
    late_df = make_df(spark, READINGS, [(-1, 7, time_at(), 3.0)])
    backfill(
        READINGS,
        [day_df, late_df],
        lambda stream: sensors.start_minute_means(stream, store),
    )
    assert 0 < sum(map(scanned, lookups)) < day_df.count() / 10
    assert values(sensors.stored_minute_means(store).where("n_readings > 1")) == [
        (7, time_at(), 2, 2)
    ]


def test_upsert_totals_increments_latest_revision_with_dst_and_null_timestamps(
    spark, store
):
    table = sensors.MINUTE_TOTALS
    transaction = store.begin()
    # In the session time zone, DST skips the first of these hours and repeats the third.
    timestamps = [
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 9, 3),
        datetime(2025, 11, 2, 1),
        None,
    ]
    for total in (9.0, 1.0):
        transaction.upsert(
            table, make_df(spark, table, [(1, ts, 1, total) for ts in timestamps])
        )
    other_rows = [
        (2, time_at(), 5, 5.0, True),
        (3, time_at(), 5, 5.0, False),
        (4, time_at(), 5, 5.0, False),
    ]
    transaction.upsert(
        table, make_df(spark, f"{table.schema}, withdrawn boolean", other_rows)
    )

    increments = [(1, ts, 1, 2.0) for ts in timestamps] * 2 + [
        (2, time_at(), 1, 7.0),
        (3, time_at(), 0, None),
    ]
    changed_df, _ = upsert_totals(transaction, table, make_df(spark, table, increments))
    expected = [(1, ts, 3, 5.0) for ts in timestamps] + [
        (2, time_at(), 1, 7.0),
        (3, time_at(), 5, 5.0),
    ]
    assert sorted_values(changed_df) == sorted_values(make_df(spark, table, expected))
    assert upsert_totals(transaction, table, make_df(spark, table, []))[0].isEmpty()


def test_upsert_totals_splits_skewed_hour_across_tasks(spark, store, monkeypatch):
    monkeypatch.setattr("gaugeline.sources.store._ROWS_PER_TASK", 500)
    rows = [(n, time_at(), 1, 1.0) for n in range(2000)] + [
        (1, time_at(-60 * n), 1, 1.0) for n in (1, 2, 3)
    ]
    table = sensors.MINUTE_TOTALS
    changed_df, _ = upsert_totals(store.begin(), table, make_df(spark, table, rows))
    row_counts = [spark.read.parquet(path).count() for path in changed_df.inputFiles()]
    assert (len(row_counts), sum(row_counts)) == (5, 2003) and max(row_counts) <= 500


def test_redelivery_scans_small_fraction_of_quarantine_table(spark, store, lookups):
    invalid_rows = [
        (n, 1, None, 404, f"2025-07-0{n % 10} 08:00:00", "1") for n in range(1000)
    ]
    batches = (
        make_df(spark, STAGED_READINGS, rows)
        for rows in (invalid_rows, invalid_rows[1:2])
    )
    backfill(
        STAGED_READINGS, batches, lambda stream: intake.start_validation(stream, store)
    )
    assert 0 < sum(map(scanned, lookups)) < 120
    assert store.read(intake.REJECTED_READINGS).count() == 1000


def test_scores_every_paired_minute_after_go_live(spark, small_dir):
    predictions = streams.stream_forecast_scoring(spark, small_dir).toArrow()
    assert_matches_sql(predictions, small_dir, streams_sql.LIVE_PAIRED_MINUTES)
    assert predictions.num_rows and not predictions["predicted"].null_count


def test_backfill_trains_on_first_batch_and_evaluates_later_batches(spark, small_dir):
    first_batch, *later_batches = streams.stream_forecast_retraining(
        spark, small_dir
    ).collect()
    assert (first_batch.action, first_batch.n_checked, first_batch.serving_version) == (
        "trained",
        0,
        1,
    )
    stddev_sql = f"SELECT stddev(temp) FROM ({streams_sql.STREAM_PAIR_MINUTES})"
    [(stddev,)] = connect_duckdb(small_dir).execute(stddev_sql).fetchall()
    assert later_batches and all(
        batch.n_checked and batch.live_mae < stddev / 2 for batch in later_batches
    )
