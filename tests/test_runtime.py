"""Tests for scratch storage and task retries."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from gaugeline import runtime
from gaugeline.operators.ordering import with_position
from gaugeline.schemas import READINGS
from gaugeline.sources.database import Database
from tests.support import time_at, make_df, sorted_values


@pytest.fixture
def shared_folder(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with runtime.session_settings(spark, allow_core_confs):
        with runtime.session_settings(spark, {runtime.CHECKPOINT_DIR: str(tmp_path)}):
            yield tmp_path


def test_scratch_scope_removes_only_its_own_tables(spark, shared_folder):
    (shared_folder / "unrelated").touch()
    existing_df = runtime.materialize(spark.range(3))
    paths_before = set(shared_folder.iterdir())
    with runtime.scratch_scope():
        runtime.run_concurrently(spark, lambda: runtime.materialize(existing_df))
        assert len(set(shared_folder.iterdir())) == 3
    assert set(shared_folder.iterdir()) == paths_before
    assert existing_df.count() == 3


def test_job_retains_only_scratch_tables_referenced_by_result(spark, shared_folder):
    @runtime.frees_scratch
    def job():
        return runtime.materialize(runtime.materialize(spark.range(3)))

    with runtime.scratch_scope():
        assert job().count() == 3 and len(list(shared_folder.iterdir())) == 1
    assert not list(shared_folder.iterdir())


def test_missing_checkpoint_dir_or_jdbc_url_raises_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(conf={}, sparkContext=fake_context)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR):
        runtime.create_scratch_folder(fake_spark, "rows")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_settings(fake_spark)


def test_positions_are_stable_across_task_retries(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 10)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield batch.slice(10)

    df, count = with_position(
        spark.range(0, 100, 1, 4).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert count == 100
    assert sorted_values(df) == [(n, n) for n in range(100)]


def test_database_append_deduplicates_rows_when_tasks_commit_twice(spark, monkeypatch):
    original_write = Database._write
    monkeypatch.setattr(
        Database,
        "_write",
        lambda db, df, target: original_write(db, df.union(df), target),
    )
    rows = [(1, 1, time_at(), 20.0), (2, 1, time_at(), 20.0)]
    database = Database.from_settings(spark)
    database.append(READINGS, make_df(spark, READINGS, rows))
    assert sorted_values(database.read(READINGS)) == rows
