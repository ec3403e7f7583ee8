"""Tests for ingesting raw logs as readings. All logs, including malformed lines, are synthetic."""

from __future__ import annotations
from pathlib import Path

import numpy as np
import pytest
from gaugeline.runtime import session_settings
from gaugeline.schemas import (
    READINGS,
    REJECTED_READINGS,
    SERIAL_LINES,
    SERIAL_LOGS,
)
from gaugeline.sources.files import write_named_files
from gaugeline.streaming import intake
from tests.support import time_at, make_df, values, write_files

LOG = (
    b"Terminal on port-3\r\n#contador,fosforo,potassio,ph,umidade,bomba\r\n"
    b"5,0,0,7.20,45.0,1\r\n\r\n5,1,0,7,2\xff5,1\r\n2,1,0,6,8,75,1\r\n1,0,1,7,999.995,1"
)


def make_serial_logs(spark, *log_ids, start_now=False):
    rows = [
        (log_id, "a.log", 1, 2, None, start_now, time_at(240, seconds=0.9))
        for log_id in log_ids
    ]
    return make_df(spark, SERIAL_LOGS, rows)


def test_writes_over_a_million_lines_to_single_file(spark, tmp_path):
    n = 1_000_005
    lines_df = spark.range(n).selectExpr(
        "7L AS owner", "id AS position", "id || ' ' AS content"
    )
    write_named_files(lines_df, str(tmp_path), "csv", "header ")
    [file] = tmp_path.iterdir()
    assert (file.name, file.read_text().split()) == (
        "7.csv",
        ["header", *map(str, range(n))],
    )


def test_log_ingest_scans_each_micro_batch_once(spark, store, tmp_path, monkeypatch):
    calls, manifest_path = [], str(tmp_path / "list")

    def fake_stage_logs(transaction, batch_df, *args, **kwargs):
        calls.append(
            (
                values(batch_df, "log_id"),
                "Join" in batch_df._jdf.queryExecution().toString(),
            )
        )

    monkeypatch.setattr(intake, "stage_logs", fake_stage_logs)
    make_serial_logs(spark, 1, 2).write.parquet(manifest_path)
    log_dir = write_files(tmp_path / "logs", {"1.log": LOG, "3.log": LOG})
    intake.start_log_ingest(store, manifest_path, log_dir).awaitTermination()
    assert calls == [([(1,)], False)]
