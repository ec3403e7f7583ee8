"""End-to-end CLI tests for individual jobs and the full pipeline."""

from __future__ import annotations

import pyarrow.parquet as pq

from gaugeline.cli import main
from gaugeline.plans import (
    checks_sql,
    monitoring_sql,
    reports_sql,
)
from gaugeline.schemas import (
    CORE_TABLES,
    READINGS,
    SENSOR_PAIRS,
    SENSORS,
    SERIAL_LOGS,
    READINGS_WITH_LINEAGE,
)
from gaugeline.sources.store import Store, create_working_copy
from tests.support import (
    assert_same_rows,
    time_at,
    connect_duckdb,
    run_sql,
    sorted_values,
    write_dataset,
    write_files,
)

NOW = "2025-07-06T18:00"


def run(command: str, **options) -> int:
    return main(
        [command, *(f"--{name.replace('_', '-')}={v}" for name, v in options.items())]
    )


def test_full_pipeline_can_be_rerun(spark, equipment_dir, tmp_path):
    tables = {
        SERIAL_LOGS: [(1, "a.log", 1, 2, None, True, time_at(2))],
        SENSOR_PAIRS: [(1, 1, 2)],
    }
    write_dataset(tmp_path, tables)
    log = "".join(f"{n},0,1,7.0,{40 + 4 * n},1\n" for n in range(15))
    store = tmp_path / "store"
    output = tmp_path / "output"
    options = {
        "store": store,
        "logs": tmp_path / "serial_logs.parquet",
        "pairs": tmp_path / "sensor_pairs.parquet",
        "log_dir": write_files(tmp_path / "logs", {"1.log": log}),
        "output": output,
        "now": time_at(181),
        "noise_seed": "none",
    }
    assert run("run-all", **options) == 2, "there is no store yet"
    assert run("create-store", store=store, source=equipment_dir) == 0
    assert (
        run("run-all", **{**options, "pairs": options["logs"]}) == 2
    ), "that table has no pairs"
    assert run("run-all", **options) == 0
    assert run("run-all", **options, threshold=40) == 0
    assert run("compact", store=store) == 0

    readings_df = Store(spark, str(store)).read(READINGS_WITH_LINEAGE)
    assert sorted_values(readings_df.groupBy("log_id").count()) == [(None, 1), (1, 30)]
    [kpis] = pq.read_table(output / "dashboard" / "kpis").to_pylist()
    assert (kpis["n_minutes"], kpis["mean_temp"], kpis["n_alerts"]) == (15, 34, 4)
    [report] = pq.read_table(output / "forecast" / "training_report").to_pylist()
    [panel] = pq.read_table(output / "dashboard" / "model_metrics_panel").to_pylist()
    assert (report["n_train"], report["n_test"], report["mae"]) == (
        10,
        4,
        panel["value"],
    )


def test_dashboard_publishes_all_panels_when_model_metrics_are_missing(
    spark, awkward_dir, tmp_path
):
    store = create_working_copy(spark, awkward_dir, READINGS).location
    inputs = {
        "pairs": f"{awkward_dir}/sensor_pairs.parquet",
        "metrics_dir": tmp_path / "absent",
    }
    assert run("dashboard", store=store, output=tmp_path, now=NOW, **inputs) == 0
    for name in ("monitor_series", "alert_feed", "temperature_histogram"):
        expected = run_sql(
            connect_duckdb(awkward_dir), getattr(monitoring_sql, name.upper())
        )
        assert_same_rows(pq.read_table(tmp_path / name), expected)
    panel = pq.read_table(tmp_path / "model_metrics_panel")
    assert set(panel["status"].to_pylist()) == {"untrained"}


def test_report_writes_ordered_results_and_commits_sensor_limit_update(
    spark, small_dir, tmp_path
):
    store = tmp_path / "store"
    output = tmp_path / "report"
    assert run("create-store", store=store, source=small_dir) == 0
    assert run("report", store=store, output=output, now=NOW) == 0
    result_dirs = sorted(output.iterdir())
    assert len(result_dirs) == 14
    for result_dir in result_dirs[1:]:
        expected = run_sql(
            connect_duckdb(small_dir), getattr(reports_sql, result_dir.name[3:].upper())
        )
        assert_same_rows(pq.read_table(result_dir), expected, ordered=True)
    temperature_sensors_df = (
        Store(spark, str(store)).read(SENSORS).where("sensor_type = 'TEMPERATURA'")
    )
    assert set(sorted_values(temperature_sensors_df, "max_value")) == {(72,)}


def test_check_staged_reports_violations_without_loading_rows(
    spark, awkward_dir, tmp_path
):
    store = create_working_copy(spark, awkward_dir, *CORE_TABLES)
    table_names = "staged_records", "staged_readings"
    staged_paths = {name: f"{awkward_dir}/{name}.parquet" for name in table_names}
    assert (
        run("check-staged", store=store.location, output=tmp_path, **staged_paths) == 0
    )
    assert (len(list(tmp_path.iterdir())), store.snapshot().version) == (7, 1)
    expected = run_sql(connect_duckdb(awkward_dir), checks_sql.CHECK_FOREIGN_KEYS)
    assert_same_rows(pq.read_table(tmp_path / "foreign_key"), expected)
