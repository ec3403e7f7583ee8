"""Command-line interface: ``python -m gaugeline <command> ...``. Locations are paths or URIs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.functions.measures import ALERT_THRESHOLD
from gaugeline.jobs import (
    catalog,
    ingest,
    loading,
    precheck,
    relational,
    run_book,
    training,
)
from gaugeline.jobs.dashboard import refresh_dashboard
from gaugeline.jobs.report import DEFAULT_PERIOD, run_report
from gaugeline.operators.monitoring import WINDOW_MINUTES
from gaugeline.plans.index import all_plans
from gaugeline.rules import SENSOR_TYPES, TEMPERATURE
from gaugeline.runtime import build_session
from gaugeline.sources.database import JDBC_CONFIG_PREFIX, Database
from gaugeline.sources.dataset import Dataset
from gaugeline.sources.files import publish_result
from gaugeline.sources.store import ConcurrentCommitError, Store
from gaugeline.streaming.forecasts import ForecastRetraining
from gaugeline.streaming.intake import start_log_ingest
from gaugeline.streaming.pairs import (
    PairedMinutes,
    SlidingKpis,
    TemperatureAlerts,
    start_pair_views,
)
from gaugeline.streaming.runner import stream_table

logger = logging.getLogger(__name__)

# Sentinel passed instead of a path to select the database configured in the Spark session.
DATABASE = "database"


def create_store(spark: SparkSession, store: str, source: str) -> None:
    """Write the five core tables to the store, enforcing its constraints."""
    tables = _get_database(spark) if source == DATABASE else Dataset(spark, source)
    catalog.create_store(Store(spark, store), tables)


def create_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the database's sensors and readings tables; list rejected readings."""
    return relational.create_readings_database(
        _get_database(spark), Dataset(spark, data_dir)
    )


def sync_store(spark: SparkSession, store: str) -> None:
    """Sync the store from the database, fetching readings incrementally."""
    relational.sync_store(_get_database(spark), Store(spark, store))


def convert_logs(
    spark: SparkSession, logs: str, log_dir: str, csv_dir: str, noise_seed: int | None
) -> DataFrame:
    """Convert device logs to CSV files without loading them."""
    manifest = _read(spark, schemas.SERIAL_LOGS, logs)
    return _count_by_status(ingest.convert_logs(manifest, log_dir, csv_dir, noise_seed))


def ingest_logs(
    spark: SparkSession,
    store: str,
    logs: str,
    log_dir: str,
    csv_dir: str,
    noise_seed: int | None,
    strict: bool,
) -> DataFrame:
    """Load device logs that are not yet in the store or database."""
    job = (
        relational.ingest_logs_to_database if store == DATABASE else ingest.ingest_logs
    )
    manifest = _read(spark, schemas.SERIAL_LOGS, logs)
    result = job(
        _open_source(spark, store), manifest, log_dir, csv_dir, noise_seed, strict
    )
    return _count_by_status(result.readings)


def load_csv(spark: SparkSession, store: str, files: str, csv_dir: str) -> DataFrame:
    """Load temperature and humidity CSV files."""
    manifest = _read(spark, schemas.WIDE_CSV_FILES, files)
    return _count_by_status(
        loading.load_wide_csv(_open(spark, store), manifest, csv_dir).readings
    )


def check_staged(
    spark: SparkSession,
    store: str,
    staged_records: str,
    staged_readings: str,
    output: str,
) -> DataFrame:
    """List validation errors in staged rows without loading them."""
    records = _read(spark, schemas.STAGED_RECORDS, staged_records)
    readings = _read(spark, schemas.STAGED_READINGS, staged_readings)
    return precheck.check_staged(_open(spark, store), records, readings, output)


def append_readings(spark: SparkSession, store: str, staged_readings: str) -> DataFrame:
    """Load staged readings."""
    readings = _read(spark, schemas.STAGED_READINGS, staged_readings)
    return _count_by_status(
        loading.append_staged_readings(_open(spark, store), readings)
    )


def load_records(spark: SparkSession, store: str, staged_records: str) -> DataFrame:
    """Load staged plants, assets, sensors and maintenance events."""
    records = _read(spark, schemas.STAGED_RECORDS, staged_records)
    return _count_by_status(loading.load_staged_records(Store(spark, store), records))


def retry_quarantined(spark: SparkSession, store: str) -> DataFrame:
    """Load quarantined readings that now pass validation."""
    return _count_by_status(loading.retry_quarantined(_open(spark, store)))


def set_limit(
    spark: SparkSession, store: str, sensor_type: str, max_value: float | None
) -> None:
    """Set or clear the upper calibration limit of a sensor type."""
    catalog.set_sensor_limit(_open(spark, store), sensor_type, max_value)


def sql(spark: SparkSession, store: str, query: str, now: datetime) -> DataFrame:
    """Query the store: core tables, views, quarantine and live tables."""
    catalog.register_sql_views(_open(spark, store), now)
    return spark.sql(query)


def report(
    spark: SparkSession,
    store: str,
    output: str,
    now: datetime,
    period: Sequence[datetime],
) -> DataFrame:
    """Run the operational report. Also sets all temperature sensors' upper limit to 72 degrees."""
    return run_report(_open(spark, store), now, output, tuple(period))


def train(spark: SparkSession, store: str, pairs: str, output: str) -> DataFrame:
    """Train a forecast model for each sensor pair and publish its metrics."""
    pairs_df = _read(spark, schemas.SENSOR_PAIRS, pairs)
    return training.train_pair_forecasts(_open_source(spark, store), pairs_df, output)


def predict(
    spark: SparkSession, store: str, pairs: str, output: str, threshold: float
) -> DataFrame:
    """Save a fleet model and predict each pair's next temperature."""
    pairs_df = _read(spark, schemas.SENSOR_PAIRS, pairs)
    return training.forecast_latest(_open(spark, store), pairs_df, output, threshold)


def dashboard(
    spark: SparkSession,
    store: str,
    pairs: str,
    metrics_dir: str,
    output: str,
    now: datetime,
    window_minutes: int,
    threshold: float,
) -> DataFrame:
    """Publish the dashboard tables for every sensor pair."""
    pairs_df = _read(spark, schemas.SENSOR_PAIRS, pairs)
    return refresh_dashboard(
        _open_source(spark, store),
        pairs_df,
        metrics_dir,
        output,
        now,
        window_minutes,
        threshold,
    ).kpis


def run_all(
    spark: SparkSession,
    store: str,
    logs: str,
    pairs: str,
    log_dir: str,
    output: str,
    now: datetime,
    window_minutes: int,
    threshold: float,
    noise_seed: int | None,
) -> DataFrame:
    """Ingest logs, train the forecast models and refresh the dashboards."""
    inputs = _read(spark, schemas.SERIAL_LOGS, logs), _read(
        spark, schemas.SENSOR_PAIRS, pairs
    )
    return run_book.run_all(
        _open(spark, store),
        *inputs,
        log_dir,
        output,
        now,
        window_minutes,
        threshold,
        noise_seed,
    )


def stream_logs(
    spark: SparkSession,
    store: str,
    logs: str,
    log_dir: str,
    noise_seed: int | None,
    every: str | None,
) -> None:
    """Load device logs as their files arrive."""
    start_log_ingest(
        _open(spark, store), logs, log_dir, noise_seed, every
    ).awaitTermination()


def stream_pairs(
    spark: SparkSession,
    store: str,
    pairs: str,
    inbox: str,
    threshold: float,
    forecast: bool,
    every: str | None,
) -> None:
    """Update paired minutes, alerts and sliding KPIs as readings arrive."""
    views = [
        PairedMinutes(),
        TemperatureAlerts(threshold),
        SlidingKpis(threshold=threshold),
    ]
    if forecast:
        views.append(ForecastRetraining())
    readings = stream_table(spark, schemas.READINGS, inbox)
    pairs_df = _read(spark, schemas.SENSOR_PAIRS, pairs)
    start_pair_views(
        readings, pairs_df, Store(spark, store), views, every
    ).awaitTermination()


def compact(spark: SparkSession, store: str) -> None:
    """Compact the store by merging the directories created by many small loads."""
    with _open(spark, store).transaction() as transaction:
        transaction.compact()


def run_plan(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None
) -> DataFrame:
    """Run a predefined query on an exported dataset."""
    result = all_plans()[name](spark, data_dir)
    return publish_result(result, save_to, name) if save_to else result


COMMANDS = (
    create_store,
    create_database,
    sync_store,
    convert_logs,
    ingest_logs,
    load_csv,
    check_staged,
    append_readings,
    load_records,
    retry_quarantined,
    set_limit,
    sql,
    report,
    train,
    predict,
    dashboard,
    run_all,
    stream_logs,
    stream_pairs,
    compact,
    run_plan,
)


def number_or_none(text: str) -> float | None:
    return None if text == "none" else float(text)


def integer_or_none(text: str) -> int | None:
    return None if text == "none" else int(text)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, with one option for each command parameter after ``spark``."""

    def required(description: str, **kwargs) -> dict:
        return {"required": True, "help": description, **kwargs}

    def optional(description: str, default, **kwargs) -> dict:
        return {
            "default": default,
            "help": f"{description} (default: %(default)s)",
            **kwargs,
        }

    parse_ts = datetime.fromisoformat
    options = {
        "store": required(
            "the store's folder; ingest-logs, train and dashboard take 'database'"
        ),
        "source": required(
            "a folder of <table>.parquet files, or 'database' to use JDBC"
        ),
        "logs": required("the Parquet table that lists the logs and their settings"),
        "log_dir": required("the folder of <log_id>.log files"),
        "files": required(
            "the Parquet table that lists the CSV files and their sensors"
        ),
        "csv_dir": required("the folder of <id>.csv files"),
        "staged_readings": required(
            "the Parquet table of attempted inserts of readings"
        ),
        "staged_records": required(
            "the Parquet table of attempted inserts into the other tables"
        ),
        "pairs": required("the Parquet table of sensor pairs"),
        "metrics_dir": required("the folder of <pair_id>.json files"),
        "inbox": required("the folder in which Parquet files of readings arrive"),
        "output": required("the folder for the results"),
        "name": required(
            "one of: %(choices)s", choices=sorted(all_plans()), metavar="NAME"
        ),
        "data_dir": required("a folder of <table>.parquet files"),
        "save_to": {"help": "save the result as a Parquet table in this folder"},
        "query": required("a Spark SQL query"),
        "max_value": required("the new limit, or 'none'", type=number_or_none),
        "sensor_type": optional(
            "the sensors to change", TEMPERATURE, choices=SENSOR_TYPES
        ),
        "now": optional("the current local time", datetime.now(), type=parse_ts),
        "period": {
            "default": DEFAULT_PERIOD,
            "nargs": 2,
            "type": parse_ts,
            "help": "times to extract",
        },
        "window_minutes": optional(
            "the length of the trailing window", WINDOW_MINUTES, type=int
        ),
        "threshold": optional("the alert temperature", ALERT_THRESHOLD, type=float),
        "noise_seed": optional(
            "a seed, or 'none'", ingest.NOISE_SEED, type=integer_or_none
        ),
        "every": {"help": "keep running, with a batch this often, such as '1 minute'"},
        "forecast": {
            "action": "store_true",
            "help": "also predict live, retraining at need",
        },
        "strict": {
            "action": "store_true",
            "help": "load nothing if any listed log is unusable",
        },
    }
    parser = argparse.ArgumentParser(prog="gaugeline")
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **options[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    max_rows = args.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result = command(build_session(), **args)
    except (
        AnalysisException,
        ConcurrentCommitError,
        FileNotFoundError,
        ValueError,
    ) as error:
        logger.error("%s", error)
        return 2
    if result is not None:
        result.show(max_rows, truncate=False)
    return 0


def _get_database(spark: SparkSession) -> Database:
    if not spark.conf.get(f"{JDBC_CONFIG_PREFIX}.url", None):
        raise ValueError(f"Set {JDBC_CONFIG_PREFIX}.url to the database's address")
    return Database.from_settings(spark)


def _open_source(spark: SparkSession, location: str) -> Store | Database:
    return _get_database(spark) if location == DATABASE else _open(spark, location)


def _open(spark: SparkSession, location: str) -> Store:
    """Open an existing store or raise, so a mistyped location is not treated as an empty store."""
    store = Store(spark, location)
    if not store.snapshot().version:
        raise FileNotFoundError(f"There is no store at {location}")
    return store


def _read(spark: SparkSession, table: schemas.Table, location: str) -> DataFrame:
    """Read an input table and validate its columns, as Spark would read missing ones as nulls."""
    df = spark.read.parquet(location)
    missing = [name for name in table.columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{location} is no {table.name} table: it lacks {', '.join(missing)}"
        )
    return df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in table.types.items())
    )


def _count_by_status(df: DataFrame) -> DataFrame:
    return df.groupBy("status").count().orderBy("status")
