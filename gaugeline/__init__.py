"""Industrial sensor telemetry on Spark: ingest, validation, reports, monitoring and forecasts."""

__version__ = "0.1.0"
