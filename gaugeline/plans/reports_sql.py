"""DuckDB SQL equivalents of :mod:`gaugeline.plans.reports`."""

_KNOWN_READINGS = "readings JOIN sensors USING (sensor_id) JOIN assets USING (asset_id)"
_NEWEST_FIRST = "ORDER BY ts DESC, reading_id DESC"

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ("plants", "assets", "sensors", "readings", "maintenance_events")
)

LATEST_READINGS = f"""
SELECT reading_id, name AS asset_name, sensor_type, ts, value
FROM {_KNOWN_READINGS} {_NEWEST_FIRST} LIMIT 10
"""

READING_TIME_SPAN = "SELECT min(ts) AS first_ts, max(ts) AS last_ts FROM readings"

READINGS_NEAR_END = f"""
SELECT * FROM readings WHERE ts >= (SELECT max(ts) - INTERVAL 24 HOUR FROM readings)
{_NEWEST_FIRST} LIMIT 50
"""

ASSET_HOURLY_MEANS = f"""
SELECT asset_id, ts::DATE AS day, hour(ts)::INT AS hour, avg(value) AS mean_value
FROM {_KNOWN_READINGS} GROUP BY ALL ORDER BY 2, 3, 1
"""

ASSET_SUMMARY_VIEW = f"""
SELECT asset_id, date_trunc('second', ts) AS second_ts, hour(ts)::INT AS hour,
       avg(value) AS mean_value
FROM {_KNOWN_READINGS} GROUP BY ALL
"""

ASSET_SUMMARY_HEAD = f"""
SELECT * FROM ({ASSET_SUMMARY_VIEW})
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY second_ts) <= 24
ORDER BY asset_id, second_ts
"""

TOP_VIBRATION_ASSETS = f"""
SELECT asset_id, name AS asset_name, avg(value) AS mean_vibration
FROM {_KNOWN_READINGS}
WHERE sensor_type = 'VIBRACAO' AND ts::DATE = (SELECT max(ts)::DATE FROM readings)
GROUP BY asset_id, name ORDER BY round(avg(value), 9) DESC, asset_id LIMIT 3
"""

SENSOR_CATALOG = """
SELECT asset_id, name AS asset_name,
       string_agg(sensor_type, ', ' ORDER BY sensor_type) AS sensor_types
FROM sensors JOIN assets USING (asset_id) GROUP BY ALL ORDER BY asset_id
"""

LATEST_PER_SENSOR = f"""
SELECT sensor_id, (row_number() OVER (PARTITION BY sensor_id {_NEWEST_FIRST}))::INT AS recency,
       reading_id, ts, value
FROM readings QUALIFY recency <= 5 ORDER BY sensor_id, recency
"""

MOVING_AVERAGE = """
SELECT *, avg(value) OVER last_five AS moving_mean
FROM readings
WINDOW last_five AS (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS 4 PRECEDING)
ORDER BY sensor_id, ts, reading_id
"""

COUNTS_BY_SENSOR_TYPE = """
SELECT sensor_type, count(*) AS n_readings
FROM readings JOIN sensors USING (sensor_id) GROUP BY ALL ORDER BY n_readings DESC, sensor_type
"""

READINGS_BETWEEN = f"""
SELECT reading_id, name AS asset_name, sensor_type, ts, value
FROM {_KNOWN_READINGS} WHERE ts BETWEEN '2025-07-02 08:00:00' AND '2025-07-02 12:00:00'
ORDER BY ts, reading_id
"""

READINGS_LAST_24H = (
    "SELECT sensor_id, ts, value FROM readings WHERE ts >= '2025-07-05 18:00:00'"
)

LATEST_IN_24H = f"{READINGS_LAST_24H} {_NEWEST_FIRST} LIMIT 50"

READINGS_ON_LAST_DAY = """
SELECT * FROM readings WHERE ts::DATE = (SELECT max(ts)::DATE FROM readings)
"""

READINGS_OF_TYPE = """
SELECT readings.*, asset_id
FROM readings JOIN sensors USING (sensor_id) WHERE sensor_type = 'VIBRACAO'
"""

ENRICH_READINGS = f"""
SELECT readings.*, sensor_type, unit, asset_id, name AS asset_name, plant_id FROM {_KNOWN_READINGS}
"""

ANOMALIES = """
SELECT reading_id, sensor_id, sensor_type, ts, value
FROM readings JOIN sensors USING (sensor_id) WHERE value < min_value OR value > max_value
"""

LATEST_ANOMALIES = f"""
SELECT reading_id, sensor_id, sensor_type, ts, value
FROM readings JOIN sensors USING (sensor_id)
WHERE value < min_value OR value > if(sensor_type = 'TEMPERATURA', 72, max_value)
{_NEWEST_FIRST} LIMIT 20
"""

PLANT_ANOMALY_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{scope}' AS scope, {scope_id} AS scope_id, sensor_type, count(*) AS n_readings,
           avg(value) AS mean_value,
           count(*) FILTER (value < min_value OR value > max_value) AS n_anomalies
    FROM {_KNOWN_READINGS} JOIN plants USING (plant_id) GROUP BY ALL
    """
    for scope, scope_id in (
        ("asset", "asset_id"),
        ("plant", "plant_id"),
        ("fleet", "0"),
    )
)

_REPORT = {
    "table_counts": TABLE_COUNTS,
    "latest_readings": LATEST_READINGS,
    "reading_time_span": READING_TIME_SPAN,
    "readings_near_end": READINGS_NEAR_END,
    "asset_hourly_means": ASSET_HOURLY_MEANS,
    "asset_summary_head": ASSET_SUMMARY_HEAD,
    "top_vibration_assets": TOP_VIBRATION_ASSETS,
    "sensor_catalog": SENSOR_CATALOG,
    "latest_per_sensor": LATEST_PER_SENSOR,
    "moving_average": MOVING_AVERAGE,
    "latest_anomalies": LATEST_ANOMALIES,
    "counts_by_sensor_type": COUNTS_BY_SENSOR_TYPE,
    "readings_between": READINGS_BETWEEN,
    "latest_in_24h": LATEST_IN_24H,
}

RUN_SQL_REPORT = " UNION ALL ".join(
    f"SELECT {query_no} AS query_no, '{name}' AS query_name, count(*) AS row_count FROM ({sql})"
    for query_no, (name, sql) in enumerate(_REPORT.items())
)
