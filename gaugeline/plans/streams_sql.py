"""DuckDB SQL equivalents of :mod:`gaugeline.plans.streams`, computed as a single batch."""

from gaugeline.plans.loads_sql import VALIDATED_STAGED_READINGS
from gaugeline.plans.logs_sql import WIDE_TO_READINGS
from gaugeline.plans.monitoring_sql import ALIGN_EXACT, MINUTE_MEANS, TEMP_SERIES

STREAM_INGEST_SERIAL_LOGS = f"""
SELECT log_id, ordinal, role, sensor_id, ts, base_value AS value
FROM ({WIDE_TO_READINGS}) WHERE status = 'stored'
"""

STREAM_VALIDATE_READINGS = f"""
SELECT row_id, sensor_id, ts, value, status FROM ({VALIDATED_STAGED_READINGS})
"""

STREAM_MINUTE_MEANS = MINUTE_MEANS

STREAM_ANOMALIES = """
SELECT reading_id, sensor_id, sensor_type, ts, value, if(value < min_value, 'low', 'high') AS breach
FROM readings JOIN sensors USING (sensor_id) WHERE value < min_value OR value > max_value
"""

STREAM_SENSOR_STATE = """
SELECT sensor_id, reading_id, ts, value, count(*) OVER (PARTITION BY sensor_id) AS n_readings
FROM readings
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC) = 1
"""

STREAM_TEMPERATURE_ALERTS = f"SELECT * FROM ({TEMP_SERIES}) WHERE temp > 28 + 1e-9"

STREAM_PAIR_MINUTES = (
    f"SELECT * FROM ({ALIGN_EXACT}) WHERE temp IS NOT NULL AND aux IS NOT NULL"
)

LIVE_PAIRED_MINUTES = f"{STREAM_PAIR_MINUTES} AND minute >= '2025-07-03'"

STREAM_SLIDING_KPIS = f"""
SELECT pair_id, date_trunc('hour', minute) - to_hours(hours_in) AS window_start,
       count(*) AS n_minutes, avg(temp) AS mean_temp, avg(aux) AS mean_aux,
       count(*) FILTER (temp > 28 + 1e-9) AS n_alerts
FROM (SELECT *, unnest([0, 1, 2]) AS hours_in FROM ({ALIGN_EXACT})) GROUP BY ALL
"""
