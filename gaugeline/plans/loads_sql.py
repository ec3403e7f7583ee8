"""DuckDB SQL equivalents of :mod:`gaugeline.plans.loads`."""

from gaugeline.plans.checks_sql import COERCE_READINGS
from gaugeline.plans.monitoring_sql import SELECT_SENSORS
from gaugeline.plans.reports_sql import (
    ANOMALIES,
    ASSET_SUMMARY_VIEW,
    READINGS_LAST_24H,
    TABLE_COUNTS,
)

_STATUS = """
CASE WHEN sensor_id IS NULL OR ts IS NULL OR value IS NULL THEN 'required'
     WHEN value <= -200 OR value >= 1000 THEN 'range'
     WHEN sensor_id NOT IN (SELECT sensor_id FROM sensors) THEN 'foreign_key'
     ELSE 'stored' END
"""

VALIDATED_STAGED_READINGS = f"SELECT *, {_STATUS} AS status FROM ({COERCE_READINGS})"

_VALID = f"(SELECT * FROM ({VALIDATED_STAGED_READINGS}) WHERE status = 'stored')"

# Expected result of appending the staged readings. Omits generated keys, as they are arbitrary.
STAGED_READING_VERDICTS = f"""
SELECT row_id, reading_id AS supplied_id, sensor_id, ts, value,
       CASE WHEN status = 'stored' AND reading_id IS NOT NULL
                 AND (reading_id IN (SELECT reading_id FROM readings)
                      OR row_id > min(row_id) OVER (PARTITION BY reading_id, status))
            THEN 'primary_key' ELSE status END AS status
FROM ({VALIDATED_STAGED_READINGS})
"""

CREATE_SENSOR_STORE = f"""
SELECT table_name AS object_name, 'table' AS object_kind, row_count FROM ({TABLE_COUNTS})
UNION ALL SELECT 'readings_last_24h', 'view', count(*) FROM ({READINGS_LAST_24H})
UNION ALL SELECT 'asset_summary_view', 'view', count(*) FROM ({ASSET_SUMMARY_VIEW})
UNION ALL SELECT 'anomalies', 'view', count(*) FROM ({ANOMALIES})
"""

SET_TEMPERATURE_LIMIT = """
SELECT * REPLACE (if(sensor_type = 'TEMPERATURA', 72, max_value) AS max_value) FROM sensors
"""

DEDUPLICATE_READINGS = """
SELECT min(reading_id) AS reading_id, sensor_id, ts, value, count(*) AS n_copies
FROM readings GROUP BY sensor_id, ts, value
"""

UPSERT_READINGS = f"""
SELECT sensor_id, ts, coalesce(new_value, old_value) AS value,
       CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value <> old_value THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (SELECT sensor_id, ts, arg_max(value, reading_id) AS old_value FROM readings GROUP BY ALL)
FULL JOIN (SELECT sensor_id, ts, arg_max(value, row_id) AS new_value FROM {_VALID} GROUP BY ALL)
USING (sensor_id, ts)
"""

REFRESH_HOURLY_SUMMARY = f"""
SELECT asset_id, ts::DATE AS day, hour(ts)::INT AS hour, count(*) AS n_readings,
       avg(value) AS mean_value, count(row_id) AS n_added
FROM (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM {_VALID})
JOIN sensors USING (sensor_id) JOIN assets USING (asset_id) GROUP BY ALL
"""

DATABASE_ROUND_TRIP = SELECT_SENSORS
