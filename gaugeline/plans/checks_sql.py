"""DuckDB reference queries for :mod:`gaugeline.plans.checks`.

The store rules are intentionally duplicated here so that tests catch errors in their definitions.
"""

COERCE_READINGS = r"""
SELECT * EXCLUDE (moment, digits),
       CASE WHEN strftime(moment, '%Y-%m-%d %H:%M:%S') = trim(ts_text, ' ') AND isfinite(moment)
            THEN moment END AS ts,
       CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(digits AS DOUBLE))
            THEN try_cast(digits AS DOUBLE) END AS value
FROM (
    SELECT DISTINCT *, try_strptime(trim(ts_text, ' '), '%Y-%m-%d %H:%M:%S') AS moment,
           replace(trim(value_text, ' '), ',', '.') AS digits
    FROM staged_readings
)
"""

_STAGED = f"""(
    SELECT DISTINCT target_table AS table_name, * FROM staged_records
    UNION ALL BY NAME SELECT 'readings' AS table_name, * FROM ({COERCE_READINGS})
)"""

_KEYS = {
    "plants": "plant_id",
    "assets": "asset_id",
    "sensors": "sensor_id",
    "maintenance_events": "event_id",
    "readings": "reading_id",
}
_REQUIRED = {
    "plants": ["name"],
    "assets": ["plant_id", "name", "asset_type"],
    "sensors": ["asset_id", "sensor_type", "unit"],
    "maintenance_events": ["asset_id", "ts", "event_type"],
    "readings": ["sensor_id", "ts", "value"],
}
_CATEGORIES = [
    ("sensors", "sensor_type", "'TEMPERATURA', 'VIBRACAO', 'UMIDADE'"),
    ("sensors", "unit", "'C', 'MM_S', 'PCT'"),
    ("maintenance_events", "event_type", "'INSPECAO', 'REPARO', 'FALHA'"),
]
_RANGES = [
    ("readings", "value", "value > -200 AND value < 1000"),
    ("maintenance_events", "severity", "severity BETWEEN 1 AND 5"),
]
_PARENTS = {
    "assets": "plants",
    "sensors": "assets",
    "maintenance_events": "assets",
    "readings": "sensors",
}
_MAX_BYTES = {
    "plants": {"name": 80, "location": 120},
    "assets": {"name": 80, "asset_type": 40},
    "sensors": {"sensor_type": 40, "unit": 20},
    "maintenance_events": {"event_type": 40, "description": 400},
}

CHECK_PRIMARY_KEYS = " UNION ALL ".join(f"""
    SELECT table_name, {key} AS key_value, count(*) AS n_staged,
           ({key} IN (SELECT {key} FROM {table}))::BIGINT AS n_stored
    FROM {_STAGED} WHERE table_name = '{table}' AND {key} IS NOT NULL
    GROUP BY table_name, {key} HAVING n_staged > 1 OR {key} IN (SELECT {key} FROM {table})
    """ for table, key in _KEYS.items())

CHECK_REQUIRED_FIELDS = " UNION ALL ".join(f"""
    SELECT table_name, row_id, '{column}' AS column_name
    FROM {_STAGED} WHERE table_name = '{table}' AND coalesce({column}::VARCHAR, '') = ''
    """ for table, columns in _REQUIRED.items() for column in columns)

CHECK_CATEGORIES = " UNION ALL ".join(f"""
    SELECT table_name, row_id, '{column}' AS column_name, {column} AS found_value
    FROM {_STAGED} WHERE table_name = '{table}' AND {column} NOT IN ('', {allowed_values})
    """ for table, column, allowed_values in _CATEGORIES)

CHECK_RANGES = " UNION ALL ".join(f"""
    SELECT table_name, row_id, '{column}' AS column_name, {column} AS found_value
    FROM {_STAGED} WHERE table_name = '{table}' AND NOT ({range_predicate})
    """ for table, column, range_predicate in _RANGES)

CHECK_UNIQUE_SENSORS = f"""
SELECT asset_id, sensor_type, count(DISTINCT row_id) AS n_staged,
       count(DISTINCT sensors.sensor_id) AS n_stored
FROM {_STAGED} LEFT JOIN sensors USING (asset_id, sensor_type)
WHERE table_name = 'sensors' AND asset_id IS NOT NULL AND sensor_type <> ''
GROUP BY asset_id, sensor_type HAVING n_staged + n_stored > 1
"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(f"""
    SELECT table_name, row_id, '{_KEYS[parent]}' AS column_name, {_KEYS[parent]} AS missing_key
    FROM {_STAGED} AS child
    ANTI JOIN {parent} USING ({_KEYS[parent]})
    ANTI JOIN (SELECT * FROM staged_records WHERE target_table = '{parent}') USING ({_KEYS[parent]})
    WHERE table_name = '{table}' AND {_KEYS[parent]} IS NOT NULL
    """ for table, parent in _PARENTS.items())

CHECK_TEXT_LENGTHS = " UNION ALL ".join(
    f"""
    SELECT table_name, row_id, '{column}' AS column_name, strlen({column})::INT AS n_bytes,
           {max_bytes} AS max_bytes
    FROM {_STAGED} WHERE table_name = '{table}' AND strlen({column}) > {max_bytes}
    """
    for table, byte_limits in _MAX_BYTES.items()
    for column, max_bytes in byte_limits.items()
)
