"""DuckDB SQL equivalents of :mod:`gaugeline.plans.monitoring`."""

MINUTE_MEANS = """
SELECT sensor_id, date_trunc('minute', ts) AS minute, count(*) AS n_readings,
       avg(value) AS mean_value
FROM readings GROUP BY ALL
"""

TEMP_SERIES = f"""
SELECT pair_id, minute, mean_value AS temp
FROM sensor_pairs JOIN ({MINUTE_MEANS}) ON sensor_id = temp_sensor_id
"""

_AUX_SERIES = f"""
SELECT pair_id, minute, mean_value AS aux
FROM sensor_pairs JOIN ({MINUTE_MEANS}) ON sensor_id = aux_sensor_id
"""

DOWNSAMPLE_CHART_SERIES = f"""
SELECT sensor_id, date_trunc('hour', minute) AS hour_start, count(*) AS n_minutes,
       arg_min(mean_value, minute) AS first_mean, arg_max(mean_value, minute) AS last_mean,
       min(mean_value) AS min_mean, max(mean_value) AS max_mean
FROM ({MINUTE_MEANS}) GROUP BY ALL
"""

ALIGN_EXACT = f"""
SELECT pair_id, minute, temp, aux
FROM ({TEMP_SERIES}) FULL JOIN ({_AUX_SERIES}) USING (pair_id, minute)
"""

ALIGN_NEAREST = f"""
SELECT t.pair_id, t.minute, temp, a.minute AS aux_minute, aux
FROM (SELECT *, unnest([-2, -1, 0, 1, 2]) AS shift FROM ({TEMP_SERIES})) AS t
LEFT JOIN ({_AUX_SERIES}) AS a ON a.pair_id = t.pair_id AND a.minute = t.minute + to_minutes(shift)
QUALIFY row_number() OVER (
    PARTITION BY t.pair_id, t.minute ORDER BY aux IS NULL, abs(shift), shift
) = 1
"""

PAIR_SERIES = f"""
WITH shared AS (SELECT * FROM ({ALIGN_EXACT}) WHERE temp IS NOT NULL AND aux IS NOT NULL)
SELECT *, 'exact' AS alignment FROM shared
UNION ALL
SELECT pair_id, minute, temp, aux, 'nearest' FROM ({ALIGN_NEAREST})
WHERE aux IS NOT NULL AND pair_id NOT IN (SELECT pair_id FROM shared)
"""

PAIR_INPUT_STATUS = f"""
SELECT *, CASE WHEN n_temp_minutes = 0 OR n_aux_minutes = 0 THEN 'no_readings'
               WHEN n_exact > 0 THEN 'exact' WHEN n_near > 0 THEN 'nearest'
               ELSE 'no_pairs' END AS status
FROM (
    SELECT pair_id, count(e.temp) AS n_temp_minutes, count(e.aux) AS n_aux_minutes,
           count(e.temp + e.aux) AS n_exact, count(n.aux) AS n_near,
           temp_sensor_id = aux_sensor_id AS same_sensor
    FROM sensor_pairs LEFT JOIN ({ALIGN_EXACT}) AS e USING (pair_id)
    LEFT JOIN ({ALIGN_NEAREST}) AS n USING (pair_id, minute) GROUP BY ALL
)
"""

SELECT_SENSORS = """
SELECT * FROM readings
WHERE sensor_id IN (SELECT unnest([temp_sensor_id, aux_sensor_id]) FROM sensor_pairs)
"""

TRAILING_WINDOW = f"{SELECT_SENSORS} AND ts >= '2025-07-06 15:00:00'"

_WINDOW = f"(SELECT * FROM ({ALIGN_EXACT}) WHERE minute >= '2025-07-06 15:00:00')"

MONITOR_SERIES = f"""
SELECT pair_id, minute, temp, aux, coalesce(aux_label, 'VIBRACAO') AS aux_label
FROM {_WINDOW} JOIN sensor_pairs USING (pair_id) ORDER BY pair_id, minute
"""

ORDERED_SERIES = f"""
WITH point AS ({MONITOR_SERIES})
SELECT pair_id, 'temp' AS role, 'TEMPERATURA' AS label, minute, temp AS value FROM point
UNION ALL SELECT pair_id, 'aux', aux_label, minute, aux FROM point
ORDER BY pair_id, role, minute
"""

WINDOW_KPIS = f"""
SELECT pair_id, coalesce(aux_label, 'VIBRACAO') AS aux_label,
       if(count(minute) = 0, 'no_data', 'ok') AS status, count(minute) AS n_minutes,
       avg(temp) AS mean_temp, min(temp) AS min_temp, max(temp) AS max_temp, avg(aux) AS mean_aux,
       28::DOUBLE AS threshold, count(*) FILTER (temp > 28 + 1e-9) AS n_alerts
FROM sensor_pairs LEFT JOIN {_WINDOW} USING (pair_id) GROUP BY 1, 2
"""

REFRESH_DASHBOARD = WINDOW_KPIS

ALERT_FEED = f"""
SELECT pair_id, minute, temp FROM {_WINDOW} WHERE temp > 28 + 1e-9 ORDER BY pair_id, minute
"""

TEMPERATURE_HISTOGRAM = f"""
SELECT pair_id, bin, low + (bin - 1) * width AS lower_edge, low + bin * width AS upper_edge,
       count(*) AS n_minutes
FROM (
    SELECT *, [k FOR k IN range(1, 20) IF width > 0 AND temp >= low + k * width - 1e-9] AS passed,
           1 + len(passed)::INT AS bin
    FROM {_WINDOW} JOIN (
        SELECT pair_id, min(temp) AS low,
               if(max(temp) - min(temp) < 1e-9, 0, (max(temp) - min(temp)) / 20) AS width
        FROM {_WINDOW} GROUP BY pair_id
    ) USING (pair_id)
    WHERE temp IS NOT NULL
) GROUP BY ALL
"""

ALERT_THRESHOLD_SWEEP = f"""
SELECT pair_id, threshold, count(*) FILTER (temp > threshold + 1e-9) AS n_alerts
FROM (SELECT *, unnest(range(36, 181)) / 2 AS threshold FROM {_WINDOW} WHERE temp IS NOT NULL)
GROUP BY ALL
"""
