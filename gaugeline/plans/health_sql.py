"""DuckDB SQL equivalents of :mod:`gaugeline.plans.health`."""

from gaugeline.plans.monitoring_sql import MINUTE_MEANS, TEMP_SERIES

ALERT_EPISODES = f"""
SELECT pair_id, min(minute) AS first_minute, max(minute) AS last_minute, count(*) AS n_alerts,
       max(temp) AS peak_temp
FROM (
    SELECT *, count(*) FILTER (temp <= 28 + 1e-9 OR pause > INTERVAL 10 MINUTE)
                  OVER (PARTITION BY pair_id ORDER BY minute) AS interruptions
    FROM (
        SELECT *, minute - lag(minute) OVER (PARTITION BY pair_id ORDER BY minute) AS pause
        FROM ({TEMP_SERIES})
    )
)
WHERE temp > 28 + 1e-9 GROUP BY pair_id, interruptions
"""

ADAPTIVE_ALERTS = f"""
SELECT sensor_id, minute, mean_value, count(*) OVER baseline AS n_baseline,
       avg(mean_value) OVER baseline AS baseline_mean,
       if(mean_value > baseline_mean, 'high', 'low') AS direction
FROM ({MINUTE_MEANS})
WINDOW baseline AS (
    PARTITION BY sensor_id ORDER BY minute
    RANGE BETWEEN INTERVAL 180 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
QUALIFY n_baseline >= 10
    AND abs(mean_value - baseline_mean) > 3 * stddev_samp(mean_value) OVER baseline + 1e-6
"""

REPORTING_GAPS = """
SELECT sensor_id, ts AS gap_start, coalesce(next_ts, '2025-07-06 18:00:00') AS gap_end,
       (epoch_us(gap_end) - epoch_us(ts)) / 1e6 AS gap_seconds, next_ts IS NULL AS ongoing
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS next_ts
    FROM (SELECT DISTINCT sensor_id, ts FROM readings WHERE ts <= '2025-07-06 18:00:00')
)
WHERE gap_seconds > 600
"""

ASSET_MAINTENANCE_SUMMARY = """
WITH event AS (
    SELECT asset_id, ts, event_type, max(severity) AS severity FROM maintenance_events GROUP BY ALL
), timed AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY asset_id, event_type ORDER BY ts))
                  AS since_last,
           (SELECT epoch_us(min(r.ts)) FROM event AS r
            WHERE r.asset_id = e.asset_id AND r.event_type = 'REPARO' AND r.ts >= e.ts)
               - epoch_us(ts) AS to_repair
    FROM event AS e
)
SELECT asset_id, count(*) FILTER (event_type = 'INSPECAO') AS n_inspections,
       count(*) FILTER (event_type = 'REPARO') AS n_repairs,
       count(*) FILTER (event_type = 'FALHA') AS n_failures,
       avg(severity) FILTER (event_type = 'FALHA') AS mean_failure_severity,
       avg(since_last) FILTER (event_type = 'FALHA') / 3.6e9 AS mean_hours_between_failures,
       avg(to_repair) FILTER (event_type = 'FALHA') / 3.6e9 AS mean_hours_to_repair
FROM assets LEFT JOIN timed USING (asset_id) GROUP BY asset_id
"""

PRE_FAILURE_CONDITIONS = """
SELECT event_id, s.sensor_id, asset_id, sensor_type, count(value) AS n_readings,
       avg(value) AS mean_value, max(value) AS peak_value,
       count(*) FILTER (value < min_value OR value > max_value) AS n_anomalies
FROM maintenance_events AS e JOIN sensors AS s USING (asset_id)
LEFT JOIN readings AS r
    ON r.sensor_id = s.sensor_id AND r.ts >= e.ts - INTERVAL 24 HOUR AND r.ts < e.ts
WHERE event_type = 'FALHA' GROUP BY ALL
"""

ALERTS_BEFORE_FAILURES = f"""
WITH alert AS (
    SELECT asset_id, minute + INTERVAL 1 MINUTE AS ended
    FROM ({MINUTE_MEANS}) JOIN sensors USING (sensor_id)
    WHERE sensor_type = 'TEMPERATURA' AND mean_value > 28 + 1e-9
), failure AS (
    SELECT DISTINCT asset_id, ts FROM maintenance_events WHERE event_type = 'FALHA'
)
SELECT asset_id, count(DISTINCT ended) AS n_alerts,
       count(DISTINCT ended) FILTER (warns) AS n_useful_alerts, count(DISTINCT ts) AS n_failures,
       count(DISTINCT ts) FILTER (warns) AS n_warned_failures
FROM (
    SELECT *, ts BETWEEN ended AND ended + INTERVAL 24 HOUR AS warns
    FROM assets LEFT JOIN alert USING (asset_id) LEFT JOIN failure USING (asset_id)
) GROUP BY asset_id
"""

APPROX_REPORTING_COVERAGE = """
SELECT plant_id, ts::DATE AS day, count(*) AS n_readings,
       count(DISTINCT sensor_id) AS active_sensors,
       count(DISTINCT (sensor_id, date_trunc('minute', ts))) AS sensor_minutes
FROM readings JOIN sensors USING (sensor_id) JOIN assets USING (asset_id) GROUP BY ALL
"""

_CLIPPING_PASSES = ", ".join(f"""
    kept_{pass_no} AS MATERIALIZED (
        SELECT * FROM kept_{pass_no - 1} WINDOW sensor AS (PARTITION BY sensor_id)
        QUALIFY abs(value - avg(value) OVER sensor) <= 3 * stddev_pop(value) OVER sensor + 1e-6
    )""" for pass_no in range(1, 11))
_STATS_PER_PASS = " UNION ".join(
    f"SELECT sensor_id, count(*) AS n, min(value) AS low, max(value) AS high "
    f"FROM kept_{pass_no} GROUP BY ALL"
    for pass_no in range(11)
)

SUGGEST_SENSOR_LIMITS = f"""
WITH kept_0 AS (SELECT sensor_id, value FROM readings), {_CLIPPING_PASSES}
SELECT sensor_id, max(n) AS n_readings, min(n) AS n_kept, count(DISTINCT n)::INT - 1 AS n_rounds,
       max(low) AS suggested_min, min(high) AS suggested_max
FROM ({_STATS_PER_PASS}) GROUP BY sensor_id
"""

STUCK_SENSOR_PERIODS = """
SELECT sensor_id, min(ts) AS first_ts, max(ts) AS last_ts, value, count(*) AS n_readings,
       max(place) = any_value(n) AS ongoing
FROM (SELECT *, count(*) OVER (PARTITION BY sensor_id) AS n,
             row_number() OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS place,
             row_number() OVER (PARTITION BY sensor_id, value ORDER BY ts, reading_id) AS of_value
      FROM readings)
GROUP BY sensor_id, value, place - of_value HAVING count(DISTINCT ts) >= 10
"""
