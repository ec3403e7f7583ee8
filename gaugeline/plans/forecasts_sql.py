"""DuckDB SQL equivalents of :mod:`gaugeline.plans.forecasts`, excluding model predictions."""

from gaugeline.plans.monitoring_sql import PAIR_INPUT_STATUS, PAIR_SERIES

NEXT_VALUE_LABEL = f"""
SELECT *, lead(temp) OVER by_time AS temp_next, lead(minute) OVER by_time AS label_minute
FROM ({PAIR_SERIES}) WINDOW by_time AS (PARTITION BY pair_id ORDER BY minute)
QUALIFY temp_next IS NOT NULL
"""

FORECAST_TRAINING_ROWS = f"""
SELECT pair_id, minute, temp, aux, temp_next, alignment,
       n < 10 OR from_end > round_even(n / 4, 0) AS is_train,
       n < 10 OR from_end <= round_even(n / 4, 0) AS is_test
FROM (
    SELECT *, count(*) OVER (PARTITION BY pair_id) AS n,
           row_number() OVER (PARTITION BY pair_id ORDER BY minute DESC) AS from_end
    FROM ({NEXT_VALUE_LABEL})
)
"""

FORECAST_BASELINE_ERRORS = f"""
WITH example AS ({FORECAST_TRAINING_ROWS})
SELECT pair_id, count(*) AS n_test, n < 10 AS in_sample,
       avg(abs(temp_next - temp)) AS persistence_mae,
       avg(abs(temp_next - mean_label)) AS mean_label_mae
FROM example JOIN (
    SELECT pair_id, count(*) AS n, avg(temp_next) FILTER (is_train) AS mean_label
    FROM example GROUP BY pair_id
) USING (pair_id)
WHERE is_test GROUP BY ALL
"""

AUX_SENSOR_CORRELATION = f"""
SELECT pair_id, count(*) AS n_examples,
       CASE WHEN count(*) >= 10 AND least(max(aux) - min(aux), max(temp) - min(temp)) >= 1e-9
            THEN corr(aux, temp) END AS corr_now,
       CASE WHEN count(*) >= 10
                 AND least(max(aux) - min(aux), max(temp_next) - min(temp_next)) >= 1e-9
            THEN corr(aux, temp_next) END AS corr_next
FROM ({NEXT_VALUE_LABEL}) GROUP BY pair_id
"""

PAIR_TRAINING_STATUS = f"""
SELECT pair_id, aux_sensor_id, coalesce(aux_label, 'VIBRACAO') AS aux_label,
       CASE WHEN input.status IN ('no_readings', 'no_pairs') THEN input.status
            WHEN count(minute) = 0 THEN 'no_examples' WHEN count(minute) < 10 THEN 'in_sample'
            ELSE 'holdout' END AS status,
       count(*) FILTER (is_train) AS n_train, count(*) FILTER (is_test) AS n_test
FROM sensor_pairs JOIN ({PAIR_INPUT_STATUS}) AS input USING (pair_id)
LEFT JOIN ({FORECAST_TRAINING_ROWS}) USING (pair_id)
GROUP BY 1, 2, 3, input.status
"""

TAIL_ACTUALS = f"""
SELECT pair_id, (row_number() OVER (PARTITION BY pair_id ORDER BY minute) - 1)::INT AS sample_no,
       minute, temp_next AS actual
FROM (
    SELECT * FROM ({FORECAST_TRAINING_ROWS}) WHERE is_test
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY minute DESC) <= 150
)
"""

TEST_EXAMPLES = f"""
SELECT pair_id, minute, temp, aux, temp_next AS actual FROM ({FORECAST_TRAINING_ROWS}) WHERE is_test
"""

NEWEST_PAIRED_MINUTES = f"""
SELECT pair_id, minute, temp, aux FROM ({PAIR_SERIES})
QUALIFY minute = max(minute) OVER (PARTITION BY pair_id)
"""

TEST_WINDOW_FEATURES = f"""
SELECT pair_id, minute, avg(temp) OVER recent AS temp_mean, min(temp) OVER recent AS temp_min,
       max(temp) OVER recent AS temp_max, avg(aux) OVER recent AS aux_mean, temp_next AS actual
FROM ({FORECAST_TRAINING_ROWS})
WINDOW recent AS (PARTITION BY pair_id ORDER BY minute ROWS 4 PRECEDING) QUALIFY is_test
"""

BACKTEST_BASELINES = f"""
WITH example AS ({NEXT_VALUE_LABEL}), fold AS (
    SELECT day, count(temp_next) AS n_train, avg(temp_next) AS mean_label
    FROM (SELECT DISTINCT minute::DATE AS day FROM example ORDER BY day DESC LIMIT 3)
    LEFT JOIN example ON label_minute < day GROUP BY day
)
SELECT day, n_train, count(*) AS n_test, avg(abs(temp_next - temp)) AS persistence_mae,
       avg(abs(temp_next - mean_label)) AS mean_label_mae
FROM fold JOIN example ON minute::DATE = day GROUP BY ALL
"""

FAILURE_LABELS = """
SELECT asset_id, day, EXISTS (
           SELECT * FROM maintenance_events AS e
           WHERE e.asset_id = d.asset_id AND event_type = 'FALHA' AND e.ts::DATE = day + 1
       ) AS failed_next_day
FROM (SELECT DISTINCT asset_id, ts::DATE AS day FROM readings JOIN sensors USING (sensor_id)) AS d
WHERE day BETWEEN '2025-07-01' AND '2025-07-04'
"""
