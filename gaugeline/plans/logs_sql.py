"""DuckDB SQL equivalents of :mod:`gaugeline.plans.logs`."""

# Match one well-formed, hex-encoded UTF-8 character (RFC 3629). Invalid bytes are dropped.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_CHARACTER = (
    f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89].){_UTF8_CONTINUATION_BYTE}"
    f"|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48.){_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
)
_SPACE = r"[ \t\n\v\f\r]*"
_DECIMAL = r"[0-9]+(\.[0-9]+)?"
_SAMPLE = f"{_SPACE},{_SPACE}".join(
    ["[0-9]+", "[01]", "[01]", _DECIMAL, _DECIMAL, "[01]"]
)

_LINES = f"""
SELECT log_id, line_no, line, bare,
       CASE WHEN bare = '' THEN 'blank'
            WHEN starts_with(bare, 'Terminal on ') THEN 'banner'
            WHEN lower(regexp_replace(bare, '^#*{_SPACE}', ''))
                 = 'contador,fosforo,potassio,ph,umidade,bomba' THEN 'header'
            WHEN regexp_full_match(bare, '{_SAMPLE}') THEN 'sample'
            ELSE 'malformed' END AS kind
FROM (
    SELECT *, regexp_replace(line, '^{_SPACE}|{_SPACE}$', '', 'g') AS bare
    FROM (
        SELECT log_id, line_no, decode(unhex(coalesce(array_to_string(
            regexp_extract_all(hex(line_bytes), '({_UTF8_CHARACTER})|..', 1), ''), ''))) AS line
        FROM (SELECT DISTINCT * FROM serial_lines)
    )
)
"""

_SAMPLES = f"""
SELECT log_id, line_no, row_number() OVER (PARTITION BY log_id ORDER BY line_no) - 1 AS ordinal,
       count(*) OVER (PARTITION BY log_id) AS n,
       string_split(regexp_replace(bare, '{_SPACE}', '', 'g'), ',') AS fields
FROM ({_LINES}) WHERE kind = 'sample'
"""

DROP_LOG_NOISE = f"""
SELECT log_id, line_no, line, kind FROM ({_LINES}) WHERE kind IN ('sample', 'malformed')
"""

PARSE_SERIAL_RECORDS = f"""
SELECT log_id, line_no, ordinal, try_cast(fields[1] AS BIGINT) AS counter,
       fields[2]::INT AS phosphorus, fields[3]::INT AS potassium, fields[4]::DOUBLE AS ph,
       fields[5]::DOUBLE AS humidity, fields[6]::INT AS pump
FROM ({_SAMPLES})
"""

SERIAL_LOG_AUDIT = f"""
SELECT log_id, count(kind) AS n_lines, count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'banner') AS n_banner, count(*) FILTER (kind = 'header') AS n_header,
       count(*) FILTER (kind = 'sample') AS n_samples,
       count(*) FILTER (kind = 'malformed') AS n_malformed,
       CASE WHEN n_lines = 0 THEN 'missing' WHEN n_samples = 0 THEN 'no_samples' ELSE 'ok' END
           AS status
FROM serial_logs LEFT JOIN ({_LINES}) USING (log_id) GROUP BY log_id
"""

DEVICE_COUNTER_BREAKS = f"""
SELECT log_id, line_no, previous_counter, counter,
       CASE sign(counter - previous_counter)
           WHEN 1 THEN 'skip' WHEN 0 THEN 'repeat' ELSE 'restart' END AS kind,
       if(counter > previous_counter, counter - previous_counter - 1, 0) AS n_lost
FROM (
    SELECT *, lag(counter) OVER (PARTITION BY log_id ORDER BY line_no) AS previous_counter
    FROM ({PARSE_SERIAL_RECORDS}) WHERE counter IS NOT NULL
)
WHERE counter - previous_counter <> 1
"""

_EXACT_WIDE_SAMPLES = f"""
SELECT log_id, ordinal, temp_sensor_id, aux_sensor_id,
       date_trunc('second', converted_at)
           + to_seconds((ordinal - if(start_now, 0, n)) * coalesce(interval_sec, 120)) AS ts,
       round(least(greatest(25 + (raw_humidity - 50) * 0.5 + 4 * (ph - 7), 18), 90), 2)
           AS temperature,
       round(raw_humidity, 2) AS humidity
FROM (
    SELECT *, fields[4]::DECIMAL(30, 10) AS ph, fields[5]::DECIMAL(30, 10) AS raw_humidity
    FROM ({_SAMPLES})
) JOIN serial_logs USING (log_id)
"""

WIDE_SAMPLES = f"""
SELECT * REPLACE (temperature::DOUBLE AS temperature, humidity::DOUBLE AS humidity)
FROM ({_EXACT_WIDE_SAMPLES})
"""

CONVERT_LOGS_TO_WIDE_CSV = f"""
SELECT log_id, ordinal, ts::VARCHAR AS ts, temperature::VARCHAR AS temperature,
       humidity::VARCHAR AS humidity
FROM ({_EXACT_WIDE_SAMPLES})
"""

WIDE_TO_READINGS = f"""
WITH wide AS ({WIDE_SAMPLES})
SELECT *,
       CASE WHEN base_value <= -200 OR base_value >= 1000 THEN 'range'
            WHEN sensor_id NOT IN (SELECT sensor_id FROM sensors) THEN 'foreign_key'
            ELSE 'stored' END AS status
FROM (
    SELECT log_id, ordinal, 'temp' AS role, temp_sensor_id AS sensor_id, ts,
           temperature AS base_value
    FROM wide
    UNION ALL SELECT log_id, ordinal, 'aux', aux_sensor_id, ts, humidity FROM wide
)
"""

RESUME_LOG_INGEST = f"""
SELECT log_id, if(count(role) > 0, 'loaded', 'failed') AS status,
       count(*) FILTER (attempt.status = 'stored') AS n_stored,
       count(*) FILTER (attempt.status <> 'stored') AS n_rejected,
       min(ts) FILTER (attempt.status = 'stored') AS first_ts,
       max(ts) FILTER (attempt.status = 'stored') AS last_ts
FROM serial_logs LEFT JOIN ({WIDE_TO_READINGS}) AS attempt USING (log_id) GROUP BY log_id
"""
