-- Unbroken runs of battery readings below 20 of each device (DuckDB).
WITH fields AS (
    SELECT DISTINCT file_name, line_no, string_split(line, ',') AS parts
    FROM sensor_lines
    WHERE regexp_matches(line, '^[0-9]')
), readings AS (
    SELECT file_name, line_no, parts[2] AS device, parts[1] AS date_text,
           CASE
               WHEN regexp_matches(parts[9], '^[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*$') THEN 'NaN'::DOUBLE
               WHEN regexp_matches(parts[9], '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$')
                   THEN trim(parts[9], E' \t\n\x0B\f\r')::DOUBLE
           END AS value
    FROM fields
    WHERE len(parts) >= 9
), timed AS (
    SELECT *, try_cast(replace(replace(date_text, '/', '-'), 'T', ' ') || CASE WHEN length(date_text) = 16 THEN ':00' ELSE '' END AS TIMESTAMP) AS time
    FROM readings
    WHERE value IS NOT NULL AND NOT isnan(value)
      AND regexp_matches(date_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$')
), runs AS (
    SELECT *, count_if(value >= 20) OVER (PARTITION BY device ORDER BY time, file_name, line_no) AS run FROM timed WHERE time IS NOT NULL
)
SELECT device, min(time) AS started_at, max(time) AS ended_at, count(*)::BIGINT AS readings, min(value) AS lowest
FROM runs WHERE value < 20 GROUP BY device, run
