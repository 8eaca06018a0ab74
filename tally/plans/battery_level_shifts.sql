-- The cut of each device's readings into two parts with the smallest squared differences from their means (DuckDB).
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
), centred AS (
    SELECT *, value - avg(value) OVER (PARTITION BY device) AS off, avg(value) OVER (PARTITION BY device) AS mean, count(*) OVER (PARTITION BY device) AS n
    FROM timed WHERE time IS NOT NULL
), sums AS (
    SELECT *, count(*) OVER earlier AS k, sum(off) OVER earlier AS total, sum(off * off) OVER (PARTITION BY device) AS spread
    FROM centred
    WINDOW earlier AS (PARTITION BY device ORDER BY time, file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), cuts AS (
    SELECT device, time AS changed_at, mean + total / k AS mean_before, mean - total / (n - k) AS mean_after,
           total * total * n / (k * (n - k)) / spread AS explained, k
    FROM sums WHERE k > 0 AND device IN (SELECT device FROM timed WHERE time IS NOT NULL GROUP BY 1 HAVING min(value) < max(value))
)
SELECT device, changed_at, mean_before, mean_after, explained
FROM cuts QUALIFY row_number() OVER (PARTITION BY device ORDER BY round(explained, 11) DESC, k) = 1
