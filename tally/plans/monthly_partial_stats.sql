-- Per-file, per-month battery summaries: max, min, total and count of accepted readings (DuckDB).
WITH fields AS (
    SELECT DISTINCT file_name, line_no, string_split(line, ',') AS parts
    FROM sensor_lines
    WHERE regexp_matches(line, '^[0-9]')
), readings AS (
    SELECT file_name, parts[1] AS date_text,
           CASE
               WHEN regexp_matches(parts[9], '^[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*$') THEN 'NaN'::DOUBLE
               WHEN regexp_matches(parts[9], '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$')
                   THEN trim(parts[9], E' \t\n\x0B\f\r')::DOUBLE
           END AS value
    FROM fields
    WHERE len(parts) >= 9
)
SELECT file_name,
       substr(date_text, 6, 2) || '/' || substr(date_text, 1, 4) AS month,
       max(CASE WHEN NOT isnan(value) THEN value END) AS max,
       min(CASE WHEN NOT isnan(value) THEN value END) AS min,
       sum(value) AS total,
       count(value)::BIGINT AS n
FROM readings
WHERE value IS NOT NULL
GROUP BY 1, 2
