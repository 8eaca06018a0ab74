-- Monthly max, mean and min battery level of every device (field 1) over the distinct digit-led lines (DuckDB).
WITH lines AS (
    SELECT DISTINCT file_name, line_no, line
    FROM sensor_lines
    WHERE regexp_matches(line, '^[0-9]')
), fields AS (
    SELECT file_name, line_no, string_split(line, ',') AS parts FROM lines
), readings AS (
    SELECT parts[2] AS device, parts[1] AS date_text,
           CASE
               WHEN regexp_matches(parts[9], '^[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*$') THEN 'NaN'::DOUBLE
               WHEN regexp_matches(parts[9], '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$')
                   THEN trim(parts[9], E' \t\n\x0B\f\r')::DOUBLE
           END AS value
    FROM fields
    WHERE len(parts) >= 9
)
SELECT device, substr(date_text, 6, 2) || '/' || substr(date_text, 1, 4) AS month,
       max(CASE WHEN NOT isnan(value) THEN value END) AS max,
       avg(value) AS avg,
       min(CASE WHEN NOT isnan(value) THEN value END) AS min
FROM readings
WHERE value IS NOT NULL
GROUP BY 1, 2
