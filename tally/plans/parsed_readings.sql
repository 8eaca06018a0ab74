-- Accepted readings of the distinct digit-led lines: time text and battery value (DuckDB).
WITH fields AS (
    SELECT DISTINCT file_name, line_no, string_split(line, ',') AS parts
    FROM sensor_lines
    WHERE regexp_matches(line, '^[0-9]')
), readings AS (
    SELECT file_name, line_no, parts[1] AS date_text,
           CASE
               WHEN regexp_matches(parts[9], '^[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*$') THEN 'NaN'::DOUBLE
               WHEN regexp_matches(parts[9], '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$')
                   THEN trim(parts[9], E' \t\n\x0B\f\r')::DOUBLE
           END AS value
    FROM fields
    WHERE len(parts) >= 9
)
SELECT file_name, line_no, date_text, value FROM readings WHERE value IS NOT NULL
