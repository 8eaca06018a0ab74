-- Distinct digit-led lines that cannot be parsed into a reading, with the reason (DuckDB).
WITH lines AS (
    SELECT DISTINCT file_name, line_no, line FROM sensor_lines WHERE regexp_matches(line, '^[0-9]')
), fields AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS parts FROM lines
)
SELECT file_name, line_no, line,
       CASE WHEN len(parts) < 9 THEN 'short_row' ELSE 'bad_value' END AS reason
FROM fields
WHERE len(parts) < 9
   OR NOT (
       regexp_matches(parts[9], '^[ \t\n\x0B\f\r]*(?i:nan)[ \t\n\x0B\f\r]*$')
       OR regexp_matches(parts[9], '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$')
   )
