-- Distinct sensor_lines rows whose line starts with an ASCII digit (DuckDB).
SELECT DISTINCT file_name, line_no, line FROM sensor_lines WHERE regexp_matches(line, '^[0-9]')
