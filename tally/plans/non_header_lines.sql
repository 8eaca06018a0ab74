-- Distinct sensor_lines rows that are not empty and do not start with lower-case d (DuckDB).
SELECT DISTINCT file_name, line_no, line FROM sensor_lines WHERE line <> '' AND NOT starts_with(line, 'd')
