-- Stretches longer than twice a device's median interval without any line of it (DuckDB).
WITH fields AS (
    SELECT DISTINCT file_name, line_no, string_split(line, ',') AS parts
    FROM sensor_lines
    WHERE regexp_matches(line, '^[0-9]')
), timed AS (
    SELECT file_name, line_no, parts[2] AS device,
           try_cast(replace(replace(parts[1], '/', '-'), 'T', ' ') || CASE WHEN length(parts[1]) = 16 THEN ':00' ELSE '' END AS TIMESTAMP) AS time,
           CASE WHEN regexp_matches(parts[9], '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$')
                THEN trim(parts[9], E' \t\n\x0B\f\r')::DOUBLE END AS value
    FROM fields
    WHERE len(parts) >= 2
      AND regexp_matches(parts[1], '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$')
), steps AS (
    SELECT device, time, lead(time) OVER (PARTITION BY device ORDER BY time) AS later
    FROM (SELECT DISTINCT device, time FROM timed WHERE time IS NOT NULL)
), usual AS (
    SELECT device, median(epoch(later) - epoch(time)) AS usual_seconds FROM steps WHERE later IS NOT NULL GROUP BY 1
), gaps AS (
    SELECT device, time AS silent_from, later AS silent_until, usual_seconds::DOUBLE AS usual_seconds
    FROM steps JOIN usual USING (device)
    WHERE epoch(coalesce(later, (SELECT max(time) FROM timed))) - epoch(time) > 2 * usual_seconds
)
SELECT g.*, (SELECT arg_max(value, (time, file_name, line_no)) FROM timed t WHERE t.device = g.device AND t.time <= g.silent_from AND value IS NOT NULL) AS last_level
FROM gaps g
