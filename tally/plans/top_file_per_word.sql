-- For every word, the file where it occurs most (smallest name on ties) and its count there (DuckDB).
WITH files AS (
    SELECT substr(path, 8) AS file, line
    FROM corpus_lines
    WHERE starts_with(path, 'corpus/')
      AND strpos(substr(path, 8), '/') = 0
      AND NOT regexp_matches(substr(path, 8), '^[_.]')
      AND substr(path, 8) <> ''
), raw AS (
    SELECT file, unnest(string_split_regex(lower(line), '[ \t\n\r\f]+')) AS token FROM files
), tokens AS (
    SELECT file, regexp_extract(token, '^[[:punct:]¡¿]*([a-z]+)[[:punct:]¡¿]*$', 1) AS word FROM raw
), counts AS (
    SELECT word, file, count(*)::BIGINT AS n FROM tokens WHERE word <> '' GROUP BY 1, 2
)
SELECT word, arg_min(file, (-n, file)) AS file, max(n) AS n FROM counts GROUP BY word
