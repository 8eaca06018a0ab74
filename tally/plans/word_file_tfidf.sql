-- Term frequency times inverse document frequency of every (word, file) pair of the top-level corpus files (DuckDB).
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
), spread AS (
    SELECT word, count(*)::BIGINT AS num_files FROM counts GROUP BY 1
), total AS (
    SELECT count(DISTINCT file) AS files FROM counts
)
SELECT c.word, c.file, c.n, s.num_files, c.n * ln(t.files::DOUBLE / s.num_files) AS tf_idf
FROM counts c JOIN spread s USING (word), total t
