-- Corpus files that hold each episode title as successive words, with a BM25 score (DuckDB).
WITH files AS (
    SELECT substr(path, 8) AS file, line_no, line
    FROM corpus_lines
    WHERE starts_with(path, 'corpus/') AND strpos(substr(path, 8), '/') = 0
      AND NOT regexp_matches(substr(path, 8), '^[_.]') AND substr(path, 8) <> ''
), texts AS (
    SELECT file, ' ' || string_agg(array_to_string(list_filter(list_transform(string_split_regex(lower(line), '[ \t\n\r\f]+'),
        lambda w: regexp_replace(w, '^[[:punct:]¡¿]+|[[:punct:]¡¿]+$', '', 'g')), lambda w: w <> ''), ' ') || ' ', '' ORDER BY line_no) AS words
    FROM files GROUP BY 1
), counted AS (
    SELECT file, list_filter(string_split(words, ' '), lambda w: w <> '') AS words FROM texts
), phrases AS (
    SELECT DISTINCT list_filter(list_transform(string_split_regex(lower(title), '[ \t\n\r\f]+'),
        lambda w: regexp_replace(w, '^[[:punct:]¡¿]+|[[:punct:]¡¿]+$', '', 'g')), lambda w: w <> '') AS phrase
    FROM show_episodes WHERE title IS NOT NULL
), places AS (
    SELECT file, words, unnest(range(1, len(words) + 1)) AS i FROM counted
), hits AS (
    SELECT array_to_string(phrase, ' ') AS phrase, file, count(*) AS occurrences
    FROM places JOIN phrases ON words[i] = phrase[1] AND words[i : i + len(phrase) - 1] = phrase
    GROUP BY 1, 2
), sizes AS (
    SELECT file, len(words) AS l, avg(len(words)) OVER () AS m, count(*) OVER () AS n FROM counted WHERE len(words) > 0
)
SELECT phrase, file, occurrences,
       ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * occurrences / (occurrences + 1.2 * (0.25 + 0.75 * l / m)) AS score
FROM (SELECT *, count(*) OVER (PARTITION BY phrase) AS d FROM hits) JOIN sizes USING (file)
