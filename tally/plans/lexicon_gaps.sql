-- Dialogue tokens without a happiness score (DuckDB).
WITH lexicon_winners AS (
    SELECT word, happiness_average
    FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_no DESC) AS pick FROM happiness_lexicon)
    WHERE pick = 1
), lexicon AS (
    SELECT word, CASE WHEN regexp_matches(happiness_average, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN trim(happiness_average, E' \t\n\x0B\f\r')::DOUBLE END AS score FROM lexicon_winners
), lines AS (SELECT DISTINCT line_id, episode_id, character_id, location_id, text, word_count FROM script_lines), tokens AS (
    SELECT line_id, unnest(string_split_regex(coalesce(text, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM lines
), gaps AS (
    SELECT t.word AS token, CASE WHEN count(x.word) > 0 THEN 'no_score' ELSE 'missing' END AS reason, count(*)::BIGINT AS n
    FROM tokens t LEFT JOIN lexicon x ON t.word = x.word
    WHERE t.word <> '' AND x.score IS NULL GROUP BY 1
)
SELECT token, reason, n, score AS plain_score
FROM gaps LEFT JOIN lexicon ON lexicon.word = regexp_replace(regexp_replace(lower(token), '^[[:punct:]]+', ''), '[[:punct:]]+$', '')
