-- Mean word happiness in ten successive parts of each episode (DuckDB).
WITH lexicon_winners AS (
    SELECT word, happiness_average
    FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_no DESC) AS pick FROM happiness_lexicon)
    WHERE pick = 1
), lexicon AS (
    SELECT word, CASE WHEN regexp_matches(happiness_average, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN trim(happiness_average, E' \t\n\x0B\f\r')::DOUBLE END AS score FROM lexicon_winners
), lines AS (SELECT DISTINCT line_id, episode_id, character_id, location_id, text, word_count FROM script_lines), tokens AS (
    SELECT line_id, unnest(string_split_regex(coalesce(text, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM lines
), places AS (
    SELECT line_id, episode_id,
           (10 * (row_number() OVER (PARTITION BY episode_id ORDER BY line_number, line_id) - 1)) // count(*) OVER (PARTITION BY episode_id) + 1 AS part
    FROM (SELECT DISTINCT line_id, episode_id, line_number FROM script_lines) JOIN show_episodes USING (episode_id)
)
SELECT episode_id, part::BIGINT AS part, avg(score) AS mean_happiness, count(score)::BIGINT AS scored_words
FROM places LEFT JOIN tokens USING (line_id) LEFT JOIN lexicon ON tokens.word = lexicon.word AND tokens.word <> ''
GROUP BY 1, 2
