-- All episode features aligned, for episodes present in every feature table (DuckDB).
WITH lexicon_winners AS (
    SELECT word, happiness_average
    FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_no DESC) AS pick FROM happiness_lexicon)
    WHERE pick = 1
), lexicon AS (
    SELECT word, CASE WHEN regexp_matches(happiness_average, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN trim(happiness_average, E' \t\n\x0B\f\r')::DOUBLE END AS score FROM lexicon_winners
),
lines AS (SELECT DISTINCT line_id, episode_id, character_id, location_id, text, word_count FROM script_lines),
tokens AS (
    SELECT line_id, unnest(string_split_regex(coalesce(text, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM lines
), hits AS (
    SELECT t.line_id, sum(x.score) AS happiness
    FROM tokens t JOIN lexicon x ON t.word = x.word
    WHERE t.word <> '' AND x.score IS NOT NULL
    GROUP BY 1
), line_scores AS (
    SELECT l.line_id, l.episode_id, l.character_id, l.location_id, coalesce(h.happiness, 0.0) AS happiness
    FROM lines l LEFT JOIN hits h USING (line_id)
),
loc AS (
    SELECT e.episode_id, e.imdb_rating, count(DISTINCT l.location_id)::BIGINT AS num_locations
    FROM show_episodes e JOIN script_lines l USING (episode_id)
    WHERE l.location_id IS NOT NULL
    GROUP BY 1, 2
),
cast_t AS (
    SELECT g.episode_id, e.imdb_rating, g.count, g.male_characters, g.female_characters
    FROM (SELECT episode_id, count(*)::BIGINT AS count,
           count_if(gender = 'm')::BIGINT AS male_characters,
           count_if(gender = 'f')::BIGINT AS female_characters,
           (count(*) - count_if(gender = 'm') - count_if(gender = 'f'))::BIGINT AS other_characters
    FROM (SELECT p.episode_id, p.character_id, c.gender
    FROM (SELECT DISTINCT episode_id, character_id FROM script_lines
          WHERE episode_id IS NOT NULL AND character_id IS NOT NULL) p
    JOIN show_characters c USING (character_id)
    WHERE p.episode_id IN (SELECT episode_id FROM show_episodes)) a
    GROUP BY 1) g JOIN show_episodes e USING (episode_id)
    WHERE g.male_characters >= 1 AND g.female_characters >= 1
),
dia AS (
    SELECT e.episode_id, e.imdb_rating,
           sum(CASE WHEN regexp_matches(l.word_count, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN trim(l.word_count, E' \t\n\x0B\f\r')::DOUBLE END) AS Total_spoken_words,
           count(*)::BIGINT AS Total_lines
    FROM show_episodes e JOIN (SELECT DISTINCT line_id, episode_id, word_count FROM script_lines) l USING (episode_id)
    GROUP BY 1, 2
),
hap AS (
    SELECT e.episode_id, e.imdb_rating, sum(s.happiness) AS Happiness
    FROM show_episodes e JOIN line_scores s USING (episode_id)
    GROUP BY 1, 2
)
SELECT loc.episode_id, loc.imdb_rating, loc.num_locations, c.count, c.male_characters, c.female_characters,
       d.Total_spoken_words, d.Total_lines, h.Happiness
FROM loc JOIN cast_t c USING (episode_id) JOIN dia d USING (episode_id) JOIN hap h USING (episode_id)
