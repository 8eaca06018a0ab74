-- Pearson correlation of every pair of rating and episode features over the aligned table (DuckDB).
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
),
f AS (
SELECT loc.episode_id, loc.imdb_rating, loc.num_locations, c.count, c.male_characters, c.female_characters,
       d.Total_spoken_words, d.Total_lines, h.Happiness
FROM loc JOIN cast_t c USING (episode_id) JOIN dia d USING (episode_id) JOIN hap h USING (episode_id)
)
SELECT 'imdb_rating' AS feature_a, 'num_locations' AS feature_b, CASE WHEN regr_sxx(imdb_rating, num_locations) * regr_syy(imdb_rating, num_locations) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, num_locations) / sqrt(regr_sxx(imdb_rating, num_locations) * regr_syy(imdb_rating, num_locations)))) END AS pearson_r, regr_count(imdb_rating, num_locations)::BIGINT AS n FROM f
UNION ALL
SELECT 'imdb_rating' AS feature_a, 'count' AS feature_b, CASE WHEN regr_sxx(imdb_rating, count) * regr_syy(imdb_rating, count) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, count) / sqrt(regr_sxx(imdb_rating, count) * regr_syy(imdb_rating, count)))) END AS pearson_r, regr_count(imdb_rating, count)::BIGINT AS n FROM f
UNION ALL
SELECT 'imdb_rating' AS feature_a, 'male_characters' AS feature_b, CASE WHEN regr_sxx(imdb_rating, male_characters) * regr_syy(imdb_rating, male_characters) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, male_characters) / sqrt(regr_sxx(imdb_rating, male_characters) * regr_syy(imdb_rating, male_characters)))) END AS pearson_r, regr_count(imdb_rating, male_characters)::BIGINT AS n FROM f
UNION ALL
SELECT 'imdb_rating' AS feature_a, 'female_characters' AS feature_b, CASE WHEN regr_sxx(imdb_rating, female_characters) * regr_syy(imdb_rating, female_characters) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, female_characters) / sqrt(regr_sxx(imdb_rating, female_characters) * regr_syy(imdb_rating, female_characters)))) END AS pearson_r, regr_count(imdb_rating, female_characters)::BIGINT AS n FROM f
UNION ALL
SELECT 'imdb_rating' AS feature_a, 'Total_spoken_words' AS feature_b, CASE WHEN regr_sxx(imdb_rating, Total_spoken_words) * regr_syy(imdb_rating, Total_spoken_words) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, Total_spoken_words) / sqrt(regr_sxx(imdb_rating, Total_spoken_words) * regr_syy(imdb_rating, Total_spoken_words)))) END AS pearson_r, regr_count(imdb_rating, Total_spoken_words)::BIGINT AS n FROM f
UNION ALL
SELECT 'imdb_rating' AS feature_a, 'Total_lines' AS feature_b, CASE WHEN regr_sxx(imdb_rating, Total_lines) * regr_syy(imdb_rating, Total_lines) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, Total_lines) / sqrt(regr_sxx(imdb_rating, Total_lines) * regr_syy(imdb_rating, Total_lines)))) END AS pearson_r, regr_count(imdb_rating, Total_lines)::BIGINT AS n FROM f
UNION ALL
SELECT 'imdb_rating' AS feature_a, 'Happiness' AS feature_b, CASE WHEN regr_sxx(imdb_rating, Happiness) * regr_syy(imdb_rating, Happiness) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, Happiness) / sqrt(regr_sxx(imdb_rating, Happiness) * regr_syy(imdb_rating, Happiness)))) END AS pearson_r, regr_count(imdb_rating, Happiness)::BIGINT AS n FROM f
UNION ALL
SELECT 'num_locations' AS feature_a, 'count' AS feature_b, CASE WHEN regr_sxx(num_locations, count) * regr_syy(num_locations, count) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(num_locations, count) / sqrt(regr_sxx(num_locations, count) * regr_syy(num_locations, count)))) END AS pearson_r, regr_count(num_locations, count)::BIGINT AS n FROM f
UNION ALL
SELECT 'num_locations' AS feature_a, 'male_characters' AS feature_b, CASE WHEN regr_sxx(num_locations, male_characters) * regr_syy(num_locations, male_characters) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(num_locations, male_characters) / sqrt(regr_sxx(num_locations, male_characters) * regr_syy(num_locations, male_characters)))) END AS pearson_r, regr_count(num_locations, male_characters)::BIGINT AS n FROM f
UNION ALL
SELECT 'num_locations' AS feature_a, 'female_characters' AS feature_b, CASE WHEN regr_sxx(num_locations, female_characters) * regr_syy(num_locations, female_characters) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(num_locations, female_characters) / sqrt(regr_sxx(num_locations, female_characters) * regr_syy(num_locations, female_characters)))) END AS pearson_r, regr_count(num_locations, female_characters)::BIGINT AS n FROM f
UNION ALL
SELECT 'num_locations' AS feature_a, 'Total_spoken_words' AS feature_b, CASE WHEN regr_sxx(num_locations, Total_spoken_words) * regr_syy(num_locations, Total_spoken_words) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(num_locations, Total_spoken_words) / sqrt(regr_sxx(num_locations, Total_spoken_words) * regr_syy(num_locations, Total_spoken_words)))) END AS pearson_r, regr_count(num_locations, Total_spoken_words)::BIGINT AS n FROM f
UNION ALL
SELECT 'num_locations' AS feature_a, 'Total_lines' AS feature_b, CASE WHEN regr_sxx(num_locations, Total_lines) * regr_syy(num_locations, Total_lines) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(num_locations, Total_lines) / sqrt(regr_sxx(num_locations, Total_lines) * regr_syy(num_locations, Total_lines)))) END AS pearson_r, regr_count(num_locations, Total_lines)::BIGINT AS n FROM f
UNION ALL
SELECT 'num_locations' AS feature_a, 'Happiness' AS feature_b, CASE WHEN regr_sxx(num_locations, Happiness) * regr_syy(num_locations, Happiness) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(num_locations, Happiness) / sqrt(regr_sxx(num_locations, Happiness) * regr_syy(num_locations, Happiness)))) END AS pearson_r, regr_count(num_locations, Happiness)::BIGINT AS n FROM f
UNION ALL
SELECT 'count' AS feature_a, 'male_characters' AS feature_b, CASE WHEN regr_sxx(count, male_characters) * regr_syy(count, male_characters) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(count, male_characters) / sqrt(regr_sxx(count, male_characters) * regr_syy(count, male_characters)))) END AS pearson_r, regr_count(count, male_characters)::BIGINT AS n FROM f
UNION ALL
SELECT 'count' AS feature_a, 'female_characters' AS feature_b, CASE WHEN regr_sxx(count, female_characters) * regr_syy(count, female_characters) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(count, female_characters) / sqrt(regr_sxx(count, female_characters) * regr_syy(count, female_characters)))) END AS pearson_r, regr_count(count, female_characters)::BIGINT AS n FROM f
UNION ALL
SELECT 'count' AS feature_a, 'Total_spoken_words' AS feature_b, CASE WHEN regr_sxx(count, Total_spoken_words) * regr_syy(count, Total_spoken_words) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(count, Total_spoken_words) / sqrt(regr_sxx(count, Total_spoken_words) * regr_syy(count, Total_spoken_words)))) END AS pearson_r, regr_count(count, Total_spoken_words)::BIGINT AS n FROM f
UNION ALL
SELECT 'count' AS feature_a, 'Total_lines' AS feature_b, CASE WHEN regr_sxx(count, Total_lines) * regr_syy(count, Total_lines) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(count, Total_lines) / sqrt(regr_sxx(count, Total_lines) * regr_syy(count, Total_lines)))) END AS pearson_r, regr_count(count, Total_lines)::BIGINT AS n FROM f
UNION ALL
SELECT 'count' AS feature_a, 'Happiness' AS feature_b, CASE WHEN regr_sxx(count, Happiness) * regr_syy(count, Happiness) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(count, Happiness) / sqrt(regr_sxx(count, Happiness) * regr_syy(count, Happiness)))) END AS pearson_r, regr_count(count, Happiness)::BIGINT AS n FROM f
UNION ALL
SELECT 'male_characters' AS feature_a, 'female_characters' AS feature_b, CASE WHEN regr_sxx(male_characters, female_characters) * regr_syy(male_characters, female_characters) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(male_characters, female_characters) / sqrt(regr_sxx(male_characters, female_characters) * regr_syy(male_characters, female_characters)))) END AS pearson_r, regr_count(male_characters, female_characters)::BIGINT AS n FROM f
UNION ALL
SELECT 'male_characters' AS feature_a, 'Total_spoken_words' AS feature_b, CASE WHEN regr_sxx(male_characters, Total_spoken_words) * regr_syy(male_characters, Total_spoken_words) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(male_characters, Total_spoken_words) / sqrt(regr_sxx(male_characters, Total_spoken_words) * regr_syy(male_characters, Total_spoken_words)))) END AS pearson_r, regr_count(male_characters, Total_spoken_words)::BIGINT AS n FROM f
UNION ALL
SELECT 'male_characters' AS feature_a, 'Total_lines' AS feature_b, CASE WHEN regr_sxx(male_characters, Total_lines) * regr_syy(male_characters, Total_lines) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(male_characters, Total_lines) / sqrt(regr_sxx(male_characters, Total_lines) * regr_syy(male_characters, Total_lines)))) END AS pearson_r, regr_count(male_characters, Total_lines)::BIGINT AS n FROM f
UNION ALL
SELECT 'male_characters' AS feature_a, 'Happiness' AS feature_b, CASE WHEN regr_sxx(male_characters, Happiness) * regr_syy(male_characters, Happiness) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(male_characters, Happiness) / sqrt(regr_sxx(male_characters, Happiness) * regr_syy(male_characters, Happiness)))) END AS pearson_r, regr_count(male_characters, Happiness)::BIGINT AS n FROM f
UNION ALL
SELECT 'female_characters' AS feature_a, 'Total_spoken_words' AS feature_b, CASE WHEN regr_sxx(female_characters, Total_spoken_words) * regr_syy(female_characters, Total_spoken_words) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(female_characters, Total_spoken_words) / sqrt(regr_sxx(female_characters, Total_spoken_words) * regr_syy(female_characters, Total_spoken_words)))) END AS pearson_r, regr_count(female_characters, Total_spoken_words)::BIGINT AS n FROM f
UNION ALL
SELECT 'female_characters' AS feature_a, 'Total_lines' AS feature_b, CASE WHEN regr_sxx(female_characters, Total_lines) * regr_syy(female_characters, Total_lines) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(female_characters, Total_lines) / sqrt(regr_sxx(female_characters, Total_lines) * regr_syy(female_characters, Total_lines)))) END AS pearson_r, regr_count(female_characters, Total_lines)::BIGINT AS n FROM f
UNION ALL
SELECT 'female_characters' AS feature_a, 'Happiness' AS feature_b, CASE WHEN regr_sxx(female_characters, Happiness) * regr_syy(female_characters, Happiness) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(female_characters, Happiness) / sqrt(regr_sxx(female_characters, Happiness) * regr_syy(female_characters, Happiness)))) END AS pearson_r, regr_count(female_characters, Happiness)::BIGINT AS n FROM f
UNION ALL
SELECT 'Total_spoken_words' AS feature_a, 'Total_lines' AS feature_b, CASE WHEN regr_sxx(Total_spoken_words, Total_lines) * regr_syy(Total_spoken_words, Total_lines) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(Total_spoken_words, Total_lines) / sqrt(regr_sxx(Total_spoken_words, Total_lines) * regr_syy(Total_spoken_words, Total_lines)))) END AS pearson_r, regr_count(Total_spoken_words, Total_lines)::BIGINT AS n FROM f
UNION ALL
SELECT 'Total_spoken_words' AS feature_a, 'Happiness' AS feature_b, CASE WHEN regr_sxx(Total_spoken_words, Happiness) * regr_syy(Total_spoken_words, Happiness) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(Total_spoken_words, Happiness) / sqrt(regr_sxx(Total_spoken_words, Happiness) * regr_syy(Total_spoken_words, Happiness)))) END AS pearson_r, regr_count(Total_spoken_words, Happiness)::BIGINT AS n FROM f
UNION ALL
SELECT 'Total_lines' AS feature_a, 'Happiness' AS feature_b, CASE WHEN regr_sxx(Total_lines, Happiness) * regr_syy(Total_lines, Happiness) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(Total_lines, Happiness) / sqrt(regr_sxx(Total_lines, Happiness) * regr_syy(Total_lines, Happiness)))) END AS pearson_r, regr_count(Total_lines, Happiness)::BIGINT AS n FROM f
