-- Pearson correlation of the rating with count, female_characters, male_characters over episode_cast (DuckDB).
WITH t AS (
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
)
SELECT 'count' AS feature, CASE WHEN regr_sxx(imdb_rating, count) * regr_syy(imdb_rating, count) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, count) / sqrt(regr_sxx(imdb_rating, count) * regr_syy(imdb_rating, count)))) END AS pearson_r, regr_count(imdb_rating, count)::BIGINT AS n FROM t
UNION ALL
SELECT 'female_characters' AS feature, CASE WHEN regr_sxx(imdb_rating, female_characters) * regr_syy(imdb_rating, female_characters) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, female_characters) / sqrt(regr_sxx(imdb_rating, female_characters) * regr_syy(imdb_rating, female_characters)))) END AS pearson_r, regr_count(imdb_rating, female_characters)::BIGINT AS n FROM t
UNION ALL
SELECT 'male_characters' AS feature, CASE WHEN regr_sxx(imdb_rating, male_characters) * regr_syy(imdb_rating, male_characters) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, male_characters) / sqrt(regr_sxx(imdb_rating, male_characters) * regr_syy(imdb_rating, male_characters)))) END AS pearson_r, regr_count(imdb_rating, male_characters)::BIGINT AS n FROM t
