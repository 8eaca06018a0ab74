-- Cast size and gender counts of episodes with both male and female characters, with rating (DuckDB).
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
