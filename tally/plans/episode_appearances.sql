-- Known (episode, character) pairs matched to every character row, with gender (DuckDB).
SELECT p.episode_id, p.character_id, c.gender
    FROM (SELECT DISTINCT episode_id, character_id FROM script_lines
          WHERE episode_id IS NOT NULL AND character_id IS NOT NULL) p
    JOIN show_characters c USING (character_id)
    WHERE p.episode_id IN (SELECT episode_id FROM show_episodes)
