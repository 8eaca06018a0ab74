-- Distinct script lines lost by the episode joins, with the reason (DuckDB).
WITH lines AS (SELECT DISTINCT line_id, episode_id, character_id FROM script_lines)
SELECT line_id, 'no_episode' AS reason, episode_id, character_id FROM lines
WHERE episode_id IS NULL OR episode_id NOT IN (SELECT episode_id FROM show_episodes)
UNION ALL
SELECT line_id, 'unknown_character' AS reason, episode_id, character_id FROM lines
WHERE character_id IS NOT NULL AND character_id NOT IN (SELECT character_id FROM show_characters WHERE character_id IS NOT NULL)
