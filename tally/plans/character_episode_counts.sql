-- Distinct known episodes per non-NULL character_id (DuckDB).
SELECT character_id, count(DISTINCT episode_id)::BIGINT AS num_episodes
FROM script_lines
WHERE character_id IS NOT NULL AND episode_id IN (SELECT episode_id FROM show_episodes)
GROUP BY 1
