-- Distinct known episodes per non-NULL location_id (DuckDB).
SELECT location_id, count(DISTINCT episode_id)::BIGINT AS num_episodes
FROM script_lines
WHERE location_id IS NOT NULL AND episode_id IN (SELECT episode_id FROM show_episodes)
GROUP BY 1
