-- Distinct non-NULL locations per known episode, with its rating (DuckDB).
SELECT e.episode_id, e.imdb_rating, count(DISTINCT l.location_id)::BIGINT AS num_locations
    FROM show_episodes e JOIN script_lines l USING (episode_id)
    WHERE l.location_id IS NOT NULL
    GROUP BY 1, 2
