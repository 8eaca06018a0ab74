-- Characters in at least half of the episodes of just one of two successive seasons (DuckDB).
WITH appearances AS (
    SELECT DISTINCT e.season, l.episode_id, l.character_id
    FROM script_lines l JOIN show_episodes e USING (episode_id)
    WHERE e.season IS NOT NULL AND l.character_id IN (SELECT character_id FROM show_characters)
), seasons AS (
    SELECT season, count(DISTINCT episode_id) AS total, lag(season) OVER (ORDER BY season) AS before FROM appearances GROUP BY 1
), counts AS (
    SELECT season, character_id, count(*) AS n FROM appearances GROUP BY 1, 2
), pairs AS (
    SELECT s.season, c.character_id, s.total, b.total AS total_before,
           coalesce((SELECT n FROM counts x WHERE x.season = s.before AND x.character_id = c.character_id), 0) AS episodes_before,
           coalesce((SELECT n FROM counts x WHERE x.season = s.season AND x.character_id = c.character_id), 0) AS episodes
    FROM seasons s JOIN seasons b ON b.season = s.before CROSS JOIN (SELECT DISTINCT character_id FROM counts) c
)
SELECT season, character_id, CASE WHEN episodes >= 0.5 * total THEN 'joined' ELSE 'left' END AS change, episodes_before, episodes
FROM pairs WHERE (episodes >= 0.5 * total) <> (episodes_before >= 0.5 * total_before)
