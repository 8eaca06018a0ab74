-- Script lines per (episode, speaker) over distinct lines; NULLs form groups (DuckDB).
SELECT episode_id, character_id, count(*)::BIGINT AS lines
FROM (SELECT DISTINCT line_id, episode_id, character_id FROM script_lines)
GROUP BY 1, 2
