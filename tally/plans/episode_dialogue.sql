-- Spoken words and script lines per known episode over distinct lines, with rating (DuckDB).
SELECT e.episode_id, e.imdb_rating,
           sum(CASE WHEN regexp_matches(l.word_count, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN trim(l.word_count, E' \t\n\x0B\f\r')::DOUBLE END) AS Total_spoken_words,
           count(*)::BIGINT AS Total_lines
    FROM show_episodes e JOIN (SELECT DISTINCT line_id, episode_id, word_count FROM script_lines) l USING (episode_id)
    GROUP BY 1, 2
