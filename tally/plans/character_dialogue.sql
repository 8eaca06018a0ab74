-- Lines and spoken words per speaking character over distinct lines (DuckDB).
SELECT character_id, count(*)::BIGINT AS Total_lines, sum(CASE WHEN regexp_matches(word_count, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN trim(word_count, E' \t\n\x0B\f\r')::DOUBLE END) AS Total_spoken_words
FROM (SELECT DISTINCT line_id, character_id, word_count FROM script_lines)
WHERE character_id IS NOT NULL
GROUP BY 1
