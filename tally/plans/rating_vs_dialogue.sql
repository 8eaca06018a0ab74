-- Pearson correlation of the rating with Total_spoken_words, Total_lines over episode_dialogue (DuckDB).
WITH t AS (
    SELECT e.episode_id, e.imdb_rating,
           sum(CASE WHEN regexp_matches(l.word_count, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN trim(l.word_count, E' \t\n\x0B\f\r')::DOUBLE END) AS Total_spoken_words,
           count(*)::BIGINT AS Total_lines
    FROM show_episodes e JOIN (SELECT DISTINCT line_id, episode_id, word_count FROM script_lines) l USING (episode_id)
    GROUP BY 1, 2
)
SELECT 'Total_spoken_words' AS feature, CASE WHEN regr_sxx(imdb_rating, Total_spoken_words) * regr_syy(imdb_rating, Total_spoken_words) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, Total_spoken_words) / sqrt(regr_sxx(imdb_rating, Total_spoken_words) * regr_syy(imdb_rating, Total_spoken_words)))) END AS pearson_r, regr_count(imdb_rating, Total_spoken_words)::BIGINT AS n FROM t
UNION ALL
SELECT 'Total_lines' AS feature, CASE WHEN regr_sxx(imdb_rating, Total_lines) * regr_syy(imdb_rating, Total_lines) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, Total_lines) / sqrt(regr_sxx(imdb_rating, Total_lines) * regr_syy(imdb_rating, Total_lines)))) END AS pearson_r, regr_count(imdb_rating, Total_lines)::BIGINT AS n FROM t
