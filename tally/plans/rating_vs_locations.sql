-- Pearson correlation of the rating with num_locations over episode_locations (DuckDB).
WITH t AS (
    SELECT e.episode_id, e.imdb_rating, count(DISTINCT l.location_id)::BIGINT AS num_locations
    FROM show_episodes e JOIN script_lines l USING (episode_id)
    WHERE l.location_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT 'num_locations' AS feature, CASE WHEN regr_sxx(imdb_rating, num_locations) * regr_syy(imdb_rating, num_locations) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(imdb_rating, num_locations) / sqrt(regr_sxx(imdb_rating, num_locations) * regr_syy(imdb_rating, num_locations)))) END AS pearson_r, regr_count(imdb_rating, num_locations)::BIGINT AS n FROM t
