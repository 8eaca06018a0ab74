-- Lexicon words listed more than once, with the winning score (DuckDB).
WITH lexicon_winners AS (
    SELECT word, happiness_average
    FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_no DESC) AS pick FROM happiness_lexicon)
    WHERE pick = 1
), lexicon AS (
    SELECT word, CASE WHEN regexp_matches(happiness_average, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN trim(happiness_average, E' \t\n\x0B\f\r')::DOUBLE END AS score FROM lexicon_winners
)
SELECT h.word, count(*)::BIGINT AS entries, any_value(x.score) AS winning_score, min(h.line_no) AS first_line, max(h.line_no) AS last_line
FROM happiness_lexicon h JOIN lexicon x USING (word)
GROUP BY h.word
HAVING count(*) >= 2
