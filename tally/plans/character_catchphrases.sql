-- Phrases of 2 to 4 words that one character says far more often than the others do (DuckDB).
WITH lines AS (
    SELECT DISTINCT line_id, character_id, text FROM script_lines WHERE character_id IS NOT NULL
), words AS (
    SELECT character_id, list_filter(list_transform(
        string_split_regex(lower(text), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
        lambda w: regexp_replace(w, '^[[:punct:]¡¿]+|[[:punct:]¡¿]+$', '', 'g')), lambda w: w <> '') AS words
    FROM lines
), starts AS (
    SELECT character_id, words, size, unnest(range(1, len(words) - size + 2)) AS i FROM words CROSS JOIN (VALUES (2), (3), (4)) sizes(size)
), uses AS (
    SELECT character_id, size, array_to_string(words[i : i + size - 1], ' ') AS phrase, count(*)::DOUBLE AS k FROM starts GROUP BY ALL
), totals AS (
    SELECT *, sum(k) OVER (PARTITION BY size, phrase) AS a, sum(k) OVER (PARTITION BY character_id, size) AS n, sum(k) OVER (PARTITION BY size) AS t FROM uses
), scored AS (
    SELECT *, 2 * (k * ln(k * t / (a * n))
        + CASE WHEN n > k THEN (n - k) * ln((n - k) * t / ((t - a) * n)) ELSE 0 END
        + CASE WHEN a > k THEN (a - k) * ln((a - k) * t / (a * (t - n))) ELSE 0 END
        + CASE WHEN t - n - a + k > 0 THEN (t - n - a + k) * ln((t - n - a + k) * t / ((t - a) * (t - n))) ELSE 0 END) AS score
    FROM totals WHERE k >= 3 AND k * t > a * n
)
SELECT character_id, phrase, k::BIGINT AS uses, a::BIGINT AS all_uses, score FROM scored WHERE score >= 10.83
