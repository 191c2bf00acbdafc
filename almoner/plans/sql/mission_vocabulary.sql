-- uses: drawn_word_counts
SELECT (row_number() OVER (ORDER BY n DESC, token DESC) + 1)::INTEGER AS token_id, token, n
FROM drawn_word_counts
QUALIFY token_id < 2000
