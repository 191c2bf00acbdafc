-- uses: drawn_word_counts
SELECT token AS word, n, n / max(n) OVER () AS weight
FROM drawn_word_counts
ANTI JOIN (
    SELECT unnest(regexp_extract_all(
        translate(
            regexp_replace(word, '[[:punct:]]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ),
        '[^[:space:]]+'
    )) AS token
    FROM stop_words
) USING (token)
WHERE NOT regexp_full_match(token, '[0-9]+')
ORDER BY n DESC, word
LIMIT 200
