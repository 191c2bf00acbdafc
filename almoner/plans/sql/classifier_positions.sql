-- The word and its id at each of the 100 positions of every mission to classify.
-- uses: mission_tokens, train_test_split
WITH texts AS (
    SELECT ein, split, tokens
    FROM longest_mission JOIN mission_tokens USING (ein, tax_year) JOIN train_test_split USING (ein)
), known AS (
    SELECT token, (row_number() OVER (ORDER BY count(*) DESC, token DESC) + 1)::INTEGER AS token_id
    FROM (SELECT unnest(tokens) AS token FROM texts WHERE split != 'test')
    GROUP BY token
    QUALIFY token_id < 3000
)
SELECT ein, place, token, IF(token IS NULL, 0, coalesce(token_id, 1)) AS token_id
FROM (SELECT ein, unnest(range(100)) AS place, unnest(tokens[:100]) AS token FROM texts)
LEFT JOIN known USING (token)
