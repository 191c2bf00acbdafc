-- The word id at each of the 50 positions of every mission in the panel.
-- uses: mission_vocabulary
SELECT ein, tax_year, place, IF(token IS NULL, 0, coalesce(token_id, 1)) AS token_id
FROM (
    SELECT ein, tax_year, unnest(range(50)) AS place, unnest(tokens[:50]) AS token FROM mission_tokens
)
LEFT JOIN mission_vocabulary USING (token)
