-- The occurrences of each word in one drawn mission per organization.
-- uses: mission_tokens, random_year
SELECT token, count(*) AS n
FROM (SELECT unnest(tokens) AS token FROM mission_tokens SEMI JOIN random_year USING (ein, tax_year))
GROUP BY token
