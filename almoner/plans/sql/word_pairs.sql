-- The 49 adjacent id pairs of one drawn mission per organization.
-- uses: mission_positions
SELECT ein, token_id AS src, lead(token_id) OVER (PARTITION BY ein ORDER BY place) AS dst
FROM mission_positions SEMI JOIN random_year USING (ein, tax_year)
QUALIFY dst IS NOT NULL
