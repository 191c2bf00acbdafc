-- uses: mission_positions
SELECT tax_year, token, count(DISTINCT ein) AS n_missions, n_total, n_missions / n_total AS popularity
FROM mission_positions
JOIN mission_vocabulary USING (token_id)
JOIN (SELECT tax_year, count(*) AS n_total FROM panel GROUP BY ALL) USING (tax_year)
GROUP BY tax_year, token, n_total
