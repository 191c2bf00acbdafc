-- uses: mission_positions
SELECT ein, tax_year, list(token_id ORDER BY place) AS ids FROM mission_positions GROUP BY ALL
