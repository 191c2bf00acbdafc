-- uses: classifier_positions
SELECT ein, token_id, count(*) / 100 AS token_share FROM classifier_positions GROUP BY ALL
