-- uses: classifier_positions
SELECT ein,
       coalesce(string_agg(IF(token_id = 1, '[UNK]', token), ' ' ORDER BY place), '') AS decoded,
       (count(*) FILTER (token_id = 1))::INTEGER AS n_unknown
FROM classifier_positions
GROUP BY ein
