-- uses: word_popularity
WITH counts AS (
    SELECT token_id, token,
           coalesce(max(n_missions) FILTER (tax_year = 2010), 0) AS n_2010,
           coalesce(max(n_missions) FILTER (tax_year = 2018), 0) AS n_2018
    FROM mission_vocabulary LEFT JOIN word_popularity USING (token)
    WHERE token_id BETWEEN 10 AND 199
    GROUP BY ALL
), shares AS (
    SELECT *,
           n_2010 / (SELECT nullif(count(*), 0) FROM panel WHERE tax_year = 2010) AS popularity_2010,
           n_2018 / (SELECT nullif(count(*), 0) FROM panel WHERE tax_year = 2018) AS popularity_2018
    FROM counts
)
SELECT token_id, token, popularity_2010, popularity_2018,
       (popularity_2018 - popularity_2010) / nullif(popularity_2010, 0) AS relative_change,
       (row_number() OVER (
           ORDER BY IF(relative_change IS NULL, NULL, n_2018 / n_2010) NULLS LAST, token_id
       ))::INTEGER AS change_rank
FROM shares
