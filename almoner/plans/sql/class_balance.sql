-- uses: mission_labels
SELECT category,
       count(*) FILTER (actual = 0) AS n_negative, count(*) FILTER (actual = 1) AS n_positive,
       round_even(10000 * n_negative / count(*), 0) / 100 AS pct_negative,
       round_even(10000 * n_positive / count(*), 0) / 100 AS pct_positive
FROM mission_labels
GROUP BY category
