-- uses: mission_labels, train_test_split
SELECT category,
       count(*) FILTER (actual = 0) AS n_negative, count(*) FILTER (actual = 1) AS n_positive,
       count(*) / nullif(n_negative, 0) AS weight_negative,
       count(*) / nullif(n_positive, 0) AS weight_positive,
       ln(nullif(n_positive, 0) / nullif(n_negative, 0)) AS log_odds
FROM mission_labels JOIN train_test_split USING (ein)
WHERE split = 'train'
GROUP BY category
