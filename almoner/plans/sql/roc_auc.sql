-- The Mann-Whitney statistic, from the mean ranks of the positives.
-- uses: usable_scores
SELECT model_name, category,
       count(*) FILTER (actual = 1) AS n_positive, count(*) FILTER (actual = 0) AS n_negative,
       (sum(mean_rank * actual) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model_name, category ORDER BY pred)
              + (count(*) OVER (PARTITION BY model_name, category, pred) - 1) / 2 AS mean_rank
    FROM usable_scores
)
GROUP BY model_name, category
