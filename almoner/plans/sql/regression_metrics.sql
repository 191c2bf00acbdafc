SELECT model_name, count(*) AS n, avg((actual - pred) ** 2) AS mse, avg(abs(actual - pred)) AS mae,
       100 * avg(abs(actual - pred) / abs(actual)) FILTER (actual != 0) AS mape,
       IF(count(DISTINCT actual) > 1, 1 - mse / var_pop(actual), NULL) AS r2
FROM staff_scores
WHERE isfinite(actual) AND isfinite(pred)
GROUP BY model_name
