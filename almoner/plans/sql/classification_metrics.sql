-- uses: usable_scores
SELECT model_name, category,
       count(*) FILTER (actual = 1 AND pred > 0.5) AS tp,
       count(*) FILTER (actual = 0 AND pred > 0.5) AS fp,
       count(*) FILTER (actual = 0 AND pred <= 0.5) AS tn,
       count(*) FILTER (actual = 1 AND pred <= 0.5) AS fn,
       (tp + tn) / count(*) AS accuracy,
       tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score,
       avg(-ln(IF(actual = 1, q, 1 - q))) AS log_loss
FROM (SELECT *, least(greatest(pred, 0.0000001), 0.9999999) AS q FROM usable_scores)
GROUP BY model_name, category
