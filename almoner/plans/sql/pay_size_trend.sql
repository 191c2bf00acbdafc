-- uses: panel
WITH points AS (
    SELECT measure, log10(highest_comp) AS x, log10(amount) AS y
    FROM (SELECT highest_comp, total_revenue, current_endowment FROM panel)
    UNPIVOT (amount FOR measure IN (total_revenue, current_endowment))
    WHERE highest_comp > 0 AND amount > 0
)
SELECT measure, count(x) AS n,
       IF(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       IF(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       IF(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM (VALUES ('total_revenue'), ('current_endowment')) AS measures(measure)
LEFT JOIN points USING (measure)
GROUP BY measure
