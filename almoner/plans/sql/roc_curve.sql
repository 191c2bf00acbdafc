-- uses: usable_scores
WITH steps AS (
    SELECT model_name, category, pred AS threshold,
           count(*) FILTER (actual = 0) AS across, count(*) FILTER (actual = 1) AS up
    FROM usable_scores GROUP BY ALL
), points AS (
    SELECT model_name, category, sum(across) OVER curve AS fp, sum(up) OVER curve AS tp, threshold
    FROM steps
    WINDOW curve AS (PARTITION BY model_name, category ORDER BY threshold DESC)
    QUALIFY row_number() OVER curve = 1 OR lead([across, up]) OVER curve IS DISTINCT FROM [across, up]
    UNION
    SELECT model_name, category, 0, 0, NULL FROM steps
)
SELECT model_name, category, fp::BIGINT AS fp, tp::BIGINT AS tp, threshold,
       fp / nullif(max(fp) OVER model, 0) AS fpr, tp / nullif(max(tp) OVER model, 0) AS tpr
FROM points
WINDOW model AS (PARTITION BY model_name, category)
