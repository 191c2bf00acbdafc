-- uses: score_backgrounds
SELECT usable_scores.*,
       (row_number() OVER (
           PARTITION BY model_name, category, actual ORDER BY pred * (2 * actual - 1), score_id
       ))::INTEGER AS review_rank,
       p_error, mission
FROM usable_scores JOIN score_backgrounds USING (score_id)
QUALIFY review_rank <= 10
