-- Per usable score, how often the panel contradicts its label, and the longest mission.
-- uses: usable_scores, yearly_flags
SELECT score_id, avg((ticked != actual)::INTEGER) AS p_error, mission
FROM usable_scores
LEFT JOIN yearly_flags USING (ein, category)
LEFT JOIN (
    SELECT ein, first(mission ORDER BY length(mission) DESC, tax_year) AS mission FROM panel GROUP BY ein
) USING (ein)
GROUP BY score_id, mission
