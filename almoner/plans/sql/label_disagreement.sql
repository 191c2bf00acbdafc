-- uses: mission_labels, yearly_flags
SELECT ein, category, actual, count(*) AS n_years, count(*) FILTER (ticked = actual) AS n_agree,
       1 - n_agree / n_years AS p_error
FROM mission_labels JOIN yearly_flags USING (ein, category)
GROUP BY ein, category, actual
