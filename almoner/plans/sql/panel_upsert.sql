-- uses: load_panel
SELECT load_panel.*,
       CASE (SELECT max(index_year) FROM filings)
            WHEN first_year THEN 'inserted' WHEN last_year THEN 'updated' ELSE 'kept'
       END AS merge_action
FROM load_panel
JOIN (
    SELECT ein, tax_year, min(index_year) AS first_year, max(index_year) AS last_year
    FROM real_filings GROUP BY ALL
) USING (ein, tax_year)
