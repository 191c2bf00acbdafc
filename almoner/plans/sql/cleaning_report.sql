-- uses: real_filings
WITH real_counts AS (
    SELECT index_year, count(*) AS n_real,
           count(*) FILTER (recency = 1) AS n_kept,
           count(*) FILTER (organization_name IS NULL OR organization_name IN ('', '0')) AS n_unnamed,
           count(*) FILTER (
               mission IS NULL OR mission IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None')
           ) AS n_blank
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ein, tax_year ORDER BY index_year DESC) AS recency
        FROM real_filings
    )
    GROUP BY index_year
)
SELECT index_year, n_rows, n_rows - coalesce(n_real, 0) AS n_placeholders,
       coalesce(n_real - n_kept, 0) AS n_superseded, coalesce(n_kept, 0) AS n_kept,
       coalesce(n_unnamed, 0) AS n_unnamed, coalesce(n_blank, 0) AS n_blank_missions
FROM (SELECT index_year, count(*) AS n_rows FROM filings GROUP BY ALL)
LEFT JOIN real_counts USING (index_year)
