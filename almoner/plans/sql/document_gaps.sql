-- uses: index_refresh
SELECT coalesce(file_name, '') AS file_name, 'no_document' AS gap,
       count(*) AS n_entries, min(index_year) AS first_index_year
FROM index_refresh ANTI JOIN filing_xml USING (file_name)
GROUP BY 1
UNION ALL
SELECT file_name, 'not_listed', 0, NULL
FROM filing_xml ANTI JOIN index_refresh USING (file_name)
