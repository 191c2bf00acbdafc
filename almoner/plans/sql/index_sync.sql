-- uses: index_refresh
SELECT index_year, row_number() OVER (PARTITION BY index_year ORDER BY entry_id) - 1 AS index_pos,
       index_ein, tax_period, url, 'cached' AS source
FROM filing_index
UNION ALL
SELECT index_year, index_pos, index_ein, tax_period, url, 'published'
FROM index_refresh
WHERE index_year NOT IN (SELECT index_year FROM filing_index)
