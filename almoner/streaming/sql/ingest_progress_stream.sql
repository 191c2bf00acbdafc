SELECT index_year, count(*) AS n_listed, count(ein) AS n_done,
       count(*) FILTER (NOT regexp_matches(ein, '[^0]')) AS n_placeholders,
       n_done = n_listed AS is_complete
FROM filing_index LEFT JOIN (SELECT DISTINCT entry_id, ein FROM filings) USING (entry_id)
GROUP BY index_year
