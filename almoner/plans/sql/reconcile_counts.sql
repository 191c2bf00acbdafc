WITH stored AS (SELECT index_year, entry_id, count(*) AS copies FROM filings GROUP BY ALL)
SELECT index_year,
       count(filing_index.entry_id) AS n_listed,
       coalesce(sum(copies), 0)::BIGINT AS n_stored,
       count(*) FILTER (copies IS NULL) AS n_pending,
       count(*) FILTER (filing_index.entry_id IS NULL) AS n_unlisted,
       coalesce(sum(copies - 1), 0)::BIGINT AS n_repeats,
       n_listed = n_stored AS counts_match
FROM filing_index FULL JOIN stored USING (index_year, entry_id)
GROUP BY index_year
