-- uses: real_filings
WITH cells AS (
    SELECT * FROM (
        SELECT DISTINCT ein, tax_year, index_year, entry_id,
               COLUMNS(* EXCLUDE (ein, tax_year, index_year, entry_id))::VARCHAR
        FROM real_filings
    ) UNPIVOT INCLUDE NULLS (
        cell FOR field_name IN (COLUMNS(* EXCLUDE (ein, tax_year, index_year, entry_id)))
    )
), histories AS (
    SELECT ein, tax_year, field_name, count(*) AS n_filings,
           min(index_year) AS first_index_year, max(index_year) AS last_index_year,
           list(cell ORDER BY index_year, entry_id) AS history
    FROM cells GROUP BY ALL HAVING count(*) > 1
)
SELECT ein, tax_year, n_filings, first_index_year, last_index_year,
       coalesce(
           list(field_name ORDER BY field_name) FILTER (history[1] IS DISTINCT FROM history[-1]), []
       ) AS changed_fields
FROM histories
GROUP BY ALL
