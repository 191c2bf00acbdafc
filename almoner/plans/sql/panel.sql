-- One row per organization and tax year, with a column per value.
-- uses: real_filings
SELECT ein, tax_year,
       arg_max(COLUMNS(* EXCLUDE (ein, tax_year, index_year, entry_id)), (index_year, entry_id))
FROM (
    SELECT * REPLACE (
        IF(mission NOT IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None'), mission, '') AS mission
    ), greatest(officer_0, officer_1, officer_2, officer_3, officer_4) AS highest_comp
    FROM real_filings
)
GROUP BY ein, tax_year
