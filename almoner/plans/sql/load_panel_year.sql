-- uses: packed_filings
WITH packed AS (
    SELECT entry_id, organization_name, ein, tax_year, founded_year,
           IF(mission NOT IN ('N/A', 'n/a', 'NA', 'NULL', 'null', 'None'), mission, '') AS mission,
           * EXCLUDE (entry_id, index_year, organization_name, ein, tax_year, founded_year, mission)
    FROM packed_filings
    WHERE index_year = 2015 AND regexp_matches(ein, '[^0]')
)
SELECT arg_max(COLUMNS(* EXCLUDE (entry_id)), entry_id) FROM packed GROUP BY packed.ein, packed.tax_year
