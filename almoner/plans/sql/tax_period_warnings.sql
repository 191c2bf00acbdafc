-- uses: real_filings
SELECT DISTINCT entry_id, ein, tax_year, tax_period,
       CASE WHEN regexp_full_match(tax_period, '[0-9]{6}')
            THEN tax_period[1:4]::INTEGER - (tax_period[5:6] < '12')::INTEGER END AS expected_year,
       IF(expected_year IS NULL, 'bad_period', 'year_mismatch') AS reason
FROM real_filings JOIN filing_index USING (entry_id)
WHERE expected_year IS NULL OR tax_year NOT IN (expected_year, expected_year + 1)
