-- uses: packed_filings
SELECT * FROM packed_filings
