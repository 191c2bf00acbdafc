-- The stored filings without placeholders.
SELECT * FROM filings WHERE regexp_matches(ein, '[^0]')
