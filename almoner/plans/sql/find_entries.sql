SELECT entry_id, index_year, index_ein, tax_period, url, string_split(url, '/')[-1] AS file_name
FROM filing_index
WHERE string_split(url, '/')[-1] IN (SELECT file_name FROM filing_xml)
