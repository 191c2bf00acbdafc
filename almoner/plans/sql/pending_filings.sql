SELECT entry_id, index_year, url,
       EXISTS (SELECT 1 FROM filing_xml WHERE file_name = string_split(url, '/')[-1]) AS has_document
FROM filing_index ANTI JOIN filings USING (entry_id)
