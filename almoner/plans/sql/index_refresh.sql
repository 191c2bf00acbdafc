-- uses: listed_entries
SELECT index_year,
       row_number() OVER (PARTITION BY index_year ORDER BY file_id, place) - 1 AS index_pos,
       index_ein, tax_period, url, string_split(url, '/')[-1] AS file_name
FROM listed_entries
WHERE form_type = '990'
