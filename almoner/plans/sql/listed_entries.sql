-- Every entry of the readable index files, with its place in its file.
WITH named AS (
    SELECT file_id, substr(file_name, 7, 4) AS year_text, TRY_CAST(body AS JSON) AS body
    FROM index_files
    WHERE regexp_full_match(file_name, 'index_[0-9]{4}\.json')
), listed AS (
    SELECT file_id, year_text,
           json_extract(
               IF(json_type(body) = 'ARRAY', body, json_extract(body, '$.Filings' || year_text)), '$[*]'
           ) AS entries
    FROM named
), entries AS (
    SELECT file_id, year_text, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM listed
)
SELECT year_text::INTEGER AS index_year, file_id, place,
       entry ->> 'FormType' AS form_type, entry ->> 'EIN' AS index_ein,
       entry ->> 'TaxPeriod' AS tax_period, entry ->> 'URL' AS url
FROM entries
