-- uses: listed_entries
SELECT index_year, coalesce(form_type, '') AS form_type,
       count(*) AS n_entries, count(DISTINCT url) AS n_urls
FROM listed_entries
GROUP BY 1, 2
