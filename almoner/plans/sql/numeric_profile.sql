-- uses: panel
SELECT tax_year, field_name, count(number) AS n_values,
       count(*) FILTER (number = 0) AS n_zero, count(*) FILTER (number < 0) AS n_negative,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (
    SELECT tax_year, COLUMNS(lambda name: NOT regexp_full_match(
        name, 'organization_name|ein|mission|highest_comp|.*_year|is_.*|officer_[0-4]'
    ))::DOUBLE
    FROM panel
) UNPIVOT INCLUDE NULLS (number FOR field_name IN (COLUMNS(* EXCLUDE (tax_year))))
GROUP BY ALL
