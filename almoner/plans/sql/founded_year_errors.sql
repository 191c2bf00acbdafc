-- uses: usual_founding_years
SELECT ein, tax_year, founded_year, consensus_year,
       CASE WHEN founded_year < 1600 THEN 'too_early'
            WHEN founded_year > 2020 THEN 'future'
            WHEN NOT list_contains(usual_years, founded_year) THEN 'conflict' END AS reason
FROM panel LEFT JOIN usual_founding_years USING (ein)
WHERE founded_year != 0 AND reason IS NOT NULL
