-- uses: panel
SELECT ein, tax_year, highest_comp,
       CASE WHEN n_employees >= 0 THEN ln(n_employees + 1.0) END AS log_employees,
       CASE WHEN is_school + is_hospital + is_lobbying
                 + is_grants_individuals + is_grants_organizations > 1 THEN 'multicategory'
            WHEN is_new_program = 1 THEN 'new_program'
            WHEN 1 IN (is_grants_individuals, is_grants_organizations) THEN 'grants'
            WHEN is_lobbying = 1 THEN 'lobbying'
            WHEN is_hospital = 1 THEN 'hospital'
            WHEN is_school = 1 THEN 'school'
            ELSE 'uncategorized' END AS category
FROM panel
