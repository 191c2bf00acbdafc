-- uses: panel
SELECT ein, tax_year, mission, COLUMNS('^is_') FROM panel
QUALIFY row_number() OVER (PARTITION BY ein ORDER BY length(mission) DESC, tax_year) = 1
    AND length(mission) >= 40
