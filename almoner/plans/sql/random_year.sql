-- uses: load_panel
SELECT * FROM load_panel
QUALIFY row_number() OVER (
    PARTITION BY ein ORDER BY md5('year:' || ein || ':' || tax_year), tax_year
) = 1
