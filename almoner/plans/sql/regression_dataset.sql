-- uses: scaled_features
WITH chosen AS (
    SELECT * FROM scaled_features
    WHERE n_employees BETWEEN 2 AND 7
    QUALIFY row_number() OVER (
        PARTITION BY ein ORDER BY md5('year:' || ein || ':' || tax_year), tax_year
    ) = 1
)
SELECT ein,
       CASE WHEN place <= ceil(n / 5) THEN 'test'
            WHEN place <= ceil(n / 5) + ceil((n - ceil(n / 5)) / 5) THEN 'validation'
            ELSE 'train' END AS split,
       n_employees, mission, founded_year, n_board, n_volunteers, COLUMNS('^is_')::DOUBLE,
       total_revenue, total_expense, profit, total_assets, total_liabilities, net_assets, components,
       coalesce(COLUMNS('^(current_|minus|percent_|officer_).*'), 0)::DOUBLE AS "\0"
FROM (
    SELECT *, row_number() OVER (ORDER BY md5('split:' || ein), ein) AS place, count(*) OVER () AS n
    FROM chosen
)
