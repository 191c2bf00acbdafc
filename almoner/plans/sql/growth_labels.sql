-- uses: scaled_features
SELECT earlier.ein, earlier.tax_year,
       later.net_assets - earlier.net_assets AS net_assets_growth,
       later.total_revenue - earlier.total_revenue AS total_revenue_growth,
       later.n_employees - earlier.n_employees AS n_employees_growth,
       later.components[15] - earlier.components[15] AS program_expense_growth
FROM scaled_features AS earlier
JOIN scaled_features AS later ON later.ein = earlier.ein AND later.tax_year = earlier.tax_year + 1
