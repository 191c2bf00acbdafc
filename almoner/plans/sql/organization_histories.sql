-- uses: growth_labels, usual_founding_years
SELECT ein, tax_year, founded_year,
       net_assets_growth, total_revenue_growth, n_employees_growth, program_expense_growth,
       consensus_year
FROM panel
LEFT JOIN growth_labels USING (ein, tax_year)
LEFT JOIN usual_founding_years USING (ein)
