-- uses: load_panel, usual_founding_years
WITH logs AS (
    SELECT ein, tax_year,
           sign(COLUMNS('^(n_|total_|profit|net_|current_|minus).*'))
           * ln(1 + abs(COLUMNS('^(n_|total_|profit|net_|current_|minus).*')::DOUBLE)) AS "\0"
    FROM load_panel
)
SELECT load_panel.* REPLACE (
    (coalesce(consensus_year, 2000) - 2000) / 100 AS founded_year,
    logs.n_board AS n_board, logs.n_employees AS n_employees, logs.n_volunteers AS n_volunteers,
    logs.total_revenue AS total_revenue, logs.total_expense AS total_expense, logs.profit AS profit,
    logs.total_assets AS total_assets, logs.total_liabilities AS total_liabilities,
    logs.net_assets AS net_assets, logs.current_endowment AS current_endowment,
    logs.minus1_endowment AS minus1_endowment, logs.minus2_endowment AS minus2_endowment,
    logs.minus3_endowment AS minus3_endowment, logs.minus4_endowment AS minus4_endowment,
    [sign(amount) * ln(1 + abs(amount::DOUBLE)) FOR amount IN components] AS components
)
FROM load_panel JOIN logs USING (ein, tax_year) LEFT JOIN usual_founding_years USING (ein)
