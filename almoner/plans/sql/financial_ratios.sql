-- uses: part_ratios
PIVOT part_ratios
ON field_name IN (
    'contributions_revenue', 'program_revenue', 'investment_revenue', 'other_revenue',
    'federated_campaigns_revenue', 'fundraising_revenue', 'grants_revenue',
    'other_contribution_revenue', 'grant_expense', 'member_expense', 'salaries_expense',
    'prof_fundraising_expense', 'total_fundraising_expense', 'other_expense', 'program_expense',
    'officer_salaries_expense', 'nonofficer_salaries_expense', 'benefits_expense', 'legal_expense',
    'accounting_expense', 'travel_expense', 'advertising_expense', 'office_expense', 'it_expense',
    'occupancy_expense', 'insurance_expense', 'depreciation_expense', 'noninterest_cash_assets',
    'savings_cash_assets', 'pledges_assets', 'receivable_assets', 'land_assets',
    'depreciated_land_assets', 'investment_assets', 'other_assets', 'payment_liabilities',
    'mortgage_liabilities', 'minus1_endowment', 'minus2_endowment', 'minus3_endowment',
    'minus4_endowment', 'officer_1', 'officer_2', 'officer_3', 'officer_4'
)
USING first(ratio) AS ratio
GROUP BY ein, tax_year
