-- uses: panel
SELECT organization_name, ein, tax_year, founded_year, mission, COLUMNS('^(n|is)_'),
       total_revenue, total_expense, profit, total_assets, total_liabilities, net_assets,
       list_value(*COLUMNS(lambda name:
           regexp_matches(name, '_(revenue|expense|assets|liabilities)$')
           AND NOT regexp_full_match(name, '(total|net)_[a-z]+')
       )) AS components,
       COLUMNS('^(current|minus.|percent_.*)_endowment$'), COLUMNS('^officer_[0-4]$')
FROM panel
