-- uses: panel
SELECT (row_number() OVER (ORDER BY highest_comp DESC, tax_year, ein))::INTEGER AS pay_rank,
       ein, tax_year, highest_comp
FROM panel
QUALIFY pay_rank BETWEEN 2 AND 31
