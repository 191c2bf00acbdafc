-- uses: part_ratios, growth_labels
SELECT field_name AS expense_field, replace(label, '_growth', '') AS measure, count(*) AS n,
       IF(count(DISTINCT ratio) > 1 AND count(DISTINCT growth) > 1, corr(ratio, growth), NULL)
           AS correlation
FROM part_ratios
JOIN (UNPIVOT growth_labels ON COLUMNS('_growth$') INTO NAME label VALUE growth) USING (ein, tax_year)
WHERE field_name LIKE '%expense'
GROUP BY ALL
