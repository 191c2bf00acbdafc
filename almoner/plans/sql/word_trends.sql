-- uses: mission_tokens
SELECT tax_year::INTEGER AS tax_year,
       avg(list_contains(tokens[:50], 'youth')::INTEGER) AS youth,
       avg(list_contains(tokens[:50], 'elderly')::INTEGER) AS elderly,
       avg(list_contains(tokens[:50], 'children')::INTEGER) AS children,
       avg(list_contains(tokens[:50], 'adults')::INTEGER) AS adults,
       avg(list_contains(tokens[:50], 'women')::INTEGER) AS women,
       avg(list_contains(tokens[:50], 'families')::INTEGER) AS families
FROM range(2009, 2020) AS years(tax_year) LEFT JOIN mission_tokens USING (tax_year)
GROUP BY ALL
