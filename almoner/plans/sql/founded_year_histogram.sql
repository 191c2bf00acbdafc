-- uses: founded_year_median
SELECT middle::INTEGER AS founded_year, count(ein) AS n
FROM range(1850, 2019) AS bins(middle)
LEFT JOIN founded_year_median
    ON median_year >= middle - 0.5 AND median_year < middle + 0.5
    OR middle = 2018 AND median_year = 2018.5
GROUP BY middle
