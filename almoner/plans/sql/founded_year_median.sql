-- uses: panel
SELECT ein, count(*) AS n_years, median(founded_year::DOUBLE) AS median_year FROM panel GROUP BY ein
