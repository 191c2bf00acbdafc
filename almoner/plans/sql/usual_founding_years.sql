-- Per organization, the plausible founding years that it reported most often.
-- uses: panel
SELECT ein, list(founded_year) AS usual_years, avg(founded_year) AS consensus_year
FROM (
    SELECT ein, founded_year FROM panel
    WHERE founded_year BETWEEN 1600 AND 2030
    GROUP BY ein, founded_year
    QUALIFY rank() OVER (PARTITION BY ein ORDER BY count(*) DESC) = 1
)
GROUP BY ein
