-- uses: panel
SELECT cohort, bin::INTEGER AS bin, lower_edge, count(ein) AS n
FROM (
    SELECT unnest(['school', 'hospital']) AS cohort, range AS bin, 1 + 10000 * range AS lower_edge
    FROM range(99)
)
LEFT JOIN panel
    ON IF(cohort = 'school', is_school, is_hospital) = 1
    AND (highest_comp >= lower_edge AND highest_comp < lower_edge + 10000
         OR bin = 98 AND highest_comp = 990001)
GROUP BY ALL
