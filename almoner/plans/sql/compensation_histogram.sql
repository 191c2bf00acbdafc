-- uses: panel
SELECT bin::INTEGER AS bin, lower_edge, count(ein) AS n
FROM (SELECT range AS bin, 20000 + 5000 * range AS lower_edge FROM range(35))
LEFT JOIN panel
    ON highest_comp >= lower_edge AND highest_comp < lower_edge + 5000
    OR bin = 34 AND highest_comp = 195000
GROUP BY ALL
