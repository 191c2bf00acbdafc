-- Fifth powers are compared as integers, so the edges are exact.
-- uses: panel
SELECT bin::INTEGER AS bin, 10 + bin / 5 AS lower_edge, count(fifth_power) AS n
FROM range(49) AS bins(bin)
LEFT JOIN (
    SELECT pay * pay * pay * pay * pay AS fifth_power
    FROM (SELECT highest_comp::HUGEINT AS pay FROM panel WHERE highest_comp BETWEEN 1 AND 2000000)
) ON fifth_power >= 1::HUGEINT << (50 + bin) AND fifth_power < 1::HUGEINT << (51 + bin)
GROUP BY ALL
