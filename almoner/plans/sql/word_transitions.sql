-- uses: word_pairs
SELECT src, dst, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY src) AS p
FROM word_pairs
GROUP BY src, dst
