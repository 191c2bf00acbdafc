-- uses: word_pairs
WITH pairs AS (
    SELECT split, src, dst
    FROM word_pairs
    JOIN (
        SELECT ein, IF(
            row_number() OVER (ORDER BY md5('split:' || ein), ein) <= ceil(count(*) OVER () / 5),
            'test', 'train'
        ) AS split
        FROM random_year
    ) USING (ein)
    WHERE src != 0
), chain AS (
    SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS p,
           row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, dst) = 1 AS is_likeliest
    FROM pairs WHERE split = 'train' GROUP BY src, dst
)
SELECT split, count(src) AS n_pairs, count(src) - count(p) AS n_unseen, avg(-ln(p)) AS cross_entropy,
       count(*) FILTER (is_likeliest) / nullif(count(src), 0) AS accuracy
FROM (VALUES ('train'), ('test')) AS splits(split)
LEFT JOIN pairs USING (split)
LEFT JOIN chain USING (src, dst)
GROUP BY split
