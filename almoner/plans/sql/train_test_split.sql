-- uses: longest_mission
SELECT ein,
       CASE WHEN place <= ceil(n / 5) THEN 'test'
            WHEN place <= ceil(n / 5) + ceil((n - ceil(n / 5)) / 10) THEN 'validation'
            ELSE 'train' END AS split
FROM (
    SELECT ein, row_number() OVER (ORDER BY md5('split:' || ein), ein) AS place, count(*) OVER () AS n
    FROM longest_mission
)
