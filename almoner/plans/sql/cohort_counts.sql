-- uses: panel
SELECT 'school' AS cohort, count(*) AS n FROM panel WHERE is_school = 1
UNION ALL
SELECT 'hospital', count(*) FROM panel WHERE is_hospital = 1
