-- uses: org_categories
SELECT category, count(*) AS n FROM org_categories GROUP BY category
