-- uses: board_size_histogram, founded_year_histogram, compensation_histogram
-- uses: log_compensation_histogram, cohort_pay_histogram, cohort_counts, category_counts
SELECT 'board_size' AS statistic, board_size::VARCHAR AS bucket, n FROM board_size_histogram
UNION ALL SELECT 'founded_year', founded_year::VARCHAR, n FROM founded_year_histogram
UNION ALL SELECT 'pay', bin::VARCHAR, n FROM compensation_histogram
UNION ALL SELECT 'log2_pay', bin::VARCHAR, n FROM log_compensation_histogram
UNION ALL SELECT cohort || '_pay', bin::VARCHAR, n FROM cohort_pay_histogram
UNION ALL SELECT 'cohort', cohort, n FROM cohort_counts
UNION ALL SELECT 'category', category, n FROM category_counts
