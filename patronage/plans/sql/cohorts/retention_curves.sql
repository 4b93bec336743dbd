-- uses: retention_matrix
WITH points AS (
    SELECT cohort_month, month_offset, retention_pct,
           cohort_month = min(cohort_month) OVER () AS left_censored
    FROM retention_matrix WHERE retention_pct IS NOT NULL
)
SELECT 'curves' AS chart, * FROM points
WHERE strftime(cohort_month, '%Y-%m') IN ('2009-12', '2010-06', '2011-01', '2011-06')
UNION ALL
SELECT 'milestones', * FROM points WHERE month_offset IN (1, 3, 6, 12)
