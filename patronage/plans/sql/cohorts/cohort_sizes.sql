-- uses: members
WITH sizes AS (
    SELECT cohort_month, row_number() OVER (ORDER BY cohort_month)::INT AS cohort_no,
           count(*) AS cohort_size
    FROM members GROUP BY cohort_month
)
SELECT sizes.*, CASE WHEN cohort_no = 1 THEN cohort_size / usual END AS censoring_ratio,
       censoring_ratio > 2 AS oversized
FROM sizes, (SELECT avg(cohort_size) AS usual FROM sizes WHERE cohort_no BETWEEN 2 AND 6)
