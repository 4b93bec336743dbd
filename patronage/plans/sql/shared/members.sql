-- uses: monthly_activity
SELECT DISTINCT customer_id, cohort_month,
       cohort_month = (SELECT min(cohort_month) FROM monthly_activity) AS left_censored
FROM monthly_activity
