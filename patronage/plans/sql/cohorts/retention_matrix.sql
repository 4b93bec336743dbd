-- uses: monthly_activity, cohort_sizes, calendar
WITH grid AS (
    SELECT cohort_month, cohort_size, last_month,
           unnest(generate_series(0, date_diff('month', first_month, last_month)))::INT
               AS month_offset
    FROM cohort_sizes, calendar, (SELECT min(cohort_month) AS first_month FROM cohort_sizes)
), active AS (
    SELECT cohort_month, months_since_first_purchase AS month_offset, count(*) AS n
    FROM monthly_activity GROUP BY ALL
)
SELECT cohort_month, month_offset, cohort_size,
       CASE WHEN cohort_month + to_months(month_offset) <= last_month THEN coalesce(n, 0) END
           AS active_customers,
       100 * active_customers / cohort_size AS retention_pct
FROM grid LEFT JOIN active USING (cohort_month, month_offset)
