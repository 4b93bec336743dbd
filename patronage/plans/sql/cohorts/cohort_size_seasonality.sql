-- uses: cohort_sizes
SELECT month(cohort_month)::INT AS month_of_year, count(*) AS n_cohorts,
       avg(cohort_size) AS mean_cohort_size
FROM cohort_sizes WHERE cohort_no > 1 GROUP BY ALL
