-- uses: members, rfm_segments, calendar
SELECT cohort_month, count(*) AS customers,
       100 * avg((segment = 'Champions')::INT) AS pct_champions,
       100 * avg((segment = 'Hibernating')::INT) AS pct_hibernating,
       avg(monetary) AS avg_monetary,
       date_diff('month', cohort_month, snapshot_date)::INT AS cohort_age_months, left_censored
FROM members JOIN rfm_segments USING (customer_id), calendar
GROUP BY ALL
