-- uses: members, rfm_segments, calendar
SELECT cohort_month, label AS segment,
       date_diff('month', cohort_month, snapshot_date)::INT AS cohort_age_months,
       count(*) FILTER (rfm_segments.segment = label) AS customers,
       100 * customers / count(*) AS pct_of_cohort
FROM members JOIN rfm_segments USING (customer_id), calendar,
     (SELECT DISTINCT segment AS label FROM rfm_segments)
GROUP BY cohort_month, label, snapshot_date
