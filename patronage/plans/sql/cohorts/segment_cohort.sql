-- uses: members, rfm_segments, calendar
SELECT customer_id, segment, monetary, cohort_month,
       date_diff('month', cohort_month, snapshot_date)::INT AS cohort_age_months
FROM members JOIN rfm_segments USING (customer_id), calendar
