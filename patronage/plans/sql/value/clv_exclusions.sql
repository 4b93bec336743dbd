-- uses: rfm_table, members, calibration_holdout
WITH buyers AS (
    SELECT monetary,
           CASE WHEN t_cal IS NOT NULL THEN 'modelled'
                WHEN left_censored THEN 'left_censored'
                WHEN cohort_month > DATE '2011-06-01' THEN 'after_cutoff'
                WHEN cohort_month = DATE '2011-06-01' THEN 'cutoff_day'
                ELSE 'unexplained' END AS status
    FROM rfm_table JOIN members USING (customer_id)
    LEFT JOIN calibration_holdout USING (customer_id)
)
SELECT status, count(monetary) AS customers, coalesce(sum(monetary), 0) AS revenue
FROM unnest(['modelled', 'left_censored', 'after_cutoff', 'cutoff_day', 'unexplained']) AS s(status)
LEFT JOIN buyers USING (status)
GROUP BY ALL
