-- uses: purchases, members
WITH days AS (
    SELECT customer_id, invoice_ts::DATE AS day, sum(line_value) AS value,
           day > min(day) OVER (PARTITION BY customer_id) AS is_repeat
    FROM purchases JOIN members USING (customer_id)
    WHERE invoice_ts <= TIMESTAMP '2011-06-30' AND NOT left_censored
    GROUP BY customer_id, day
), holdout AS (
    SELECT customer_id, count(DISTINCT invoice_ts::DATE) AS later_days,
           avg(line_value) AS later_value
    FROM purchases
    WHERE invoice_ts > TIMESTAMP '2011-06-30' AND invoice_ts <= TIMESTAMP '2011-12-09'
    GROUP BY ALL
)
SELECT customer_id, count(*) - 1 AS frequency_cal, (max(day) - min(day))::INT AS recency_cal,
       (DATE '2011-06-30' - min(day))::INT AS t_cal,
       coalesce((10000 * sum(value) FILTER (is_repeat))::HUGEINT / (10000 * frequency_cal), 0)
           AS monetary_value_cal,
       coalesce(max(later_days), 0) AS frequency_holdout,
       coalesce(max(later_value), 0) AS monetary_value_holdout, 162 AS duration_holdout
FROM days LEFT JOIN holdout USING (customer_id)
GROUP BY customer_id
