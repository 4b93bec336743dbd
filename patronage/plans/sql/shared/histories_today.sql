-- uses: purchases, members, calendar
WITH days AS (
    SELECT customer_id, invoice_ts::DATE AS day, sum(line_value) AS value,
           day > min(day) OVER (PARTITION BY customer_id) AS is_repeat
    FROM purchases JOIN members USING (customer_id) WHERE NOT left_censored
    GROUP BY customer_id, day
)
SELECT customer_id, count(*) - 1 AS frequency_cal, (max(day) - min(day))::INT AS recency_cal,
       (snapshot_date - min(day))::INT AS t_cal,
       coalesce(avg(value) FILTER (is_repeat), 0) AS monetary_value_cal
FROM days, calendar GROUP BY customer_id, snapshot_date
