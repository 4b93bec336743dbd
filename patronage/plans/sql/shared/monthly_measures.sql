-- uses: classify_transactions, monthly_activity, calendar
WITH months AS (
    SELECT unnest(generate_series(min(cohort_month), max(last_month), INTERVAL 1 MONTH)) AS month
    FROM monthly_activity, calendar
)
SELECT month::DATE AS population, 5 AS bins, customer_id,
       (month + INTERVAL 1 MONTH)::DATE
           - max(invoice_ts::DATE) FILTER (transaction_type = 'sale') AS recency_days,
       count(DISTINCT invoice) FILTER (transaction_type = 'sale') AS frequency,
       sum(line_value) AS monetary
FROM months JOIN classify_transactions ON invoice_ts < month + INTERVAL 1 MONTH
WHERE customer_id IS NOT NULL AND transaction_type IN ('sale', 'cancellation')
GROUP BY month, customer_id
HAVING frequency > 0
