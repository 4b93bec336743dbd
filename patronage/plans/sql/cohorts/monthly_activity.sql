-- uses: purchases
SELECT DISTINCT customer_id, date_trunc('month', invoice_ts)::DATE AS activity_month,
       date_trunc('month', min(invoice_ts) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
       date_diff('month', cohort_month, activity_month)::INT AS months_since_first_purchase
FROM purchases
