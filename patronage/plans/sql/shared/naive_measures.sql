-- uses: ledger, calendar
SELECT 'naive' AS population, 5 AS bins, customer_id,
       (snapshot_date - max(invoice_ts)::DATE)::INT AS recency_days,
       count(DISTINCT invoice) AS frequency, sum(quantity * price) AS monetary
FROM ledger, calendar
WHERE customer_id IS NOT NULL AND quantity > 0
GROUP BY customer_id, snapshot_date
