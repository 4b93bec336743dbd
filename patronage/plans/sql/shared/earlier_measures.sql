-- uses: earlier = customer_table(ledger: ledger_to_cutoff)
SELECT 'earlier' AS population, 5 AS bins, customer_id,
       (DATE '2011-07-01' - last_purchase_date::DATE)::INT AS recency_days,
       sale_order_count AS frequency, net_revenue AS monetary
FROM earlier WHERE sale_order_count > 0
