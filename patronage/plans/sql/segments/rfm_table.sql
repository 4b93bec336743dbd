-- uses: customer_table, calendar
SELECT customer_id, country, first_purchase_date, last_purchase_date, snapshot_date,
       (snapshot_date - last_purchase_date::DATE)::INT AS recency_days,
       sale_order_count AS frequency, net_revenue AS monetary
FROM customer_table, calendar WHERE sale_order_count > 0
