-- uses: customer_table, rfm_table
SELECT count(monetary) AS total_customers, coalesce(sum(monetary), 0) AS total_revenue,
       coalesce(sum(order_count), 0)::BIGINT AS total_orders,
       sum(monetary) / sum(frequency) AS aov,
       100 * avg((recency_days <= 90)::INT) AS pct_active_90d
FROM customer_table LEFT JOIN rfm_table USING (customer_id)
