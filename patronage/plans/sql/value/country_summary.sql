-- uses: customer_value, customer_table
WITH buyers AS (
    SELECT *, CASE WHEN count(country) OVER (PARTITION BY country) >= 30 THEN country
                   ELSE 'Other (small sample, <30 customers)' END AS country_group
    FROM customer_value JOIN customer_table USING (customer_id)
)
SELECT country_group, count(*) AS customers, sum(order_count)::BIGINT AS total_orders,
       sum(monetary) AS total_revenue, total_revenue / total_orders AS avg_order_value,
       avg(recency_days) AS avg_recency_days, avg(frequency) AS avg_frequency,
       avg(monetary) AS avg_monetary, 100 * avg((recency_days <= 90)::INT) AS pct_recently_active,
       100 * count(predicted_clv_final) / count(*) AS clv_coverage_pct,
       avg(predicted_clv_final) AS avg_clv_measured
FROM buyers GROUP BY country_group
