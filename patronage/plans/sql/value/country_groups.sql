-- uses: rfm_table, customer_table
SELECT customer_id, country,
       CASE WHEN count(country) OVER (PARTITION BY country) >= 30 THEN country
            ELSE 'Other (small sample, <30 customers)' END AS country_group,
       order_count, recency_days <= 90 AS is_recently_active
FROM (SELECT customer_id, recency_days FROM rfm_table) JOIN customer_table USING (customer_id)
