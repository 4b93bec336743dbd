-- uses: rfm_table
SELECT 'baseline' AS population, 5 AS bins, customer_id, recency_days, frequency, monetary
FROM rfm_table
