-- uses: rfm_table, customer_table
-- The capped variant is in hundredths, so that the interpolated cap stays exact.
WITH sorted AS (
    SELECT count(*) AS n, list(monetary ORDER BY monetary) AS m FROM rfm_table
), cap AS (
    SELECT 99 * (n - 1) // 100 + 1 AS i,
           100 * m[i] + 99 * (n - 1) % 100 * (m[least(i + 1, n)] - m[i]) AS cap
    FROM sorted
)
SELECT 'quartiles_instead_of_quintiles' AS population, 4 AS bins,
       customer_id, recency_days, frequency, monetary
FROM rfm_table
UNION ALL
SELECT 'gross_revenue_instead_of_net', 5, customer_id, recency_days, frequency, gross_revenue
FROM rfm_table JOIN customer_table USING (customer_id)
UNION ALL
SELECT 'snapshot_plus_7d', 5, customer_id, recency_days + 7, frequency, monetary FROM rfm_table
UNION ALL
SELECT 'snapshot_plus_30d', 5, customer_id, recency_days + 30, frequency, monetary FROM rfm_table
UNION ALL
SELECT 'monetary_winsorized_99pct', 5, customer_id, recency_days, frequency,
       least(100 * monetary, cap)
FROM rfm_table, cap
