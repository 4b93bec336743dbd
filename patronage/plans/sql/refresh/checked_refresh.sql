-- uses: classify_transactions, revenue_tiers, customer_table, rfm_table, rfm_segments
-- uses: cohort_assignment, monthly_activity, retention_matrix
WITH edges AS (
    SELECT list_unique(quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8])) AS of_recency,
           list_unique(quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8])) AS of_monetary
    FROM rfm_table
)
SELECT stage_no, stage, 'published' AS status, row_count, warnings
FROM (VALUES
    (1, 'classify_transactions', (SELECT count(*) FROM classify_transactions), concat_ws(',',
        (SELECT DISTINCT 'unclassified_lines' FROM classify_transactions
         WHERE transaction_type = 'unclassified'),
        (SELECT 'tiers_differ' FROM revenue_tiers WHERE NOT ties_out))),
    (2, 'customer_table', (SELECT count(*) FROM customer_table), ''),
    (3, 'rfm_table', (SELECT count(*) FROM rfm_table), ''),
    (4, 'rfm_segments', (SELECT count(*) FROM rfm_segments), concat_ws(',',
        (SELECT 'recency_edges' FROM edges WHERE of_recency < 4),
        (SELECT 'monetary_edges' FROM edges WHERE of_monetary < 4),
        (SELECT DISTINCT 'small_segment' FROM rfm_segments GROUP BY segment HAVING count(*) < 10))),
    (5, 'cohort_assignment', (SELECT count(*) FROM cohort_assignment), ''),
    (6, 'monthly_activity', (SELECT count(*) FROM monthly_activity), ''),
    (7, 'retention_matrix', (SELECT count(*) FROM retention_matrix), '')
) AS stages(stage_no, stage, row_count, warnings)
