-- uses: classify_transactions, customer_table, rfm_table, rfm_segments, monthly_activity
-- uses: retention_matrix, clv_scores, clv_validation, customer_value, revenue_at_risk
SELECT 1 AS stage_no, 'classify_transactions' AS stage, true AS reused, count(*) AS row_count,
       coalesce(sum(line_value), 0) AS money_total
FROM classify_transactions
UNION ALL
SELECT 2, 'customer_table', true, count(*), coalesce(sum(net_revenue), 0) FROM customer_table
UNION ALL
SELECT 3, 'rfm_table', true, count(*), coalesce(sum(monetary), 0) FROM rfm_table
UNION ALL
SELECT 4, 'rfm_segments', true, count(*), coalesce(sum(monetary), 0) FROM rfm_segments
UNION ALL
SELECT 5, 'monthly_activity', false, count(*), NULL FROM monthly_activity
UNION ALL
SELECT 6, 'retention_matrix', false, count(*), NULL FROM retention_matrix
UNION ALL
SELECT 7, 'clv_scores', false, count(*), NULL FROM clv_scores
UNION ALL
SELECT 8, 'clv_validation', false, count(*), coalesce(sum(actual_holdout_revenue), 0)
FROM clv_validation
UNION ALL
SELECT 9, 'customer_value', false, count(*), coalesce(sum(monetary), 0) FROM customer_value
UNION ALL
SELECT 10, 'revenue_at_risk', false, count(*), sum(total_historical_revenue) FROM revenue_at_risk
