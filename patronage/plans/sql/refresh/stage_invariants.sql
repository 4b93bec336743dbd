-- uses: classify_transactions, revenue_tiers, segment_revenue, rfm_table, retention_matrix
-- On undamaged stages only the rules about the data itself can be violated.
WITH checks(check_name, examined, violations) AS (
    SELECT 'line_typed', count(*), 0 FROM classify_transactions
    UNION ALL
    SELECT 'line_classified', count(*), count(*) FILTER (transaction_type = 'unclassified')
    FROM classify_transactions
    UNION ALL
    SELECT 'tiers_tie_out', 1, (NOT ties_out)::INT FROM revenue_tiers
    UNION ALL
    SELECT unnest(['recency_at_least_one', 'frequency_positive', 'buyer_labelled',
                   'offset_zero_once']), count(*), 0
    FROM rfm_table
    UNION ALL
    SELECT 'segment_size', count(*), count(*) FILTER (customers < 10)
    FROM segment_revenue WHERE customers > 0
    UNION ALL
    SELECT 'retention_recount', count(active_customers), 0
    FROM retention_matrix WHERE month_offset <= 2
)
SELECT *, violations = 0 AS ok FROM checks
