-- uses: classify_transactions, profile_report, rfm_diagnostics, segment_stability, members
-- uses: customer_value, calendar, rfm_table
WITH issues(issue, examined, affected) AS (
    SELECT 'missing_customer', count(*), count(*) - count(customer_id) FROM classify_transactions
    UNION ALL
    SELECT 'duplicate_lines', row_count, key_duplicate_rows FROM profile_report
    UNION ALL
    SELECT 'cancellation', count(*), count(*) FILTER (transaction_type = 'cancellation')
    FROM classify_transactions
    UNION ALL
    SELECT 'stock_correction', count(*), count(*) FILTER (transaction_type = 'stock_correction')
    FROM classify_transactions
    UNION ALL
    SELECT 'zero_price', count(*),
           count(*) FILTER (transaction_type IN ('free_item', 'stock_inbound_no_customer'))
    FROM classify_transactions
    UNION ALL
    SELECT 'bookkeeping_outliers', n_negative, n_manual_driven FROM rfm_diagnostics
    UNION ALL
    SELECT 'snapshot_choice', coalesce(max(customers), 0), coalesce(max(n_changed), 0)
    FROM segment_stability WHERE variant = 'snapshot_plus_30d' AND baseline_segment = 'ALL'
    UNION ALL
    SELECT 'bin_choice', coalesce(max(customers), 0), coalesce(max(n_changed), 0)
    FROM segment_stability WHERE variant LIKE 'quartiles%' AND baseline_segment = 'ALL'
    UNION ALL
    SELECT 'left_censored', count(*), count(*) FILTER (left_censored) FROM members
    UNION ALL
    SELECT 'no_prediction', count(*), count(*) FILTER (clv_coverage = 'no_prediction')
    FROM customer_value
    UNION ALL
    SELECT 'incomplete_cohorts', count(*),
           count(*) FILTER (cohort_month + INTERVAL 12 MONTH > last_month)
    FROM (SELECT DISTINCT cohort_month FROM members), calendar
    UNION ALL
    SELECT 'small_countries', count(*), count(*) FILTER (buyers < 30)
    FROM (SELECT count(*) AS buyers FROM rfm_table WHERE country IS NOT NULL GROUP BY country)
)
SELECT *, 100 * affected / nullif(examined, 0) AS affected_pct FROM issues
